"""Helpers that build landing zones and compare results."""
