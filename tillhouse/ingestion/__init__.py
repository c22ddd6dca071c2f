"""Ingestion of landed marketing API responses: page validation, run tracking and watermarks."""
