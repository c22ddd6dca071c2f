"""Manually maintained seed tables for country codes and tax rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

SEEDS = ("country_codes", "tax_rates")


def build_country_lookup(country_codes: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Join each country to its tax rate, leaving the rate null if there is no match."""
    return country_codes.join(tax_rates, "country_code", "left")
