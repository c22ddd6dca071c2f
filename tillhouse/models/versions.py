"""SCD Type 2 history of customer status, city and email, built from periodic extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions import alias_columns
from tillhouse.models.staging import clean_customers
from tillhouse.operators.history import build_scd2_versions

# A change in any of these columns creates a new version. Other attributes are passed through untracked.
TRACKED_COLUMNS = ("account_status", "city", "email")
ATTRIBUTES = (
    "full_name",
    "email",
    "country_code",
    "city",
    "account_status",
    "is_active",
    "signup_date",
)


def extract_customer_observations(extracts: DataFrame) -> DataFrame:
    """Return the cleaned attributes of each extract row, with the extraction time as ``valid_from``."""
    timestamp_columns = alias_columns(
        source_loaded_at="_loaded_at", valid_from="extracted_at"
    )
    return clean_customers(extracts, "extracted_at").select(
        "customer_id", *ATTRIBUTES, *timestamp_columns
    )


def build_customer_versions(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from deduplicated observations. Current versions have a null ``valid_to``."""
    return build_scd2_versions(observations.distinct(), "customer_id", TRACKED_COLUMNS)
