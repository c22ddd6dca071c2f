"""Landing zone readers that load raw tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import MICROSECOND_TIMESTAMP_OPTIONS, time_literal
from tillhouse.session import get_max_batch_bytes
from tillhouse.sources.files import Folder
from tillhouse.sources.table import Table

_CUSTOMER_SCHEMA = """
    id bigint, first_name string, last_name string, email string, phone string, country_code string,
    city string, signup_date string, account_status string, referral_code string, _loaded_at timestamp_ntz"""

# Column order matters: it breaks ties between rows with the same id and arrival time.
SCHEMAS = {
    "raw_customers": _CUSTOMER_SCHEMA,
    "raw_customer_extracts": _CUSTOMER_SCHEMA + ", extracted_at timestamp_ntz",
    "raw_products": """
        id bigint, name string, category string, subcategory string, sku string, cost_cents bigint,
        price_cents bigint, is_active string, created_at string, _loaded_at timestamp_ntz""",
    "raw_orders": """
        id bigint, customer_id bigint, order_date string, created_at string, updated_at string, status string,
        shipping_address string, billing_address string, coupon_code string, subtotal_cents bigint,
        discount_cents bigint, tax_cents bigint, total_cents bigint, _loaded_at timestamp_ntz""",
    "raw_order_items": """
        id bigint, order_id bigint, product_id bigint, quantity int, unit_price_cents bigint,
        discount_cents bigint, _loaded_at timestamp_ntz""",
    "raw_payments": """
        id bigint, order_id bigint, payment_method string, status string, currency string,
        amount_cents bigint, processed_at string, gateway_ref string, _loaded_at timestamp_ntz""",
    "raw_sessions": """
        id bigint, anonymous_id string, customer_id bigint, session_start string, session_end string,
        channel string, utm_source string, utm_medium string, utm_campaign string, landing_page string,
        device_type string, country_code string, converted string, order_id bigint,
        _loaded_at timestamp_ntz""",
    "raw_reviews": """
        id bigint, product_id bigint, customer_id bigint, order_id bigint, rating int, review_text string,
        submitted_at string, is_verified string, _loaded_at timestamp_ntz""",
    "raw_marketing_events": """
        event_id string, event_type string, customer_id bigint, anonymous_id string, session_id string,
        occurred_at string, properties string, page_url string, product_id bigint, campaign_id string,
        email_subject string, revenue_cents bigint, _batch_id string, _source_cursor string,
        _fetched_at timestamp_ntz""",
    "raw_event_pages": """
        page_id bigint, source_name string, batch_id string, run_started_at timestamp_ntz,
        request_cursor string, fetched_at timestamp_ntz, body string""",
    "country_codes": """
        country_code string, country_name string, region string, sub_region string, currency_code string,
        currency_name string""",
    "tax_rates": """
        country_code string, tax_rate_pct decimal(5,2), tax_name string, applies_to_digital_goods boolean""",
}

# Arrival timestamp column of each raw table. The manually maintained seed tables have none.
ARRIVAL_COLUMNS = {
    "raw_customers": "_loaded_at",
    "raw_customer_extracts": "extracted_at",
    "raw_products": "_loaded_at",
    "raw_orders": "_loaded_at",
    "raw_order_items": "_loaded_at",
    "raw_payments": "_loaded_at",
    "raw_sessions": "_loaded_at",
    "raw_reviews": "_loaded_at",
    "raw_marketing_events": "_fetched_at",
    "raw_event_pages": "fetched_at",
}

# RFC 4180 with a header row and whitespace preserved.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reader options for each supported file format. A malformed row or mismatched header fails the read.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    # With the default nullValue (an empty string), Spark would also read quoted empty fields as null.
    "csv": {
        **CSV_FORMAT,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
        "nullValue": "\0",
    },
}
WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": CSV_FORMAT | MICROSECOND_TIMESTAMP_OPTIONS,
}


@dataclass(frozen=True)
class Landing:
    """A folder containing one ``<table>.<format>`` file or subfolder per raw table.

    If ``loaded_events`` (the event loader's table) is set, batch and streaming reads union it into
    ``raw_marketing_events``, and event files in the landing folder become optional.
    """

    spark: SparkSession
    folder: str
    arrived_before: datetime | None = None
    loaded_events: Table | None = None

    def as_of(self, cutoff: datetime) -> Landing:
        """Return a view of the rows that arrived before ``cutoff``. Rows with a null arrival time are excluded."""
        return replace(self, arrived_before=cutoff)

    def holds(self, table: str) -> bool:
        """Return whether a raw table exists in the landing folder."""
        return any(
            Folder(self.spark, self.folder).exists(f"{table}.{fmt}")
            for fmt in READ_OPTIONS
        )

    def read(self, table: str) -> DataFrame:
        """Read a raw table as a batch DataFrame."""
        fmt = self._format(table)
        schema = StructType.fromDDL(SCHEMAS[table])
        dfs = []
        if fmt:
            dfs.append(
                self.spark.read.load(
                    f"{self.folder}/{table}.{fmt}", fmt, schema, **READ_OPTIONS[fmt]
                )
            )
        if self._is_loaded(table):
            dfs.append(
                self.loaded_events.scan(self.loaded_events.head().folders, schema)
            )
        return self._arrived(table, reduce(DataFrame.union, dfs))

    def read_stream(self, table: str) -> DataFrame:
        """Read a raw table as a file stream, processing any backlog in size-limited micro-batches.

        An interrupted and retried load produces duplicate events, just as refetching them does.
        """
        fmt = self._format(table) or "parquet"
        # The file source requires a plain path to be a folder; a glob can also match a single file, or none yet.
        sources = {f"{self.folder}/{{{table}}}.{fmt}": fmt}
        if self._is_loaded(table):
            sources[f"{self.loaded_events.data_path}/*"] = "parquet"
        # With the default maxFileAge, Spark would skip late-arriving files with a week-old modification time.
        options = {
            "maxBytesPerTrigger": get_max_batch_bytes(self.spark),
            "maxFileAge": "36500d",
        }
        dfs = (
            self.spark.readStream.load(
                path, fmt, SCHEMAS[table], **READ_OPTIONS[fmt], **options
            )
            for path, fmt in sources.items()
        )
        return self._arrived(table, reduce(DataFrame.union, dfs))

    def _is_loaded(self, table: str) -> bool:
        return table == "raw_marketing_events" and self.loaded_events is not None

    def _format(self, table: str) -> str | None:
        folder = Folder(self.spark, self.folder)
        fmt = next(
            (fmt for fmt in READ_OPTIONS if folder.exists(f"{table}.{fmt}")), None
        )
        if fmt is None and not self._is_loaded(table):
            raise FileNotFoundError(
                f"{self.folder} holds no {table} in any of the formats {', '.join(READ_OPTIONS)}"
            )
        return fmt

    def _arrived(self, table: str, df: DataFrame) -> DataFrame:
        if self.arrived_before is None or table not in ARRIVAL_COLUMNS:
            return df
        return df.filter(
            F.col(ARRIVAL_COLUMNS[table]) < time_literal(self.arrived_before)
        )
