"""End-to-end CLI tests covering the daily operations of a warehouse."""

import csv
import json
from decimal import Decimal

import pytest

from tests.support.compare import assert_tables_equal, run_reference_sql
from tests.support.faults import stopped_at_commit
from tests.support.tables import write_landing_file, values, write_landing_zone
from tillhouse.catalogue import QUERIES
from tillhouse.cli import main
from tillhouse.clock import REPORTING_TIME
from tillhouse.models.graph import MARTS
from tillhouse.models.queries import stg_payments
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.audits import FRESHNESS_LIMITS
from tillhouse.sources.landing import CSV_FORMAT, READ_OPTIONS, Landing
from tillhouse.sources.seeds import SEEDS
from tillhouse.streaming.records import CurrentOrders
from tillhouse.streaming.totals import CampaignFunnel

NOW_ARGS = ("--now", REPORTING_TIME.isoformat())


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture(scope="module")
def run(spark, messy_shop, warehouse, tmp_path_factory):
    """Return a CLI runner for a warehouse that was seeded, loaded, and built on retry after a simulated crash."""

    def run_command(name: str, *options: str) -> int:
        return main(
            [name, "--landing", messy_shop, "--warehouse", warehouse.folder, *options]
        )

    seed_dir = tmp_path_factory.mktemp("lists")
    for name in SEEDS:
        Landing(spark, messy_shop).read(name).write.csv(
            f"{seed_dir}/{name}.csv", **CSV_FORMAT
        )
    assert (
        main(["seed", "--files", str(seed_dir), "--warehouse", warehouse.folder]) == 0
    )
    assert run_command("ingest", "--late-events") == 0
    assert run_command("snapshot", "--extracts", *NOW_ARGS) == 0
    with stopped_at_commit(warehouse.path("fact_orders"), after=True):
        run_command("build", *NOW_ARGS)
    assert not warehouse.table("agg_revenue_daily").exists()
    assert run_command("build", "--schema", "marts", "--with-staging", *NOW_ARGS) == 0
    return run_command


@pytest.mark.usefixtures("run")
@pytest.mark.parametrize(
    "mart", [mart for mart in MARTS if mart != "agg_funnel_conversion"]
)
def test_restarted_build_matches_reference_sql(warehouse, messy_shop, mart):
    """The funnel mart is excluded because here it also counts ingested events, which its reference SQL does not read."""
    assert_tables_equal(
        warehouse.table(mart).read(), run_reference_sql(mart, messy_shop)
    )


@pytest.mark.usefixtures("run")
@pytest.mark.parametrize("name", ["fact_orders", "stg_orders", "snap_customer_status"])
def test_new_session_can_read_marts_staging_and_snapshots(spark, warehouse, name):
    session = spark.newSession()
    registered_df = session.table(f"marts.{name}")
    Warehouse(session, warehouse.folder).open()
    assert_tables_equal(registered_df, session.table(name))
    assert not registered_df.isEmpty()


@pytest.mark.usefixtures("run")
@pytest.mark.parametrize(
    "name", ["cohort_revenue_curves", "coupon_performance", "channel_funnel"]
)
def test_analyses_on_built_warehouse_do_not_scan_raw_orders(
    spark, warehouse, messy_shop, name
):
    result_df = QUERIES[name](spark, warehouse.open())
    assert not [path for path in result_df.inputFiles() if "raw_orders" in path]
    assert_tables_equal(result_df, run_reference_sql(name, messy_shop))


def test_api_only_events_reach_freshness_checks_streams_and_queries(spark, tmp_path):
    raw_tables = {
        table: [{"id": 1, "_loaded_at": REPORTING_TIME}]
        for table in list(FRESHNESS_LIMITS)[:-1]
    }
    event = {
        "event_id": "a",
        "event_type": "purchase",
        "occurred_at": "2025-01-01",
        "properties": {"campaign_id": "c"},
    }
    timestamps = dict.fromkeys(["run_started_at", "fetched_at"], REPORTING_TIME)
    page = {
        "page_id": 1,
        "source_name": "web",
        "batch_id": "b",
        "body": json.dumps({"data": [event]}),
        **timestamps,
    }
    for table, rows in (raw_tables | {"raw_event_pages": [page]}).items():
        write_landing_file(tmp_path / "landing", table, rows)
    path_args = (
        "--landing",
        f"{tmp_path}/landing",
        "--warehouse",
        f"{tmp_path}/warehouse",
    )

    assert [
        main([*command, *path_args])
        for command in (["freshness", *NOW_ARGS], ["stream", "campaign_funnel"])
    ] == [1, 0]
    for command in (
        ["ingest"],
        ["freshness", *NOW_ARGS],
        ["stream", "campaign_funnel"],
    ):
        assert main([*command, *path_args]) == 0
    assert (
        main(["query", "campaign_funnel", *path_args, "--output", f"{tmp_path}/out"])
        == 0
    )
    streamed_df = CampaignFunnel(
        Landing(spark, path_args[1]), f"{path_args[3]}/streams/campaign_funnel"
    ).read()
    for funnel_df in (streamed_df, spark.read.parquet(f"{tmp_path}/out")):
        assert values(funnel_df, "campaign_id", "purchases") == [("c", 1)]


def test_query_respects_now_option(spark, tmp_path):
    landing_dir = write_landing_zone(
        tmp_path / "landing", raw_customers=[{"id": 1, "signup_date": "2030-01-01"}]
    )
    options = (
        "--landing",
        landing_dir,
        "--now",
        "2030-01-11",
        "--output",
        f"{tmp_path}/out",
    )
    assert main(["query", "dim_customers", *options]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/out"), "days_as_member") == [(10,)]


def test_nightly_run_recovers_idempotently_after_crash(spark, messy_shop, tmp_path):
    command = [
        "nightly",
        "--landing",
        messy_shop,
        "--warehouse",
        str(tmp_path),
        *NOW_ARGS,
    ]
    with stopped_at_commit(tmp_path / "nightly_report"):
        main(command)
    assert main(command) == 1
    assert_tables_equal(
        Warehouse(spark, str(tmp_path)).table("nightly_report").read(),
        run_reference_sql("nightly_run", messy_shop),
    )


@pytest.mark.parametrize("mart", ["agg_cohort_retention", "dim_customers"])
def test_rebuilds_only_selected_mart_and_lists_retired_files(
    run, warehouse, messy_shop, capsys, mart
):
    fact_head = warehouse.table("fact_orders").head()
    old_mart_head = warehouse.table(mart).head()
    assert run("build", "--marts", mart, *NOW_ARGS) == 0
    assert warehouse.table("fact_orders").head() == fact_head
    assert_tables_equal(
        warehouse.table(mart).read(), run_reference_sql(mart, messy_shop)
    )
    assert main(["retired", "--warehouse", warehouse.folder]) == 0
    stdout = capsys.readouterr().out
    assert (
        old_mart_head.folders[0] in stdout
        and fact_head.folders[0].split("/")[0] not in stdout
    )


def test_full_refresh_restores_rows_missed_by_incremental_merge(
    run, warehouse, messy_shop
):
    fact_table = warehouse.table("fact_orders")
    fact_table.replace(fact_table.read().filter("order_date > DATE '2024-12-01'"))
    assert run("build", "--marts", "fact_orders", "--full-refresh", *NOW_ARGS) == 0
    assert_tables_equal(fact_table.read(), run_reference_sql("fact_orders", messy_shop))


def test_sql_can_read_staging_marts_seeds_snapshots_and_ingested_events(
    run, messy_shop, tmp_path
):
    statement = """
        SELECT
            (SELECT count(*) FROM stg_marketing_events) AS events,
            (SELECT count(*) FROM dim_customers) AS customers,
            (SELECT count(*) FROM snap_customer_status WHERE valid_to IS NULL) AS open_versions,
            (SELECT max(tax_rate_pct) FROM tax_rates) AS highest_rate"""
    assert (
        run("sql", statement, "--output", str(tmp_path / "out"), "--format", "csv") == 0
    )
    (row,) = csv.DictReader(next(tmp_path.glob("out/*.csv")).read_text().splitlines())
    event_count = run_reference_sql("ingest_and_stage_events", messy_shop).num_rows
    assert [Decimal(value) for value in row.values()] == [event_count, 41, 41, 20]


def test_check_fails_on_violations_and_stores_failing_rows(run, warehouse, messy_shop):
    assert run("check", "--models", "tax_rates", "agg_customer_ltv") == 0
    assert (
        run(
            "check",
            "--models",
            "stg_products",
            "--warn",
            "dq_unique.*",
            "dq_not_null.stg_products.*",
        )
        == 0
    )
    assert (
        run(
            "check",
            "--models",
            "stg_reviews",
            "--warn",
            "dq_not_null.*",
            "--store-failures",
        )
        == 1
    )
    assert_tables_equal(
        warehouse.table("failures/dq_ratings.stg_reviews").read(),
        run_reference_sql("dq_ratings", messy_shop),
    )


def test_stored_failures_are_cleared_when_check_passes(run, warehouse):
    failures_table = warehouse.table("failures/dq_unique.tax_rates.country_code")
    failures_table.replace(warehouse.table("tax_rates").read())
    assert run("check", "--models", "tax_rates", "--store-failures") == 0
    assert failures_table.read().isEmpty()


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_export_preserves_microsecond_precision(spark, messy_shop, tmp_path, kind):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "stg_payments",
                "--landing",
                messy_shop,
                "--output",
                output_dir,
                "--format",
                kind,
            ]
        )
        == 0
    )
    exported_df = spark.read.load(
        output_dir, kind, stg_payments(spark, messy_shop).schema, **READ_OPTIONS[kind]
    )
    assert_tables_equal(exported_df, run_reference_sql("stg_payments", messy_shop))


@pytest.mark.usefixtures("run")
def test_fetch_window_for_new_feed_covers_full_history(warehouse, capsys):
    assert (
        main(["windows", "new-feed", "--warehouse", warehouse.folder, *NOW_ARGS]) == 0
    )
    assert (
        capsys.readouterr().out
        == "new-feed 2023-01-01T00:00:00Z 2025-01-01T12:00:00Z\n"
    )


def test_stream_writes_output_table_to_warehouse(spark, run, warehouse, messy_shop):
    assert run("stream", "current_orders") == 0
    job = CurrentOrders(
        Landing(spark, messy_shop), warehouse.path("streams/current_orders")
    )
    assert_tables_equal(job.read(), run_reference_sql("orders_current", messy_shop))


@pytest.mark.usefixtures("spark")
def test_freshness_fails_only_above_error_threshold(messy_shop, capsys):
    assert (
        main(
            ["freshness", "--landing", messy_shop, "--now", "2025-01-01T07:00:00+01:00"]
        )
        == 0
    )
    assert "warn  raw_marketing_events" in capsys.readouterr().out
    assert (
        main(["freshness", "--landing", messy_shop, "--now", "2025-01-01T06:00:01"])
        == 1
    )


@pytest.mark.usefixtures("spark")
def test_queries_can_be_listed_and_shown(messy_shop, capsys):
    assert main(["list"]) == 0
    assert "dq_ratings" in capsys.readouterr().out
    assert main(["query", "dq_ratings", "--landing", messy_shop, "--show", "2"]) == 0
    assert "review_id" in capsys.readouterr().out
