"""Test each data quality check type against known violations, and validation when loading seed files."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_tables_equal, run_reference_sql
from tests.support.tables import values, write_landing_zone
from tillhouse.plans.seeding import load_seeds
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import declared, queries, suite
from tillhouse.quality.checks import (
    AcceptedValues,
    AtMostOne,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from tillhouse.sources.constants import create_literal_df

# Each case is (check, expected failure count, IDs of the violating rows).
VIOLATION_CASES = [
    (NotNull("child", "colour"), 2, [4, 5]),
    (NotNull("child", "id"), 0, []),
    (Unique("child", "colour"), 1, [2, 3]),
    (AcceptedValues("child", "colour", ("red",)), 1, [2, 3]),
    (Relationship("child", "parent_id", parent="parent", row_id="id"), 2, [2, 3]),
    (AtMostOne("one_late_child", "child", where="id > 2", per="parent_id"), 1, [4, 5]),
    (Rule("small_parent", "child", forbids="parent_id < 5", shows=("id",)), 1, [1]),
]


@pytest.fixture
def models(spark):
    child_rows = [
        (1, "red", 1),
        (2, "", 9),
        (3, "", 9),
        (4, None, None),
        (5, None, None),
    ]
    return {
        "child": create_literal_df(
            spark, child_rows, "id int, colour string, parent_id int"
        ),
        "parent": create_literal_df(
            spark, [(1,), (1,), (2,), (None,)], "parent_id int"
        ),
    }


def test_report_includes_passing_and_failing_checks(models):
    report_df = suite.run_checks(models, [check for check, _, _ in VIOLATION_CASES])
    expected = [
        (check.name, "child", check.column, count, "fail" if count else "pass")
        for check, count, _ in VIOLATION_CASES
    ]
    assert values(report_df) == sorted(expected)


@pytest.mark.parametrize(
    ("check", "ids"), [(check, ids) for check, _, ids in VIOLATION_CASES], ids=str
)
def test_check_returns_violating_rows(models, check, ids):
    assert values(check.violations(models), "id") == [(row_id,) for row_id in ids]


def test_assert_checks_pass_reports_every_failure(models):
    with pytest.raises(
        suite.QualityError, match="dq_not_null.child.colour: 2"
    ) as exc_info:
        suite.assert_checks_pass(models, [check for check, _, _ in VIOLATION_CASES])
    assert exc_info.value.failures == {
        check: count for check, count, _ in VIOLATION_CASES if count
    }


def test_declared_checks_are_complete_and_unique():
    counts_by_type = Counter(type(check) for check in declared.CHECKS)
    assert counts_by_type == {
        NotNull: 64,
        Unique: 19,
        AcceptedValues: 16,
        Relationship: 7,
        Rule: 6,
        AtMostOne: 1,
    }
    assert len(set(map(str, declared.CHECKS))) == 113


def test_customer_lifespan_rule_detects_negative_lifespan(spark):
    reversed_dates = date(2024, 1, 2), date(2024, 1, 1)
    schema = """
        customer_id int, full_name string, first_order_date date, most_recent_order_date date,
        customer_lifespan_days int"""
    customers_df = create_literal_df(
        spark, [(1, "A", *reversed_dates, -1), (2, "B", None, None, 0)], schema
    )
    assert values(
        declared.CUSTOMER_LIFESPAN.violations({"dim_customers": customers_df})
    ) == [(1, "A", *reversed_dates, -1)]


def test_every_current_order_is_stored_as_either_clean_or_quarantined(
    spark, messy_shop, tmp_path
):
    queries.orders_quarantine(spark, messy_shop, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    clean_df, quarantined_df = (
        warehouse.table(name).read() for name in ("orders_clean", "orders_quarantine")
    )
    assert_tables_equal(
        clean_df.unionByName(quarantined_df.drop("reasons")),
        run_reference_sql("orders_current", messy_shop),
    )


def test_split_and_refunded_payments_are_not_duplicate_charges(spark, tmp_path):
    cents_by_order = {1: [500, 500], 2: [1000, 1000, 1000], 3: [1000, 1000, -1000]}
    payments = [
        {
            "id": 10 * order_id + n,
            "order_id": order_id,
            "amount_cents": abs(cents),
            "status": "success" if cents > 0 else "refunded",
        }
        for order_id, amounts in cents_by_order.items()
        for n, cents in enumerate(amounts)
    ]
    landing_dir = write_landing_zone(
        tmp_path,
        raw_orders=[{"id": n, "total_cents": 1000} for n in cents_by_order],
        raw_payments=payments,
    )
    assert values(
        queries.duplicate_charges(spark, landing_dir),
        "order_id",
        "charges",
        "refundable",
    ) == [(2, 3, 20)]


@pytest.fixture
def load_rates(spark, tmp_path):
    """Return a function that loads one country and the given tax rate CSV lines into the ``tmp_path`` warehouse."""
    header = "country_code,country_name,region,sub_region,currency_code,currency_name"
    (tmp_path / "country_codes.csv").write_text(
        f'{header}\nXA,"Île, ""The""", North ,"",,NA\n', encoding="utf-8"
    )

    def write_and_load(
        *lines: str,
        header: str = "country_code,tax_rate_pct,tax_name,applies_to_digital_goods",
    ) -> None:
        (tmp_path / "tax_rates.csv").write_text("\n".join([header, *lines]))
        load_seeds(Warehouse(spark, str(tmp_path)), str(tmp_path))

    return write_and_load


def test_seeds_preserve_values_and_are_overwritten_only_by_valid_files(
    spark, load_rates, tmp_path
):
    load_rates("XB,1,VAT,false")
    load_rates("XA,7.5,VAT,true")
    with pytest.raises(suite.QualityError, match="dq_unique.tax_rates.country_code"):
        load_rates("XA,1,VAT,true", "XA,,VAT,true")
    with pytest.raises(Exception, match="tax_rates.csv"):
        load_rates("XA,seven,VAT,true")
    with pytest.raises(Exception, match="tax_rates.csv"):
        load_rates(
            "XA,1,VAT,true",
            header="country_code,rate,tax_name,applies_to_digital_goods",
        )

    warehouse = Warehouse(spark, str(tmp_path))
    assert values(warehouse.table("tax_rates").read()) == [
        ("XA", Decimal("7.5"), "VAT", True)
    ]
    assert values(warehouse.table("country_codes").read()) == [
        ("XA", 'Île, "The"', " North ", "", None, "NA")
    ]
