"""Tests for business rules and their non-obvious edge cases, using a dataset small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.tables import create_raw_df, values, write_landing_zone
from tillhouse.models import products, staging
from tillhouse.models.graph import Models
from tillhouse.sources.scratch import materialize

NOW = datetime(2024, 6, 1, 12)


def order(
    order_id: int,
    customer_id: int | None,
    order_date: str,
    status: str = "delivered",
    **overrides,
) -> dict:
    row = {
        "id": order_id,
        "customer_id": customer_id,
        "order_date": order_date,
        "status": status,
        "total_cents": 10_000,
    }
    return row | {"_loaded_at": NOW} | overrides


def payment(
    payment_id: int,
    order_id: int,
    status: str = "success",
    cents: int = 10_000,
    **overrides,
) -> dict:
    row = {
        "id": payment_id,
        "order_id": order_id,
        "status": status,
        "amount_cents": cents,
        "payment_method": "upi",
    }
    return row | overrides


def collect_by_key(df, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Models:
    landing_dir = write_landing_zone(
        tmp_path_factory.mktemp("shop"),
        raw_customers=[
            {"id": customer_id, "signup_date": "2024-01-01", "country_code": "xa"}
            for customer_id in (1, 2, 3)
        ],
        raw_orders=[
            order(
                1,
                1,
                "2024-01-06",
                "placed",
                coupon_code="GONE",
                _loaded_at=datetime(2024, 1, 6),
            ),
            order(1, 1, "2024-01-06", updated_at="2024-01-05"),
            order(2, 1, "2024-01-20", " Returned "),
            order(3, 1, "03/04/2024", updated_at="2024-03-07 23:59:59"),
            order(4, 1, "soon", "placed"),
            order(5, 2, "2024-02-01", "cancelled"),
            order(6, 3, "2024-03-05"),
            order(7, None, "2024-03-05"),
        ],
        raw_payments=[
            payment(
                1,
                1,
                "failed",
                0,
                processed_at="2024-01-06 10:00:59",
                payment_method="paypal",
            ),
            payment(2, 1, processed_at="2024-01-06 10:01:00"),
            payment(3, 2),
            payment(4, 3, cents=5_000, payment_method="paypal"),
            payment(5, 6),
            payment(6, 6, "refunded", 13_000),
            payment(7, 7),
        ],
        raw_sessions=[
            {
                "id": 1,
                "channel": "Email",
                "customer_id": 2,
                "order_id": 1,
                "converted": "true",
            },
            {"id": 2, "channel": "email", "customer_id": 3, "order_id": 1},
            {"id": 3, "channel": "direct", "customer_id": 3},
        ],
        raw_marketing_events=[
            {
                "event_id": "a",
                "event_type": "Purchase",
                "campaign_id": "EMAIL",
                "occurred_at": "2024-01-31",
            },
            {
                "event_id": "b",
                "event_type": "purchase",
                "campaign_id": "EMAIL",
                "occurred_at": "2024-02-01",
            },
        ],
    )
    models = Models.over(spark, landing_dir, NOW)
    for name in ("order_ledger", "fact_orders"):
        models[name] = materialize(models[name])
    return models


@pytest.fixture(scope="module")
def fact(shop):
    return collect_by_key(shop.fact_orders, "order_id")


@pytest.fixture(scope="module")
def dimension(shop):
    return collect_by_key(shop.dim_customers, "customer_id")


def test_latest_order_version_overwrites_all_columns(fact):
    assert (fact[1].order_status, fact[1].coupon_code) == ("delivered", None)


def test_voided_orders_are_excluded_from_fact_and_customer_metrics(fact, dimension):
    assert sorted(fact) == [1, 3, 4, 6, 7]
    assert (
        dimension[1].total_orders,
        dimension[1].returned_orders,
        dimension[1].lifetime_value,
    ) == (3, 0, 150)
    assert (dimension[2].has_ever_ordered, dimension[2].churn_status) == (
        False,
        "never_ordered",
    )


def test_order_history_sorts_null_dates_last(fact):
    history = [
        (fact[n].customer_order_number, fact[n].previous_order_date) for n in (1, 3, 4)
    ]
    assert history == [(1, None), (2, date(2024, 1, 6)), (3, date(2024, 3, 4))]
    assert (fact[3].days_since_previous_order, fact[3].days_since_signup) == (58, 63)


def test_order_with_null_customer_is_retained(fact):
    assert (fact[7].is_first_order, fact[7].customer_tier, fact[7].country_code) == (
        True,
        None,
        None,
    )


def test_fulfilment_and_delivery_speed_for_open_and_backdated_orders(fact):
    speeds = [
        (fact[n].days_to_resolution, fact[n].delivery_speed) for n in (1, 3, 4, 6)
    ]
    assert speeds == [(-1, "same_day"), (3, "fast"), (None, "slow"), (0, "same_day")]
    assert fact[4].fulfilment_status == "unknown"
    assert [(fact[n].order_day_of_week, fact[n].is_weekend_order) for n in (1, 4)] == [
        ("Sat", True),
        (None, False),
    ]


def test_successful_payment_takes_precedence_over_failures_and_refunds(fact):
    assert (
        fact[1].payment_method,
        fact[1].had_payment_retry,
        fact[1].minutes_to_payment_success,
    ) == ("upi", True, 1)
    assert (
        fact[6].payment_status,
        fact[6].payment_is_refunded,
        fact[6].net_revenue,
    ) == ("success", False, -30)
    assert [fact[n].is_completed_order for n in (1, 3, 6)] == [True, True, False]


def test_unpaid_order_has_null_amounts_but_zero_revenue(fact):
    assert (
        fact[4].total_amount_collected,
        fact[4].net_revenue,
        fact[4].is_fully_paid,
    ) == (None, 0, False)


def test_ltv_quartiles_rank_all_buyers_and_exclude_non_buyers(dimension):
    segments = [
        (dimension[n].ltv_quartile, dimension[n].customer_segment) for n in (3, 1, 2)
    ]
    assert segments == [(1, "new"), (3, "loyal"), (None, "new")]


def test_preferred_payment_method_breaks_ties_alphabetically(dimension):
    assert dimension[1].preferred_payment_method == "paypal"


def test_rolling_average_skips_days_without_orders(shop):
    trend = values(
        shop.agg_revenue_daily, "order_date", "running_revenue_mtd", "revenue_7day_avg"
    )
    assert [row[1:] for row in trend] == [(100, 100), (50, 75), (150, Decimal("83.33"))]


def test_cohort_retention_omits_months_without_orders(shop):
    assert values(
        shop.agg_cohort_retention, "months_since_first_order", "retention_rate_pct"
    ) == [(0, 100), (2, 100)]


def test_revenue_share_denominator_includes_only_positive_values(shop):
    shares = values(shop.agg_customer_ltv, "customer_tier", "pct_of_total_revenue")
    assert shares == [("bronze", 100), ("no_purchase", -20)]


def test_funnel_fans_out_per_campaign_month_and_counts_order_once_per_session(shop):
    measures = ("total_revenue", "unique_customers", "total_marketing_events")
    funnel = values(shop.agg_funnel_conversion, "channel", *measures)
    assert funnel == [("direct", 0, 0, 0), ("email", 200, 1, 1), ("email", 200, 1, 1)]


def test_event_category_is_derived_from_raw_event_type(shop):
    categories = values(
        shop.stg_marketing_events, "event_id", "event_type", "event_category"
    )
    assert categories == [("a", "purchase", "other"), ("b", "purchase", "conversion")]


def test_customer_tier_and_churn_thresholds_are_inclusive(spark, tmp_path):
    cases = [
        (0, 29, "no_purchase", "highly_active"),
        (4_999, 30, "starter", "active"),
        (5_000, 59, "bronze", "active"),
        (19_999, 60, "bronze", "at_risk"),
        (20_000, 89, "silver", "at_risk"),
        (40_000, 90, "gold", "churned"),
    ]
    landing_dir = write_landing_zone(
        tmp_path,
        raw_customers=[{"id": customer_id} for customer_id in range(len(cases))],
        raw_orders=[
            order(n, n, str(NOW.date() - timedelta(case[1])))
            for n, case in enumerate(cases)
        ],
        raw_payments=[payment(n, n, cents=case[0]) for n, case in enumerate(cases)],
    )
    result = values(
        Models.over(spark, landing_dir, NOW).customer_profiles,
        "customer_id",
        "customer_tier",
        "churn_status",
    )
    assert [row[1:] for row in result] == [case[2:] for case in cases]


def test_product_tier_thresholds_are_inclusive_and_unrated_top_sellers_trigger_quality_alert(
    spark,
):
    prices = [None, 2_000, 5_000, 10_000]
    sales = [(1, 10_000), (2, 50_000), (3, 100_000)]
    ratings = [(3, 4), (3, 5)]
    product_rows = (
        {"id": product_id, "price_cents": price}
        for product_id, price in enumerate(prices)
    )
    item_defaults = {"quantity": 1, "discount_cents": 0}
    item_rows = (
        item_defaults
        | {"id": product_id, "product_id": product_id, "unit_price_cents": cents}
        for product_id, cents in sales
    )
    review_rows = (
        {"id": rating, "product_id": product_id, "rating": rating}
        for product_id, rating in ratings
    )
    dim_products_df = products.build_product_dimension(
        staging.clean_products(create_raw_df(spark, "raw_products", *product_rows)),
        staging.current_order_items(
            create_raw_df(spark, "raw_order_items", *item_rows)
        ),
        staging.clean_reviews(create_raw_df(spark, "raw_reviews", *review_rows)),
    )
    assert values(
        dim_products_df,
        "product_id",
        "price_tier",
        "performance_tier",
        "has_quality_alert",
        "is_top_rated",
    ) == [
        (0, "budget", "no_sales", False, False),
        (1, "value", "average", False, False),
        (2, "mid_range", "strong", True, False),
        (3, "premium", "hero", False, True),
    ]
