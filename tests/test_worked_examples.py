"""Test audits and analyses on small inputs with hand-computed results. All data is synthetic."""

from datetime import date, datetime

import pytest

from tests.support.tables import values, write_landing_zone
from tillhouse.catalogue import QUERIES
from tillhouse.models import orders as order_models


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name: str, *query_args, **tables):
        return QUERIES[name](spark, write_landing_zone(tmp_path, **tables), *query_args)

    return run_query


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def make_payments(cents_by_order: dict[int, list[int]]) -> list[dict]:
    charges = (
        (order_id, cents)
        for order_id, amounts in cents_by_order.items()
        for cents in amounts
    )
    return [
        {"id": n, "order_id": order_id, "status": "success", "amount_cents": cents}
        for n, (order_id, cents) in enumerate(charges)
    ]


def test_duplicate_charge_refunds_are_capped_at_order_overpayment(result):
    order_totals = {1: 10_000, 2: 12_500, 3: 7500, 4: 15_000}
    orders = [
        {"id": order_id, "total_cents": total}
        for order_id, total in order_totals.items()
    ]
    payments = make_payments(dict.fromkeys(order_totals, [5000, 5000, 2500, 2500]))
    refunds_df = result("duplicate_charges", raw_orders=orders, raw_payments=payments)
    assert values(refunds_df, "order_id", "refundable") == [
        (1, 50),
        (2, 25),
        (3, 25),
        (3, 50),
    ]


@pytest.mark.parametrize(
    ("new_year", "january"), [([], []), ([(1, "2025-01-01")], [(1, 1, 0, 1, 0, None)])]
)
def test_churn_is_not_reported_for_incomplete_month(result, new_year, january):
    purchases = [
        (1, "2024-09-30"),
        (2, "2024-09-01"),
        (2, "2024-10-01"),
        (1, "2024-12-24"),
        (3, "2024-12-31"),
        *new_year,
    ]
    orders = [
        {
            "id": n,
            "customer_id": customer_id,
            "order_date": order_date,
            "status": "delivered",
        }
        for n, (customer_id, order_date) in enumerate(purchases)
    ]
    payments = make_payments({order["id"]: [100] for order in orders})
    monthly_growth = values(
        result("customer_growth_monthly", raw_orders=orders, raw_payments=payments)
    )
    completed_months = [
        (9, 2, 2, 0, 0, 0),
        (10, 1, 0, 1, 0, 1),
        (11, 0, 0, 0, 0, 1),
        (12, 2, 1, 0, 1, 0),
    ]
    assert [
        (month.month, *counts) for month, *counts in monthly_growth
    ] == completed_months + january


def test_status_transitions_are_ordered_correctly_when_timestamps_tie(result):
    rows = [
        (1, "placed", 1),
        (1, "shipped", 1),
        (1, "delivered", 1),
        (2, "cancelled", 1),
        (2, "placed", 2),
    ]
    orders = [
        {
            "id": n,
            "status": status,
            "updated_at": "2024-01-01",
            "_loaded_at": day(load_day),
        }
        for n, status, load_day in rows
    ]
    orders.append({"id": 1, "status": "returned", "updated_at": "2024-01-02 12:00:00"})
    assert values(
        result("order_status_durations", raw_orders=orders),
        "from_status",
        "to_status",
        "avg_hours",
    ) == [
        ("cancelled", "placed", 0),
        ("delivered", "returned", 36),
        ("placed", "shipped", 0),
        ("shipped", "delivered", 0),
    ]


def test_arrival_delay_uses_latest_order_or_payment_load_time(result):
    orders = [
        {"id": n, "order_date": "2024-01-02", "_loaded_at": day(load_day)}
        for n, load_day in enumerate([1, 2, 2, 3])
    ]
    payments = [{"id": 1, "order_id": 2, "_loaded_at": day(9)}]
    delays_df = result("order_arrival_delays", raw_orders=orders, raw_payments=payments)
    assert values(delays_df) == [(0, 2, 50), (1, 1, 75), (7, 1, 100)]


def test_duplicate_accounts_match_transitively_and_ignore_blank_contacts(result):
    contacts = [
        ("a@x.test", None),
        (" A@x.test", "555-0100"),
        ("b@x.test", "(555) 0100"),
        ("", "n/a"),
        ("", "-"),
    ]
    customers = [
        {"id": n, "email": email, "phone": phone}
        for n, (email, phone) in enumerate(contacts, 1)
    ]
    assert values(result("duplicate_accounts", raw_customers=customers)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


def test_duplicate_reviews_require_identical_content(result):
    base_review = {
        "customer_id": 1,
        "product_id": 2,
        "rating": 5,
        "review_text": "Good",
    }
    overrides = [{}, {"rating": 4}, {}, {"review_text": "Good!"}]
    reviews = [
        base_review | {"id": review_id} | override
        for review_id, override in enumerate(overrides)
    ]
    assert values(
        result("duplicate_reviews", raw_reviews=reviews),
        "review_id",
        "original_review_id",
    ) == [(2, 0)]


def test_verified_review_requires_order_matching_customer_and_product(result):
    orders = [
        {"id": 1, "customer_id": 1},
        {"id": 2, "customer_id": 1, "status": "cancelled"},
    ]
    order_items = [
        {"id": order_id, "order_id": order_id, "product_id": 5} for order_id in (1, 2)
    ]
    review_keys = [(1, 1, 5), (9, 1, 5), (1, 2, 5), (1, 1, 6), (2, 1, 5)]
    reviews = [
        {
            "id": review_id,
            "order_id": order_id,
            "customer_id": customer_id,
            "product_id": product_id,
            "is_verified": "true",
        }
        for review_id, (order_id, customer_id, product_id) in enumerate(review_keys)
    ]
    unmatched_df = result(
        "unbacked_reviews",
        raw_orders=orders,
        raw_order_items=order_items,
        raw_reviews=[*reviews, {"id": 8}],
    )
    reasons = [
        "no_such_order",
        "other_customer",
        "product_not_ordered",
        "order_cancelled",
    ]
    assert values(unmatched_df, "review_id", "reason") == list(enumerate(reasons, 1))


def test_daily_volume_is_compared_with_trailing_baseline(result):
    row_counts_by_day = {1: 8, 2: 8, 3: 2, 5: 4}
    orders = [
        {"id": n, "_loaded_at": day(load_day)}
        for load_day, count in row_counts_by_day.items()
        for n in range(count)
    ]
    audit_df = result("source_volume_audit", 2, raw_orders=orders)
    assert values(audit_df, "load_date", "silent_days_before", "usual_rows", "volume")[
        1:
    ] == [
        (date(2024, 1, 2), 0, None, "unknown"),
        (date(2024, 1, 3), 0, 8, "low"),
        (date(2024, 1, 5), 1, 1, "high"),
    ]


def test_rejected_pages_include_rejection_reason(result):
    bodies = [
        '{"data": []}',
        None,
        "<html>Busy</html>",
        '{"data": [{"event_id": "a"}]}',
    ]
    pages = [{"page_id": page_id, "body": body} for page_id, body in enumerate(bodies)]
    rejected_df = result("ingest_rejected_pages", raw_event_pages=pages)
    assert values(rejected_df, "page_id", "problem") == [
        (1, "no_body"),
        (2, "malformed"),
        (3, "incomplete_event"),
    ]


def test_purchase_matches_nearest_order_within_one_hour(result):
    order_rows = [
        (3, "10:00:00", None),
        (2, "11:00:00", None),
        (4, "11:00:00", None),
        (5, "15:00:00", "cancelled"),
    ]
    orders = [
        {
            "id": n,
            "customer_id": 1,
            "created_at": f"2024-01-01 {time}",
            "status": status,
            "total_cents": 100 * n,
        }
        for n, time, status in order_rows
    ]
    purchase = {"event_type": "purchase", "customer_id": 1, "revenue_cents": 200}
    times = ["09:00:00", "10:30:00", "12:00:00", "12:00:01", "15:00:00", "later"]
    events = [
        purchase | {"event_id": event_id, "occurred_at": f"2024-01-01 {time}"}
        for event_id, time in zip("abcdef", times)
    ]
    matched_df = result(
        "tracked_purchase_matching", raw_orders=orders, raw_marketing_events=events
    )
    assert values(matched_df, "event_id", "order_id", "revenue_gap", "outcome") == [
        ("a", 3, -1, "differs"),
        ("b", 2, 0, "agrees"),
        ("c", 2, 0, "repeat"),
        ("d", None, None, "no_order"),
        ("e", 5, -3, "voided"),
        ("f", None, None, "unidentified"),
    ]


def test_customer_join_fan_out_fails_fact_orders_uniqueness_check(result, monkeypatch):
    original_fn = order_models.customer_attributes
    monkeypatch.setattr(
        order_models,
        "customer_attributes",
        lambda *args: original_fn(*args).union(original_fn(*args)),
    )
    duplicates_df = result(
        "dq_unique", raw_customers=[{"id": 1}], raw_orders=[{"id": 7, "customer_id": 1}]
    )
    assert values(duplicates_df) == [("fact_orders", "order_id", "7", 2)]
