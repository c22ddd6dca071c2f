"""Validate approximate aggregations against exact results, and channel attribution against a reference Markov chain."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from tests.support.compare import run_reference_sql
from tests.support.tables import values, write_landing_zone
from tillhouse.analytics import queries


@pytest.fixture(params=["large_shop", "messy_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def get_populated_rows(model: str, landing_dir: str, *columns: str) -> list[dict]:
    """Return the model's reference rows where the given columns are neither null nor empty."""
    return [
        row
        for row in run_reference_sql(model, landing_dir).to_pylist()
        if all(row[name] not in (None, "") for name in columns)
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_audience_estimates(rows, browsers: int, customers: int) -> None:
    for estimate, column in ((browsers, "anonymous_id"), (customers, "customer_id")):
        exact_count = len({row[column] for row in rows} - {None, ""})
        assert abs(estimate - exact_count) <= (
            max(0.05 * exact_count, 2) if exact_count else 0
        )


def assert_percentile(
    sorted_values: list, value, percentile: float, slack: float
) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert (
        100 * upper_rank / len(sorted_values) >= percentile - slack
        and 100 * lower_rank / len(sorted_values) <= percentile + slack
    )


def test_campaign_reach_is_within_five_percent(spark, shop):
    events = get_populated_rows(
        "stg_marketing_events", shop, "campaign_id", "occurred_at"
    )
    events_by_period = group_rows(
        events, lambda row: (row["campaign_id"], f"{row['occurred_at']:%Y-%m}")
    )
    events_by_period |= group_rows(events, lambda row: (row["campaign_id"], "all"))
    result = values(queries.approx_campaign_reach(spark, shop))
    assert [row[:3] for row in result] == sorted(
        (*key, len(rows)) for key, rows in events_by_period.items()
    )
    for campaign, period, _, browsers, customers in result:
        assert_audience_estimates(
            events_by_period[campaign, period], browsers, customers
        )


def test_active_customers_are_within_five_percent(spark, shop):
    sessions = get_populated_rows("stg_sessions", shop, "session_started_at")
    sessions_by_day = group_rows(sessions, lambda row: row["session_started_at"].date())
    result = values(queries.approx_active_customers(spark, shop))
    assert [row[:2] for row in result] == sorted(
        (day, len(rows)) for day, rows in sessions_by_day.items()
    )
    for day, _, customers, browsers in result:
        assert_audience_estimates(
            [
                row
                for offset in range(30)
                for row in sessions_by_day[day - timedelta(offset)]
            ],
            browsers,
            customers,
        )


def test_ltv_segment_thresholds_are_within_one_percent_of_quartiles(spark, shop):
    buyers = [
        row
        for row in run_reference_sql("dim_customers", shop).to_pylist()
        if row["has_ever_ordered"]
    ]
    result = values(queries.approx_ltv_segments(spark, shop))
    assert [row[:2] for row in result] == sorted(
        (row["customer_id"], row["lifetime_value"]) for row in buyers
    )
    (thresholds,) = {row[2:5] for row in result}
    for threshold, percentile in zip(thresholds, (25, 50, 75)):
        assert_percentile(
            sorted(row[1] for row in result), threshold, percentile, slack=1
        )
    for _, value, *_, quartile, segment in result:
        assert quartile == 1 + bisect_left(thresholds, value)
        assert segment == ["new", "potential", "loyal", "vip"][quartile - 1]


def test_session_percentiles_are_within_half_a_percent(spark, shop):
    duration_col = "session_duration_seconds"
    sessions = [
        row
        for row in get_populated_rows("stg_sessions", shop, duration_col)
        if row[duration_col] >= 0
    ]
    groups = group_rows(sessions, lambda row: (row["channel"], row["device_type"]))
    result = values(queries.approx_session_durations(spark, shop))
    assert {row[:2]: row[2] for row in result} == {
        key: len(rows) for key, rows in groups.items()
    }
    for channel, device, _, *estimates in result:
        for estimate, percentile in zip(estimates, (50, 90, 99)):
            assert_percentile(
                sorted(row[duration_col] for row in groups[channel, device]),
                estimate,
                percentile,
                slack=0.5,
            )


def assert_top_products(spark, landing_dir: str) -> None:
    event_types = ("add_to_cart", "wishlist_add", "purchase")
    events = [
        row
        for row in run_reference_sql("stg_marketing_events", landing_dir).to_pylist()
        if row["event_type"] in event_types
    ]
    exact_counts = Counter(
        key
        for row in events
        if None not in (key := (row["event_month"], row["product_id"]))
    )
    totals = Counter(month for month, _ in exact_counts.elements())
    result = values(queries.approx_top_event_products(spark, landing_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    }
    for month, product, estimate, total in result:
        assert total == totals[month]
        assert (
            abs(estimate - exact_counts[month, product])
            <= 0.005 * total
            <= exact_counts[month, product]
        )


def test_top_products_include_all_heavy_hitters(spark, shop):
    assert_top_products(spark, shop)


def test_top_products_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    products = [
        -1 if n % 100 == 0 else -2 if n % 250 == 1 else -3 if n % 3 == 0 else n
        for n in range(30_000)
    ]
    events = [
        {
            "event_id": str(index),
            "event_type": "purchase",
            "occurred_at": "2024-01-01",
            "product_id": product,
        }
        for index, product in enumerate(products)
    ]
    assert_top_products(
        spark, write_landing_zone(tmp_path, raw_marketing_events=events)
    )


def test_removal_effects_match_reference_markov_chain(spark, shop):
    sessions = get_populated_rows(
        "stg_sessions", shop, "anonymous_id", "session_started_at", "channel"
    )
    sessions.sort(
        key=lambda row: (
            row["anonymous_id"],
            row["session_started_at"],
            row["session_id"],
        )
    )
    state_index = {
        channel: index
        for index, channel in enumerate(sorted({row["channel"] for row in sessions}))
    }
    start_state, conversion_state, null_state = range(
        len(state_index), len(state_index) + 3
    )
    transitions = np.zeros((start_state + 1, null_state + 1))
    for _, visitor_sessions in groupby(sessions, lambda row: row["anonymous_id"]):
        current_state = start_state
        for session in visitor_sessions:
            transitions[current_state, state_index[session["channel"]]] += 1
            transitions[state_index[session["channel"]], conversion_state] += session[
                "did_convert"
            ]
            current_state = (
                start_state
                if session["did_convert"]
                else state_index[session["channel"]]
            )
        transitions[current_state, null_state] += current_state != start_state

    def compute_conversion_prob(*removed_states: int) -> float:
        probs = transitions / transitions.sum(axis=1, keepdims=True)
        probs[:, list(removed_states)] = 0
        return np.linalg.solve(
            np.eye(conversion_state) - probs[:, :conversion_state],
            probs[:, conversion_state],
        )[start_state]

    expected_effects = np.array(
        [
            1 - compute_conversion_prob(index) / compute_conversion_prob()
            for index in state_index.values()
        ]
    )
    channels, counts, actual_effects, credits = zip(
        *values(queries.channel_removal_attribution(spark, shop))
    )
    assert dict(zip(channels, counts)) == Counter(row["channel"] for row in sessions)
    assert actual_effects == pytest.approx(expected_effects, abs=1e-12)
    assert credits == pytest.approx(
        transitions[:, conversion_state].sum()
        * expected_effects
        / expected_effects.sum(),
        abs=1e-8,
    )


@pytest.mark.parametrize(
    ("converted", "email", "social"), [("true", 1.0, 0.0), ("false", None, None)]
)
def test_non_converting_channel_gets_no_credit(
    spark, tmp_path, converted, email, social
):
    sessions = [
        {
            "id": 1,
            "anonymous_id": "a",
            "session_start": "2024-01-01",
            "channel": "email",
            "converted": converted,
        },
        {
            "id": 2,
            "anonymous_id": "a",
            "session_start": "2024-01-02",
            "channel": "social",
        },
    ]
    result = queries.channel_removal_attribution(
        spark, write_landing_zone(tmp_path, raw_sessions=sessions)
    )
    assert values(result) == [("email", 1, email, email), ("social", 1, social, social)]


def test_attribution_scales_to_five_thousand_channels(spark, tmp_path):
    """Each journey starts in a unique channel and converts in the shared direct channel."""
    first_touches = [
        {
            "id": n,
            "anonymous_id": f"{n}",
            "session_start": "2024-01-01",
            "channel": f"{n}",
        }
        for n in range(4999)
    ]
    last_touches = [
        session | {"id": session["id"] + 4999, "channel": "direct", "converted": "true"}
        for session in first_touches
    ]
    landing_dir = write_landing_zone(
        tmp_path, raw_sessions=first_touches + last_touches
    )
    *first_touch_rows, direct_row = values(
        queries.channel_removal_attribution(spark, landing_dir)
    )
    assert direct_row == ("direct", 4999, pytest.approx(1), pytest.approx(4999 / 2))
    assert len(first_touch_rows) == 4999 and np.allclose(
        [row[1:] for row in first_touch_rows], (1, 1 / 4999, 0.5)
    )
