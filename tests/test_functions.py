"""Column functions on hand-picked values, in a session whose time zone is not UTC."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import labels, numbers, text, times
from tillhouse.sources.constants import create_literal_df


@pytest.fixture
def check(stressed):
    """Assert that a function maps each key of ``cases``, one value or a tuple of them, to its value."""

    def run(function, types: str, cases: dict) -> None:
        schema = ", ".join(
            f"c{place} {kind}" for place, kind in enumerate(types.split())
        )
        frame = create_literal_df(
            stressed,
            [key if isinstance(key, tuple) else (key,) for key in cases],
            schema,
        )
        results = frame.select(function(*frame.columns)).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return run


def test_trimming_removes_spaces_but_not_tabs(check):
    check(
        text.blank_to_null,
        "string",
        {"  a b ": "a b", "\ta\n": "\ta\n", "   ": None, "": None, None: None},
    )
    check(text.lower_trimmed, "string", {" ÅSA ": "åsa", " ": ""})
    check(text.upper_trimmed, "string", {" é ": "É", None: None})


def test_title_case_starts_words_after_spaces_and_most_punctuation(check):
    cases = {
        " st.ann's-on-sea ": "St.Ann's-On-Sea",
        "ÖSTRA  VIK": "Östra  Vik",
        "a=b`c": "A=b`c",
        "new- town,\tnorth_end": "New- Town,\tNorth_End",
        "3rd street": "3rd Street",
        "": "",
        None: None,
    }
    check(text.title_case, "string", cases)


def test_only_the_word_true_is_a_true_flag(check):
    check(
        text.parse_flag,
        "string",
        {" TRUE ": True, "true\t": False, "1": False, "": False, None: False},
    )


def test_json_must_be_exactly_one_object(check):
    # The broken documents are made up for the test.
    broken = [
        '{"k": "v"',
        '{"k": "v"} x',
        '{"k": "v"},{"k": "w"}',
        '[{"k": "v"}]',
        "{'k': 'v'}",
        "null",
        "",
        None,
    ]
    cases = {
        ' {"k": "v"} ': ("v",),
        '{"K": "v"}': (None,),
        '{"k": "v"}]}': None,
    } | dict.fromkeys(broken)
    check(lambda column: text.parse_json_object(column, "k string"), "string", cases)


def test_surrogate_key_is_the_md5_of_the_joined_fields(check):
    cases = {(-1, "a"): hashlib.md5(b"-1-a").hexdigest(), (1, None): None}
    check(text.surrogate_key, "bigint string", cases)


def test_dates_are_read_only_in_their_exact_shapes(check):
    unreadable = dict.fromkeys(
        [
            "2024-02-30",
            "2024-2-3",
            " 2024-02-03",
            "2024-02-03\n",
            "2024",
            "0000-01-01",
            None,
        ]
    )
    shapes = ["2024-02-03", "03-02-2024", "02/03/2024", "2024/02/03"]
    check(
        times.parse_any_date,
        "string",
        dict.fromkeys(shapes, date(2024, 2, 3)) | unreadable | {"13/01/2024": None},
    )
    check(
        times.parse_date,
        "string",
        dict.fromkeys(shapes) | {shapes[0]: date(2024, 2, 3)} | unreadable,
    )


def test_times_are_read_as_utc(check):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500_000),
    }
    unreadable = [
        "2024-03-10T02:30",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00+01:00",
        "2024-03-10 02:30:00.1234567",
    ]
    check(times.parse_time, "string", cases | dict.fromkeys(unreadable))


def test_differences_count_the_boundaries_crossed(check):
    before = datetime(2024, 3, 10, 1, 59, 59, 900_000)
    after = datetime(2024, 3, 10, 2, 0, 0, 100_000)
    cases = {
        (before, after): 1,
        (after, before): -1,
        (after, after): 0,
        (None, after): None,
    }
    check(times.seconds_between, "timestamp_ntz timestamp_ntz", cases)
    check(times.minutes_between, "timestamp_ntz timestamp_ntz", cases)
    check(
        times.months_between, "date date", {(date(2023, 12, 31), date(2024, 1, 1)): 1}
    )


def test_periods_start_on_time_also_before_1970(check):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23),
        None: None,
    }
    check(lambda column: times.period_start(column, 3600), "timestamp_ntz", cases)


def test_cents_become_exact_dollars(check):
    cases = {
        12345: Decimal("123.45"),
        -1: Decimal("-0.01"),
        10**17 + 1: Decimal(10**15) + Decimal("0.01"),
        None: None,
    }
    check(numbers.cents_to_dollars, "bigint", cases)
    check(
        lambda column: numbers.cents_to_dollars(column, 0),
        "bigint",
        {150: 2, -150: -2, 149: 1},
    )


def test_money_is_summed_to_the_cent(stressed):
    amounts = [
        (Decimal("999999999999999.99"),),
        (Decimal("-0.29"),),
        (Decimal("0.57"),),
        (None,),
    ]
    frame = create_literal_df(stressed, amounts, "amount decimal(18,2)")
    total, mean = frame.agg(
        numbers.sum_money("amount"), numbers.mean_money("amount")
    ).first()
    assert (total, mean) == (
        Decimal("1000000000000000.27"),
        Decimal("333333333333333.42"),
    )


def test_ratios_are_rounded_once_and_away_from_zero(check):
    cases = {
        (1, 8): Decimal("0.13"),
        (-1, 8): Decimal("-0.13"),
        (49_999_999, 10**10): 0,
        (1, 0): None,
    }
    check(numbers.ratio, "bigint bigint", cases)


def test_labels_fall_back_for_null_and_unlisted_values(check):
    check(
        lambda column: labels.map_to_label(column, {1: "a", 2: "a"}, "z"),
        "int",
        {1: "a", 2: "a", 3: "z", None: "z"},
    )
    check(
        lambda column: labels.holds(F.col(column) > 0),
        "int",
        {1: True, 0: False, None: False},
    )
