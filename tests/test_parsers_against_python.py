"""Fuzz the text parsers against pure Python references using thousands of randomly mutated strings."""

import json
import random
import re
import string
from datetime import datetime

from tillhouse.functions.text import title_case
from tillhouse.functions.times import parse_any_date, parse_time
from tillhouse.ingestion.pages import REQUIRED_FIELDS, parse_pages
from tillhouse.sources.constants import create_literal_df


def mutate_strings(originals: list[str], alphabet: str) -> list[tuple[str]]:
    """Return the original strings plus variants with up to three characters removed, replaced or inserted."""
    rng, texts = random.Random(0), set(originals)
    for text in rng.choices(originals, k=6000):
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.choice([0, 1, 1]) :]
            )
        texts.add(text)
    return [(text,) for text in sorted(texts)]


def assert_matches_reference(df, reference_fn) -> None:
    assert [
        (text, value) for text, value in df.collect() if value != reference_fn(text)
    ] == []


def test_parse_any_date_matches_reference(stressed):
    def reference_parse_date(text: str):
        for date_format in ("YYYY-MM-DD", "DD-MM-YYYY", "MM/DD/YYYY", "YYYY/MM/DD"):
            if re.fullmatch(re.sub("[YMD]", "[0-9]", date_format), text):
                fields = (
                    int(text[date_format.index(token) :][: len(token)])
                    for token in ("YYYY", "MM", "DD")
                )
                try:
                    return datetime(*fields).date()
                except ValueError:
                    return None

    texts = mutate_strings(
        ["2024-02-29", "31-12-2000", "10/30/1900", "0001/01/31"], "0123456789-/ \n+٣"
    )
    assert_matches_reference(
        create_literal_df(stressed, texts, "text string").select(
            "text", parse_any_date("text")
        ),
        reference_parse_date,
    )


def test_parse_time_matches_reference(stressed):
    def reference_parse_time(text: str):
        pattern = (
            r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?Z?)?"
        )
        if match := re.fullmatch(pattern, text, re.ASCII):
            *fields, fraction = match.groups("0")
            try:
                return datetime(*map(int, fields), int(fraction.ljust(6, "0")))
            except ValueError:
                return None

    texts = mutate_strings(
        ["2024-02-29", "2024-03-10 02:50:50", "1969-12-31T23:59:59.00009Z"],
        "0123456789-:.TZ \n+",
    )
    assert_matches_reference(
        create_literal_df(stressed, texts, "text string").select(
            "text", parse_time("text")
        ),
        reference_parse_time,
    )


def test_title_case_matches_reference(stressed):
    delimiters = set(string.whitespace + string.punctuation) - set("'`=")

    def reference_title_case(text: str) -> str:
        text = text.strip(" ")
        return "".join(
            char.upper() if previous_char in delimiters else char.lower()
            for previous_char, char in zip(" " + text, text)
        )

    texts = mutate_strings(
        ["st.ann's-on-sea", "ÖSTRA vik 2b", "ёлка"],
        string.whitespace + string.punctuation + "éÅ1 –😀",
    )
    assert_matches_reference(
        create_literal_df(stressed, texts, "text string").select(
            "text", title_case("text")
        ),
        reference_title_case,
    )


def test_page_validation_matches_reference(stressed):
    def reference_count_events(body: str) -> int | None:
        try:
            page = json.loads(body)
        except ValueError:
            return None
        events = page.get("data", []) if isinstance(page, dict) else None
        if isinstance(events, list) and all(
            isinstance(event, dict) for event in events
        ):
            return (
                None
                if None
                in [event.get(field) for event in events for field in REQUIRED_FIELDS]
                else len(events)
            )

    event = {
        "event_id": "a",
        "event_type": "b",
        "occurred_at": "c",
        "properties": {"k": [1, None]},
        "more": {},
    }
    pages = [
        {"data": [event], "meta": {"has_more": True}},
        {"meta": [], "data": []},
        {},
    ]
    texts = mutate_strings([json.dumps(page) for page in pages], "{}[],:\"'\\ \n01x")
    parsed_df = parse_pages(
        create_literal_df(stressed, texts, "text string").selectExpr(
            "text", "text AS body"
        )
    )
    assert_matches_reference(
        parsed_df.selectExpr("text", "if(problem IS NULL, size(events), NULL)"),
        reference_count_events,
    )
