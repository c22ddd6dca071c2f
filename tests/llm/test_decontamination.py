"""Test contamination detection with a positional index against a brute-force scan."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    create_test_df,
    random_words,
    uses_python_udf,
)
from tests.support.tables import values
from tillhouse.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - window + 1, bool(terms))):
            ngram_index.setdefault(tuple(terms[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        terms = extract_terms(text)
        hits = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(terms) - length + 1):
                if item_ids := ngram_index.get(tuple(terms[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(terms), len(hits), sorted(map(str, matched_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(terms)


@pytest.mark.parametrize(
    ("window", "rare_terms", "vocabulary"), [(13, 2, 500), (4, 1, 6), (4, 3, 6)]
)
def test_matches_brute_force_scan(stressed, window, rare_terms, vocabulary):
    rng = random.Random(3)
    texts = [
        random_words(rng, length, vocabulary)
        for length in (1, 3, 12, 13, 14, 30, 30, 40, 15, 15, 20)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(texts)]
    items += [
        (20, items[5][1]),
        (5, "NAÏVE 東京"),
        (21, "naïve, 東京"),
        (None, "any id"),
        (22, None),
        (23, "?!"),
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(80):
        excerpt = rng.choice(texts)[rng.randrange(3) :]
        words = random_words(
            rng, rng.choice([0, 5, 400]), vocabulary
        ) + excerpt * rng.randint(0, 2)
        rows.append((doc_id, rng.choice([" ", "_", ",\n"]).join(words).upper()))
    rows.append((80, " ".join(random_words(rng, 100_000) + texts[6])))

    result_df = find_contamination(
        create_test_df(stressed, rows),
        create_test_df(stressed, items, BENCHMARK_SCHEMA),
        window,
        rare_terms=rare_terms,
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert values(result_df, *columns) == sort_nulls_first(
        expected_contamination(rows, items, window)
    )
    assert not uses_python_udf(result_df)


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = create_test_df(
        spark, [(1, "needle" + " hay" * 19), (2, "needle" + " hay" * 20)]
    )
    result_df = find_contamination(
        docs, create_test_df(spark, [(1, "needle")], BENCHMARK_SCHEMA)
    )
    assert values(result_df, "doc_id", "n_hit", "contaminated", "size") == [
        (1, 1, True, "extra"),
        (2, 1, False, "extra"),
    ]


def test_proximity_match_allows_term_offsets_within_slop(spark):
    rows = [
        (1, "red green blue black"),
        (2, "red green and blue black"),
        (3, "red green and also then blue black"),
    ]
    result_df = find_contamination(
        create_test_df(spark, rows),
        create_test_df(spark, [(7, "red green blue black")], BENCHMARK_SCHEMA),
        slop=1,
    )
    matches = {
        row.doc_id: [(match.positions, match.exact) for match in row.matches]
        for row in result_df.collect()
    }
    assert matches == {1: [([0, 1, 2, 3], True)], 2: [([0, 1, 3, 4], False)], 3: []}


def test_handles_empty_inputs(spark):
    assert find_contamination(
        create_test_df(spark, []), create_test_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert values(
        find_contamination(
            create_test_df(spark, [(1, "a")]),
            create_test_df(spark, [], BENCHMARK_SCHEMA),
        ),
        "n_hit",
    ) == [(0,)]
