"""Test anchor-based substring deduplication against a brute-force n-gram index."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    apply_random_edits,
    create_test_df,
    random_words,
    split_words,
)
from tests.support.tables import values
from tillhouse.llm import queries
from tillhouse.llm.substrings import remove_repeated_passages


def expected_deduplicated_rows(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram.update(
            (ngram, doc_id) for _, ngram in enumerate_ngrams(split_words(text))
        )
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate_ngrams(words) if doc_id is not None else []:
            removed_indices.update(
                range(start, start + window) if min_id_by_ngram[ngram] < doc_id else []
            )
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 8 << 20), (7, 2000), (2, 2000), (1, 8 << 20)]
)
def test_matches_brute_force_ngram_index(spark, window, shard_bytes):
    rng = random.Random(window)
    passages = [
        random_words(rng, length) for length in (window, window + 1, 2 * window, 150)
    ] + [["echo"] * 120]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in rng.sample(range(500), 120):
        words = random_words(rng, rng.randrange(60))
        for passage in rng.sample(passages, rng.randrange(3)):
            words += apply_random_edits(rng, passage, rng.randrange(2)) + random_words(
                rng, rng.randrange(3)
            )
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [
        rows[-1],
        (None, " ".join(passages[3])),
        (600, " ".join(random_words(rng, 50_000) + passages[3])),
    ]

    result_rows = remove_repeated_passages(
        create_test_df(spark, rows), window, shard_bytes
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result_rows
    )
    assert sort_nulls_first(actual) == sort_nulls_first(
        expected_deduplicated_rows(rows, window)
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e a b c"), (2, "x\na  b c d\ty\n\nc d e"), (3, None)]
    result_df = remove_repeated_passages(create_test_df(spark, rows), window=3)
    assert values(result_df, "doc_id", "text", "spans") == [
        (*rows[0], []),
        (2, "x\ny\n\n", [(1, 5), (6, 9)]),
        (3, None, []),
    ]


def test_texts_are_shuffled_once(spark, small_shop):
    result_df = remove_repeated_passages(
        queries.read_table(spark, small_shop, "documents")
    )
    result_df.collect()
    executed_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        executed_plan.count("FileScan") == 1 and "hashpartitioning" not in executed_plan
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_test_df(spark, [])).isEmpty()
