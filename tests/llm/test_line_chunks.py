"""Test content-defined line chunking: chunk boundaries and deduplication."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    create_test_df,
    uses_python_udf,
    split_words,
)
from tests.support.tables import values
from tillhouse.llm.line_chunks import line_chunks, remove_repeated_chunks


def random_lines(rng, count):
    return [f"line {rng.random()}" for _ in range(count)]


def collect_chunks(spark, rows, min_lines=2):
    return dict(
        values(
            create_test_df(spark, rows).select("doc_id", line_chunks("text", min_lines))
        )
    )


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_reconstruct_text_and_respect_min_lines(spark, min_lines):
    rng = random.Random(1)
    rows = list(
        enumerate(
            "\n".join(random_lines(rng, count) + [""] * (count % 3))
            for count in (4, 5, 9, 40, 20_000)
        )
    )
    for (_, text), chunks in zip(rows, collect_chunks(spark, rows, min_lines).values()):
        assert "\n".join(chunks) == text
        assert min(chunk.count("\n") + 1 for chunk in chunks) >= min_lines


def test_deduplicates_passage_regardless_of_offset(spark):
    rng = random.Random(2)
    passage = random_lines(rng, 100)
    rows = [
        (offset, "\n".join(random_lines(rng, offset) + passage + random_lines(rng, 3)))
        for offset in range(8)
    ]
    removed_counts = dict(
        values(
            remove_repeated_chunks(create_test_df(spark, rows)),
            "doc_id",
            "n_removed_lines",
        )
    )
    assert removed_counts.pop(0) == 0 and all(
        85 <= count <= 100 for count in removed_counts.values()
    )


def test_surrounding_lines_only_affect_boundaries_at_passage_edges(spark):
    rng = random.Random(4)
    passages = [random_lines(rng, 10) for _ in range(10)]
    texts = (
        "\n".join(random_lines(rng, 5) + passage + random_lines(rng, 5))
        for passage in passages
        for _ in range(20)
    )
    boundary_counts = Counter(
        chunk.split("\n")[-1]
        for chunks in collect_chunks(spark, enumerate(texts)).values()
        for chunk in chunks
    )
    unstable_positions = {
        i
        for passage in passages
        for i, line in enumerate(passage)
        if 0 < boundary_counts[line] < 20
    }
    assert unstable_positions == {0, 1, 9}


def test_keeps_only_first_occurrence_of_each_chunk(stressed):
    rng = random.Random(3)
    passages = [random_lines(rng, count) for count in (1, 2, 6, 15)] + [
        [" "] * 5,
        ["same"] * 9,
    ]
    texts = (
        rng.choices([*passages, random_lines(rng, 3)], k=rng.randint(1, 4))
        for _ in range(90)
    )
    rows = list(
        enumerate(
            "\n".join(line for passage in text for line in passage) for text in texts
        )
    )

    seen, expected = set(), []
    for doc_id, chunks in collect_chunks(stressed, rows).items():
        retained_chunks = []
        for chunk in chunks:
            retained_chunks += (
                []
                if chunk in seen and "\n" in chunk and split_words(chunk)
                else [chunk]
            )
            seen.add(chunk)
        expected.append(
            (
                doc_id,
                "\n".join(retained_chunks),
                len(chunks),
                len(chunks) - len(retained_chunks),
            )
        )

    result_df = remove_repeated_chunks(create_test_df(stressed, rows))
    assert (
        values(result_df, "doc_id", "text", "n_chunks", "n_removed_chunks") == expected
    )
    assert not uses_python_udf(result_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicates = [(2, "a\nb"), (1, "a\nb"), (1, "a\nb"), (None, "a\nb")]
    result_df = remove_repeated_chunks(
        create_test_df(spark, EDGE_CASE_ROWS + duplicates)
    )
    assert values(result_df, "doc_id", "text") == sort_nulls_first(
        [*EDGE_CASE_ROWS, (2, ""), *duplicates[1:3], (None, "")]
    )
    assert remove_repeated_chunks(create_test_df(spark, [])).isEmpty()
