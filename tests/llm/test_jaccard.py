"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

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
from tillhouse.llm.jaccard import JaccardJoin, drop_near_duplicates


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, percent):
    return (
        bool(left)
        and not left.isdisjoint(right)
        and 100 * len(left & right) >= percent * len(left | right)
    )


def expected_clusters(rows, width, percent):
    sets, labels = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            sets[i], sets[j], percent
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return sort_nulls_first(
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    )


@pytest.fixture(scope="module")
def tangled():
    """Rows with borderline clusters, a transitive chain, a large near-duplicate cluster and a shared passage."""
    rng, texts = random.Random(4), []
    for length in (3, 8, 30, 60, 60, 200):
        base = random_words(rng, length)
        texts += [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(8)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    large_cluster_base = random_words(rng, 120)
    passage = random_words(rng, 80)
    texts += [
        apply_random_edits(rng, large_cluster_base, rng.randint(1, 3))
        for _ in range(70)
    ]
    texts += [passage + random_words(rng, rng.randint(4, 20)) for _ in range(50)]
    texts += [random_words(rng, 40, vocabulary=2) for _ in range(30)]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"), [(4, 85, 1024), (4, 85, 4), (2, 60, 8)]
)
def test_clusters_match_brute_force(stressed, tangled, width, percent, block_sets):
    clusters_df = JaccardJoin(
        create_test_df(stressed, tangled), width, percent, block_sets
    ).classes()
    assert values(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == expected_clusters(tangled, width, percent)


def test_finds_all_similar_pairs_of_distinct_sets(spark, tangled):
    rows = tangled[: -len(EDGE_CASE_ROWS)]
    join = JaccardJoin(create_test_df(spark, rows), block_sets=8)
    sets = {
        set_id: shingles(rows[doc_id][1], 5)
        for doc_id, set_id in values(join.members, "doc_id", "set_id")
    }
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 80)
    ]
    assert values(join.links(), "set_a", "set_b", "overlap") == expected != []


def test_near_duplicates_connected_through_original_form_one_cluster(spark):
    original = [f"w{i}" for i in range(100)]
    variants = [
        [*original[:pos], *(f"{pos}-{n}" for n in range(8)), *original[pos + 8 :]]
        for pos in range(90)
    ]
    rows = enumerate(map(" ".join, [*variants, original]))
    clusters_df = JaccardJoin(
        create_test_df(spark, rows), shingle_words=1, percent=85, block_sets=4
    ).classes()
    assert set(values(clusters_df, "component_id")) == {(0,)}


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [(1, "a b c d e"), (2, "A\tB  C\nD"), (3, "a b c"), (4, "É"), (5, "é")]
    clusters_df = JaccardJoin(
        create_test_df(spark, rows), shingle_words=1, percent=80
    ).classes()
    assert values(clusters_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    words = random_words(random.Random(1), 200_000)
    docs = create_test_df(
        spark, [(3, " ".join(words)), (2, " ".join(words[50:])), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        {(2, " ".join(words[50:])), *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(create_test_df(spark, [])).classes().isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, small_shop):
    rows = values(queries.read_table(spark, small_shop, "documents"), "doc_id", "text")
    assert values(
        queries.near_duplicate_classes(spark, small_shop)
    ) == expected_clusters(rows, 4, 85)
