"""Test the k-nearest-neighbour classifier against a brute-force implementation and held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_test_df, junk, prose
from tests.support.tables import values
from tillhouse.llm import queries
from tillhouse.llm.classifier import add_scores, fit_classifier, term_weights

LABELS_SCHEMA = "doc_id bigint, label int"


def make_labelled_texts(seed, count):
    rng = random.Random(seed)
    return [
        ((junk, prose)[i % 2](rng, rng.randint(60, 300)), i % 2) for i in range(count)
    ]


def fit_on_examples(spark, examples, **kwargs):
    texts, labels = zip(*examples)
    return fit_classifier(
        create_test_df(spark, enumerate(texts)),
        create_test_df(spark, enumerate(labels), LABELS_SCHEMA),
        **kwargs,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_on_examples(spark, make_labelled_texts(1, 200))


def test_predicts_labels_of_unseen_texts(spark, classifier):
    texts, labels = zip(
        *make_labelled_texts(2, 100), (prose(random.Random(3), 100_000), 1)
    )
    scores = values(
        add_scores(create_test_df(spark, enumerate(texts)), classifier),
        "doc_id",
        "score",
    )
    assert tuple(round(score) for _, score in scores) == labels


def test_scores_match_brute_force_knn(spark):
    rng = random.Random(4)
    model = fit_on_examples(
        spark,
        [(text, rng.randrange(2)) for text, _ in make_labelled_texts(1, 60)],
        neighbours=5,
    )
    texts = pa.array([text for text, _ in make_labelled_texts(2, 40)])
    for score, features in zip(model.scores(texts), term_weights(texts)):
        vector = features @ model.directions
        vector = np.rint(2048 * vector / np.linalg.norm(vector))
        similarities = [
            vector @ other / np.linalg.norm(vector) / np.linalg.norm(other)
            for other in model.examples
        ]
        weights, labels = zip(*sorted(zip(similarities, model.labels))[-5:])
        assert score == pytest.approx(np.average(labels, weights=weights))
    assert [model.scores(texts[i : i + 1])[0] for i in range(40)] == list(
        model.scores(texts)
    )


def test_training_sample_is_capped_and_independent_of_ids_and_order(spark):
    examples = make_labelled_texts(1, 80)
    first, second = (
        fit_on_examples(spark, dataset, max_examples=30)
        for dataset in (examples, 2 * examples[::-1])
    )
    assert len(first.labels) == 30 and np.array_equal(first.examples, second.examples)


def test_scores_edge_case_rows_and_preserves_columns(spark, classifier):
    docs = create_test_df(spark, EDGE_CASE_ROWS)
    scored_df = add_scores(docs, classifier)
    scores = values(scored_df, "doc_id", "score")
    assert scored_df.columns == docs.columns and len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores) and {
        (901, 0.5),
        (902, 0.5),
        (903, 0.5),
    } <= set(scores)
    assert add_scores(create_test_df(spark, []), classifier).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(None, 0), (904, None)], 0.5), ([(901, 1), (905, 1)], 1)],
)
def test_handles_few_or_no_labels(spark, labels, score):
    docs = create_test_df(spark, EDGE_CASE_ROWS)
    assert set(
        values(
            add_scores(
                docs, fit_classifier(docs, create_test_df(spark, labels, LABELS_SCHEMA))
            ),
            "score",
        )
    ) == {(score,)}


def test_quality_scores_are_accurate_on_held_out_labels(spark, large_shop):
    labels = dict(
        values(queries.read_table(spark, large_shop, "labels"), "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, large_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, small_shop, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_shop}/documents.parquet")
    labels_df = queries.read_table(spark, small_shop, "labels")
    flipped_df = labels_df.withColumn(
        "quality", labels_df.quality.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert values(queries.quality_scores(spark, str(tmp_path))) == values(
        queries.quality_scores(spark, small_shop)
    )
