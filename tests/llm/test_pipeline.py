"""Test each corpus pipeline stage on documents with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_test_df, junk, prose
from tests.support.tables import values
from tillhouse.sources.scratch import materialize

DOCS_SCHEMA = "doc_id bigint, text string, source string"
CLEAN = set(range(120))
JUNK = set(range(200, 260))
COPIES = {300, 301}
LEAKED = {400}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("pipeline")
    benchmark_text = prose(rng, 30)
    texts = {
        doc_id: (prose if doc_id in CLEAN else junk)(rng, 200)
        for doc_id in sorted(CLEAN | JUNK)
    }
    texts |= {
        300: texts[5],
        301: f"{texts[6]} The end.",
        400: f"{prose(rng, 200)} {benchmark_text}",
    }
    tables = {
        "documents": create_test_df(
            spark,
            [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()],
            DOCS_SCHEMA,
        ),
        "labels": create_test_df(
            spark,
            [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK],
            "doc_id long, quality int",
        ),
        "benchmark": create_test_df(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_rows, stage_counts = set(values(docs)), []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        stage_counts.append(Counter(doc_id for (doc_id,) in values(docs, "doc_id")))
        assert name == "sharding" or set(values(docs)) <= input_rows

    filtered, deduplicated, decontaminated, mixed, sharded = stage_counts
    assert (filtered, deduplicated, decontaminated) == tuple(
        map(Counter, (CLEAN | COPIES | LEAKED, CLEAN | LEAKED, CLEAN))
    )
    # Three equal-sized sources split a word budget worth 180 documents 5:2:1, capped at 80 documents per source.
    assert Counter("abc"[doc_id % 3] for doc_id in mixed.elements()) == {
        "a": 80,
        "b": 67,
        "c": 33,
    }
    assert sharded == mixed and values(corpus_pipeline.run(spark, folder)) == values(
        docs
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs = create_test_df(
        spark,
        [(*row, None) for row in EDGE_CASE_ROWS]
        + [(1, prose(random.Random(2), 50_000), None)],
        DOCS_SCHEMA,
    )
    result_df = materialize(stage(spark, docs, folder))
    assert {(1,), (901,), (902,), (None,)} <= set(values(result_df, "doc_id"))
    assert name == "sharding" or result_df.columns == docs.columns
    assert stage(spark, create_test_df(spark, [], DOCS_SCHEMA), folder).isEmpty()
