"""Test the quality rules: base metrics against pure Python, and filtering on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    create_test_df,
    junk,
    prose,
    split_words,
)
from tests.support.tables import values
from tillhouse.llm import queries
from tillhouse.llm.divergence import (
    QualityThresholds,
    apply_rules,
    jensen_shannon,
    fit_language_references,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
COMMON_WORDS = {
    "en": "the of and to in is that for with was",
    "de": "der und ein mit von den ist auf das nicht",
}
# Stop words for twelve synthetic languages.
MANY_LANGUAGES = {
    lang: " ".join(f"{lang}{vowel}{suffix}" for vowel in "aeiou" for suffix in "xz")
    for lang in "abcdefghijkl"
}


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        (0, prose(rng, 200, COMMON_WORDS[lang]), lang)
        for lang in ["en"] * 60 + ["de"] * 30
    ]
    rows += [(0, junk(rng, 200), "en") for _ in range(6)] + [
        (0, prose(rng, 200), "rare")
    ]
    return fit_language_references(create_test_df(spark, rows, DOCS_SCHEMA))


@pytest.fixture(scope="module")
def many_references(spark):
    rng = random.Random(8)
    langs = [lang for rank, lang in enumerate(MANY_LANGUAGES) for _ in range(40 - rank)]
    rows = [(0, prose(rng, 200, MANY_LANGUAGES[lang]), lang) for lang in langs]
    return fit_language_references(create_test_df(spark, rows, DOCS_SCHEMA))


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_base_metrics_match_pure_python(spark, references):
    rng, fragments = random.Random(2), [
        "a",
        "A",
        "b",
        "é",
        "🙂",
        "<#>",
        "+",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "long" * 5,
    ]
    texts = [
        "".join(rng.choices(fragments, k=count))
        for count in [*range(150), 400, 900, 300_000]
    ]
    rows = [(*row, None) for row in [*enumerate(texts), *EDGE_CASE_ROWS]]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "size",
    )
    expected = sort_nulls_first(
        (doc_id, *expected_base_metrics(text), "extra") for doc_id, text, _ in rows
    )
    assert (
        values(
            apply_rules(create_test_df(spark, rows, DOCS_SCHEMA), references), *columns
        )
        == expected
    )


def test_keeps_prose_regardless_of_language_label_and_rejects_junk(spark, references):
    rng = random.Random(3)
    rows = [
        (1, prose(rng, count, COMMON_WORDS["de"]), lang)
        for count in (50, 900)
        for lang in ("de", "en", None)
    ]
    rows += [(0, junk(rng, 200), "en") for _ in range(12)] + [
        (0, prose(rng, 300, "kubo timo palu"), "en")
    ]
    result_df = apply_rules(create_test_df(spark, rows, DOCS_SCHEMA), references)
    assert set(values(result_df, "doc_id", "kept")) == {(0, False), (1, True)}
    assert set(values(result_df.filter("kept"), "nearest_lang")) == {("de",)}


def test_minor_language_uses_its_own_reference(spark, references):
    text = prose(random.Random(4), 400, COMMON_WORDS["de"])
    result_df = apply_rules(
        create_test_df(spark, [(1, text, "de"), (2, text, None)], DOCS_SCHEMA),
        references,
        major_languages=1,
    )
    assert values(result_df, "doc_id", "nearest_lang", "kept") == [
        (1, "de", True),
        (2, "de", True),
    ]
    assert values(references, "lang", "documents") == [("de", 30), ("en", 66)]


def test_detects_language_regardless_of_its_corpus_share(spark, many_references):
    rng = random.Random(9)
    texts = [prose(rng, 400, stop_words) for stop_words in MANY_LANGUAGES.values()]
    rows = [
        (doc_id, text, lang)
        for doc_id, text in enumerate(texts)
        for lang in (None, "a", "k", "unknown")
    ]
    result_df = apply_rules(create_test_df(spark, rows, DOCS_SCHEMA), many_references)
    expected = [(doc_id, list(MANY_LANGUAGES)[doc_id], True) for doc_id, _, _ in rows]
    assert values(result_df, "doc_id", "nearest_lang", "kept") == expected


def test_detects_dialect_even_when_major_language_is_within_threshold(spark):
    rng = random.Random(10)
    dialect_words = COMMON_WORDS["en"].replace("was", "wuz")
    rows = [(0, prose(rng, 200), "en") for _ in range(30)]
    rows += [(0, prose(rng, 200, dialect_words), "dialect") for _ in range(20)]
    references_df = fit_language_references(create_test_df(spark, rows, DOCS_SCHEMA))
    docs = create_test_df(
        spark, [(1, prose(rng, 900, dialect_words), None)], DOCS_SCHEMA
    )
    assert values(apply_rules(docs, references_df.filter("lang = 'en'")), "kept") == [
        (True,)
    ]
    assert values(
        apply_rules(docs, references_df, major_languages=1), "nearest_lang", "kept"
    ) == [("dialect", True)]


def test_blocking_and_pruning_do_not_affect_results(spark, many_references):
    rng = random.Random(11)
    stop_word_lists = list(MANY_LANGUAGES.values())
    mixes = [" ".join(rng.sample(stop_word_lists, count)) for count in (1, 2, 3) * 20]
    texts = [prose(rng, rng.choice([40, 50, 400]), mix) for mix in mixes] + [
        junk(rng, 200) for _ in range(20)
    ]
    docs = create_test_df(
        spark,
        [(*row, None) for row in [*enumerate(texts), *EDGE_CASE_ROWS]],
        DOCS_SCHEMA,
    )
    columns = (
        "doc_id",
        "text",
        "n_words",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
        "verdict",
    )
    expected = values(
        apply_rules(docs, many_references, major_languages=len(stop_word_lists)),
        *columns,
    )
    assert (
        values(apply_rules(docs, many_references, major_languages=0), *columns)
        == expected
    )
    assert (
        values(apply_rules(docs, many_references, block_references=5), *columns)
        == expected
    )


def test_thresholds_are_relaxed_for_short_documents(spark, references):
    rng = random.Random(5)
    thresholds = QualityThresholds(word_distance=0.15)
    rows = [(count, prose(rng, count), "en") for count in (40, 50)]
    too_short, long_enough = values(
        apply_rules(create_test_df(spark, rows, DOCS_SCHEMA), references, thresholds),
        "word_distance",
        "kept",
    )
    assert (
        too_short == (None, False)
        and long_enough[0] > thresholds.word_distance
        and long_enough[1]
    )


def test_duplicate_spam_does_not_dominate_reference(spark):
    rng = random.Random(6)
    spam = " ".join(f"{word}###" for word in prose(rng, 100).split())
    docs = create_test_df(
        spark,
        [(1, prose(rng, 200), "en") for _ in range(40)] + [(0, spam, "en")] * 60,
        DOCS_SCHEMA,
    )
    assert set(
        values(apply_rules(docs, fit_language_references(docs)), "doc_id", "kept")
    ) == {(0, False), (1, True)}


def test_falls_back_to_base_rules_without_references(spark):
    empty_df = create_test_df(spark, [], DOCS_SCHEMA)
    docs = create_test_df(
        spark, [(1, prose(random.Random(7), 60), "en"), (2, None, "en")], DOCS_SCHEMA
    )
    result_df = apply_rules(docs, fit_language_references(docs))
    assert values(result_df, "kept", "word_distance") == [(False, None), (True, None)]
    assert apply_rules(empty_df, fit_language_references(empty_df)).isEmpty()


def test_quality_verdicts_agree_with_labels(spark, large_shop):
    labels_df = queries.read_table(spark, large_shop, "labels")
    result_df = (
        queries.quality_verdicts(spark, large_shop)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(values(result_df, "quality", "kept"))
    assert (
        confusion[1, False] < 0.002 * confusion[1, True]
        and confusion[0, False] > 3 * confusion[0, True]
    )
