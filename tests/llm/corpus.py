"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.constants import create_literal_df

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    row row_key size shard slot score hash label tokens group order rank origin key place first start position term
    n_words matches candidates reference verdict kept copies digest payload page document _slice
""".split()

# Null and duplicate IDs, duplicate rows, and texts that are null, blank or contain unusual characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f "),
    (904, "naïve 東京 🙂 no\N{NO-BREAK SPACE}break \x00 \x1c\x85 İ ß"),
    (905, "said twice over"),
    (905, "said twice over"),
    (906, "one id"),
    (906, "with two texts"),
    (None, "without any id"),
    (None, None),
    (-7, "below zero"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    chance: random.Random, count: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{chance.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    chance: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with randomly chosen words replaced or duplicated."""
    words = list(words)
    for _ in range(num_edits):
        index = chance.randrange(len(words))
        words[index : index + 1] = (
            chance.choice([random_words(chance, 1), [], [words[index]] * 2])
            or words[:1]
        )
    return words


def prose(
    chance: random.Random,
    count: int,
    common: str = "the of and to in is that for with was",
) -> str:
    """Generate synthetic sentences in which about a third of the words are stop words from ``common``."""

    def generate_word() -> str:
        pseudoword = "".join(
            chance.choice("bdgklmnprst") + chance.choice("aeiou")
            for _ in range(chance.randint(1, 4))
        )
        return chance.choice(common.split()) if chance.random() < 0.35 else pseudoword

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(count // 10)
    )
    return "".join(sentence + chance.choice("   \n") for sentence in sentences).strip()


def junk(chance: random.Random, count: int) -> str:
    """Generate one of four kinds of low-quality text: symbol-heavy, all caps, numeric or repetitive."""
    words = prose(chance, count).split()
    variants = (
        " ".join(word + chance.choice("#*$") * 3 for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(str(chance.randrange(10**6)) for _ in words),
        " ".join(word for word in words[: count // 10] for _ in range(10)),
    )
    return chance.choice(variants)


def create_test_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_literal_df(spark, list(rows), schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
