"""Detect benchmark contamination in training documents with a positional inverted index.

The index holds a posting ``(term, row_key, position)`` for every occurrence of a benchmark term. A
phrase query intersects the posting lists of its rarest terms, each shifted by the term's offset in the
phrase. The few remaining candidates are then verified against the document term by term, so the long
posting lists of common terms are never shuffled. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, alias_columns
from tillhouse.llm.columns import broadcast_if_small, let, row_key, split_words
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import ScratchTables, materialize

# A term is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually
# because Java then uses a lookup table, which is four times as fast as testing a chain of ranges.
TERM_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

ADDED_COLUMNS = ("n_words", "matches", "n_hit", "item_ids", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    slop: int = 0,
    min_hit_percent: int = 5,
    rare_terms: int = 2,
) -> DataFrame:
    """Annotate documents ``(doc_id, text)`` with their matches against ``benchmark`` items ``(item_id, text)``.

    Adds the following columns, replacing any of the same name:

    - ``n_words``: the number of terms in the document.
    - ``matches``: each occurrence of a benchmark n-gram, with the zero-based ``positions`` of its terms,
      the ``item_ids`` that contain the n-gram, and whether the match is ``exact``.
    - ``n_hit``: the number of terms covered by any match.
    - ``item_ids``: the ids of all matched items as sorted strings.
    - ``contaminated``: whether matches cover at least one term and at least ``min_hit_percent`` of all terms.

    Null and empty texts have no terms and match nothing. Each row is evaluated on its own text, even if
    its id is null or duplicated. Items that share an id count once. An item with a null id counts toward
    ``n_hit`` but is omitted from ``item_ids``. An empty benchmark flags no documents.

    Args:
        ngram_size: Number of consecutive item terms to search for. A shorter item is a single n-gram.
        slop: Maximum distance of each term from its expected position, relative to the n-gram's rarest
            term. Use 0 for exact phrase matches only.
        rare_terms: Number of posting lists to intersect per n-gram. Does not affect the result.
    """
    if ngram_size < 1 or rare_terms < 1 or slop < 0:
        raise ValueError(
            "window and rare_terms must be positive, and slop must not be negative."
        )
    with ScratchTables() as scratch:
        phrases = scratch.write(_extract_phrases(benchmark, ngram_size))
        vocabulary = phrases.select(F.explode("terms").alias("term")).distinct()
        index = scratch.write(_filter_postings(build_postings(docs), vocabulary))
        rarest_terms = scratch.write(_select_rarest_terms(phrases, index, rare_terms))
        candidate_starts = lookup_join(
            _intersect_postings(index, rarest_terms, rare_terms, slop),
            phrases,
            "phrase",
            how="inner",
        )
        candidates_agg = F.collect_set(F.struct("start", "terms", "item_ids")).alias(
            "candidates"
        )
        candidates = materialize(
            candidate_starts.groupBy("row_key").agg(candidates_agg)
        )

    rows = lookup_join(
        docs.drop(*ADDED_COLUMNS).select(F.struct("*").alias("row"), row_key()),
        candidates,
        "row_key",
    )
    match_cols = alias_columns(
        n_words=F.size(split_words("row.text", TERM_PATTERN)).cast("bigint"),
        matches=_verify_candidates("row.text", slop),
    )
    annotated = rows.select("row", *match_cols).select("row.*", "n_words", "matches")
    hit_positions, item_ids = (
        F.array_distinct(F.flatten(f"matches.{field}"))
        for field in ("positions", "item_ids")
    )
    annotated = annotated.withColumns(
        {
            "n_hit": F.size(hit_positions).cast("bigint"),
            "item_ids": F.sort_array(item_ids),
        }
    )
    n_hit = F.col("n_hit")
    return annotated.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def terms(text: ColumnOrName = "text") -> Column:
    """Tokenize a text into terms, lowercasing ASCII letters only."""
    return split_words(
        F.translate(text, ascii_uppercase, ascii_lowercase), TERM_PATTERN
    )


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one ``(row_key, position, term)`` row per term occurrence in each document."""
    return docs.select(row_key(), "text").select(
        "row_key", F.posexplode(terms()).alias("position", "term")
    )


def _extract_phrases(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram with its ``terms``, its ``item_ids`` and its hash as ``phrase``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), terms().alias("terms")
    ).filter(F.size("terms") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - ngram_size + 1, F.lit(1)))
    )
    ngrams = items.withColumn("start", starts).select(
        "item_id", F.slice("terms", "start", ngram_size).alias("terms")
    )
    phrases = ngrams.groupBy("terms").agg(F.collect_set("item_id").alias("item_ids"))
    return phrases.withColumn("phrase", F.xxhash64("terms"))


def _filter_postings(index: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return lookup_join(index, broadcast_if_small(vocabulary), "term", how="left_semi")


def _select_rarest_terms(
    phrases: DataFrame, index: DataFrame, num_terms: int
) -> DataFrame:
    """Select each phrase's rarest terms as ``term_0``, ``offset_0`` and so on.

    Phrases with a term missing from the index are dropped. Those with too few terms repeat their rarest.
    """
    frequencies = index.groupBy("term").agg(F.count("*").alias("frequency"))
    phrase_terms = lookup_join(
        phrases.select("phrase", F.posexplode("terms").alias("offset", "term")),
        frequencies,
        "term",
    )
    ranking = F.sort_array(F.collect_list(F.struct("frequency", "term", "offset")))
    ranked = (
        phrase_terms.groupBy("phrase")
        .agg(ranking.alias("ranking"))
        .filter(F.col("ranking")[0].frequency.isNotNull())
    )
    top_entries = [
        F.coalesce(F.get("ranking", rank), F.col("ranking")[0])
        for rank in range(num_terms)
    ]
    fields = (
        entry[name].alias(f"{name}_{rank}")
        for rank, entry in enumerate(top_entries)
        for name in ("term", "offset")
    )
    return ranked.select("phrase", *fields)


def _intersect_postings(
    index: DataFrame, rarest_terms: DataFrame, num_terms: int, slop: int
) -> DataFrame:
    """Return each ``(row_key, phrase, start)`` where the rarest terms occur within ``slop`` of their offsets."""
    candidates = lookup_join(
        index.withColumnRenamed("term", "term_0"),
        broadcast_if_small(rarest_terms),
        "term_0",
        how="inner",
    )
    candidates = candidates.withColumn("start", F.col("position") - F.col("offset_0"))
    slop_positions = F.explode(
        F.sequence(F.col("position") - slop, F.col("position") + slop)
    )
    for rank in range(1, num_terms):
        term = F.col(f"term_{rank}")
        offset = F.col(f"offset_{rank}")
        postings = _filter_postings(
            index, rarest_terms.select(term.alias("term")).distinct()
        ).withColumn("position", slop_positions)
        expected = candidates.withColumns(
            {"term": term, "position": F.col("start") + offset}
        )
        candidates = lookup_join(
            expected, postings, "row_key", "position", "term", how="left_semi"
        )
    return candidates.select("row_key", "phrase", "start")


def _verify_candidates(text: ColumnOrName, slop: int) -> Column:
    """Return the matches among the row's ``candidates``. Rows without candidates skip tokenization."""
    shifts = sorted(range(-slop, slop + 1), key=abs)

    def match_candidate(doc_terms: Column, candidate: Column) -> Column:
        def find_nearest_position(term: Column, offset: Column) -> Column:
            allowed_positions = [candidate.start + offset + shift for shift in shifts]
            return F.coalesce(
                *(
                    F.when(F.get(doc_terms, position) == term, position)
                    for position in allowed_positions
                )
            )

        def build_match_struct(positions: Column) -> Column:
            is_exact = positions == F.sequence(
                candidate.start, candidate.start + F.size(positions) - 1
            )
            return F.struct(
                *alias_columns(
                    positions=positions,
                    item_ids=F.sort_array(candidate.item_ids),
                    exact=is_exact,
                )
            )

        return let(
            F.transform(candidate.terms, find_nearest_position), build_match_struct
        )

    match_results = let(
        terms(text),
        lambda doc_terms: F.transform(
            "candidates", lambda candidate: match_candidate(doc_terms, candidate)
        ),
    )
    matches = F.sort_array(
        F.filter(match_results, lambda result: F.forall(result.positions, F.isnotnull))
    )
    return F.when(F.isnotnull("candidates"), matches).otherwise(F.array())
