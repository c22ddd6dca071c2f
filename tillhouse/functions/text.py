"""String cleaning and parsing. Trimming removes only leading and trailing spaces, not tabs or line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.labels import holds

# Word delimiters other than the space: ASCII whitespace and punctuation, except ' ` =
_WORD_BREAK = r"([\s\p{Punct}&&[^ '`=]])"

# Disable the non-standard syntax that Spark's JSON parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def lower_trimmed(text: ColumnOrName) -> Column:
    """Trim and lowercase a string."""
    return F.lower(F.trim(text))


def upper_trimmed(text: ColumnOrName) -> Column:
    """Trim and uppercase a string."""
    return F.upper(F.trim(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null, without trimming."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def title_case(text: ColumnOrName) -> Column:
    """The text trimmed, with a capital after spaces and punctuation: ``St.Ann's-On-Sea``.

    ``initcap`` only knows the space, so each other break is lent one for the duration.
    """
    padded = F.regexp_replace(F.trim(text), _WORD_BREAK, "$1 ")
    return F.regexp_replace(F.initcap(padded), _WORD_BREAK + " ", "$1")


def parse_flag(text: ColumnOrName) -> Column:
    """Return whether the trimmed string equals "true", ignoring case. Never returns null."""
    return holds(lower_trimmed(text) == "true")


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a string into a struct, returning null unless it is exactly one JSON object matching ``schema``.

    On its own, ``from_json`` returns partial results and ignores trailing content. Wrapping the input
    in an array between two sentinel objects detects both cases. The sentinels contain a hash of the
    input, so the input cannot forge them.
    """
    digest = F.md5(text)
    sentinel = F.concat(F.lit('{"_mark":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{schema}, _mark string>>, unreadable string",
        options,
    )

    def extract_object(result: Column) -> Column:
        before, item, after = (F.get(result["items"], index) for index in range(3))
        has_sentinels = (
            (F.size(result["items"]) == 3)
            & (before["_mark"] == after["_mark"])
            & (after["_mark"] == digest)
        )
        return F.when(
            has_sentinels & result["unreadable"].isNull(), item.dropFields("_mark")
        )

    # Bind the result to a lambda variable so it can be referenced several times without reparsing the JSON.
    return F.transform(F.array(parsed), extract_object)[0]


def surrogate_key(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns cast to strings and joined by "-", or null if any column is null."""
    parts = [as_column(first).cast("string")]
    for column in others:
        parts += [F.lit("-"), as_column(column).cast("string")]
    return F.md5(F.concat(*parts))
