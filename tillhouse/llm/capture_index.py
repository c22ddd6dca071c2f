"""A two-level index from URLs to the locations of their captures in archive files.

The lower level lists every capture under a key that begins with its reversed host, sorted and split
into compressed blocks. The upper level is a sparse directory with the first and last key of each
block. A lookup binary-searches the directory and reads only the byte ranges of matching blocks.

Both levels are sharded by key range, so no process holds the whole directory. The captures of
one URL may span many blocks and shards, which are then read by different tasks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, alias_columns
from tillhouse.llm.batches import none_if_empty
from tillhouse.llm.columns import let
from tillhouse.llm.members import new_file, read_members
from tillhouse.session import get_shuffle_partitions

# These limits bound the broadcast shard list. Beyond them, shards get larger and keys are truncated with a hash suffix.
MAX_SHARDS = 8192
MAX_KEY_CHARS = 512

# Regex groups: host, non-default port, path and query.
_URL_PATTERN = (
    r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(?:80|443)?|(:\d+))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
_SPAN_SCHEMA = (
    "first_key binary, last_key binary, file string, offset bigint, length bigint"
)
_KeyRange = Sequence[bytes]


def target_uri(url: ColumnOrName) -> Column:
    """Percent-encode whitespace in a URL for use in a header. Null and empty URLs become ``about:blank``."""
    uri = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def url_key(url: ColumnOrName) -> Column:
    """Build a URL's canonical key: ``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.

    Case, scheme, user info, ``www``, default ports, query parameter order and the fragment are
    ignored. A value that is not a URL is lowercased and used as its own key.
    """
    uri = F.lower(target_uri(url))
    host, port, path, query = (
        F.regexp_extract(uri, _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    parameters = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    resource = F.concat(reversed_host, port, F.lit(")/"), F.substr(path, F.lit(2)))
    key = F.when(host != "", F.concat_ws("?", resource, parameters)).otherwise(uri)
    return let(key, _shorten_key)


def write_index(
    captures: DataFrame, index_dir: str, lines_per_block: int = 3000
) -> None:
    """Write an index of captures ``(url, file, offset, length)`` to a new directory. Sorting scans the input twice."""
    if lines_per_block < 1:
        raise ValueError("block_lines must be positive.")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        if not (
            blocks := none_if_empty(
                iter(lambda: list(islice(lines, lines_per_block)), [])
            )
        ):
            return
        with new_file(index_dir, ".cdx.gz") as shard:
            spans = [
                (
                    _parse_key(block[0]),
                    _parse_key(block[-1]),
                    *shard.append(b"".join(block)),
                )
                for block in blocks
            ]
        with new_file(index_dir, ".idx.gz") as directory:
            entries = (
                b"%s %s %s %d %d\n" % (*span[:2], shard.name.encode(), *span[2:])
                for span in spans
            )
            offset, length = directory.append(b"".join(entries))
        yield pa.RecordBatch.from_pylist(
            [
                _make_span(
                    spans[0][0], spans[-1][1], directory.name.encode(), offset, length
                )
            ]
        )

    fields = ("key", "file", "offset", "length")
    num_shards = min(get_shuffle_partitions(captures.sparkSession), MAX_SHARDS)
    keyed_df = captures.withColumn("key", url_key("url")).select(*fields)
    sorted_df = keyed_df.repartitionByRange(num_shards, *fields).sortWithinPartitions(
        *fields
    )
    lines = sorted_df.select(
        F.concat(F.concat_ws(" ", *fields), F.lit("\n")).cast("binary").alias("line")
    )
    lines.mapInArrow(write_shard, _SPAN_SCHEMA).write.parquet(f"{index_dir}/shards")


def search_index(ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return the distinct captures ``(key, file, offset, length)`` whose key is in any ``[low, high]`` range."""
    spark = ranges.sparkSession
    shard_spans = (
        spark.read.schema(_SPAN_SCHEMA)
        .parquet(f"{index_dir}/shards")
        .toArrow()
        .to_pylist()
    )
    broadcast_shards = spark.sparkContext.broadcast(
        sorted(shard_spans, key=itemgetter("first_key", "last_key"))
    )

    def locate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, shard_ranges in _match_ranges_to_spans(
                broadcast_shards.value, batch["range"].to_pylist()
            ):
                [directory] = read_members(
                    index_dir, pa.RecordBatch.from_pylist([shard])
                )
                blocks = [
                    _make_span(*entry.split(b" "))
                    for entry in directory.split(b"\n")[:-1]
                ]
                if matched_blocks := [
                    block | {"ranges": block_ranges}
                    for block, block_ranges in _match_ranges_to_spans(
                        blocks, shard_ranges
                    )
                ]:
                    yield pa.RecordBatch.from_pylist(matched_blocks)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, block_ranges in zip(
                read_members(index_dir, batch), batch["ranges"].to_pylist()
            ):
                lines = block.split(b"\n")[:-1]
                keys = [*map(_parse_key, lines)]
                matches = (
                    lines[bisect_left(keys, low) : bisect_right(keys, high)]
                    for low, high in block_ranges
                )
                yield pa.record_batch(
                    {"line": pa.array(chain.from_iterable(matches), pa.binary())}
                )

    # Sort by key so that ranges matching the same block are processed together.
    sorted_ranges = (
        ranges.select(F.array("low", "high").cast("array<binary>").alias("range"))
        .distinct()
        .orderBy("range")
    )
    matched_blocks = sorted_ranges.mapInArrow(
        locate_blocks, f"{_SPAN_SCHEMA}, ranges array<array<binary>>"
    )
    partitioned_blocks = matched_blocks.repartition(
        get_shuffle_partitions(spark), "file", "offset", F.col("ranges")[0]
    )
    lines = partitioned_blocks.mapInArrow(scan_blocks, "line binary")
    key, file, offset, length = (
        F.split(F.col("line").cast("string"), " ")[index] for index in range(4)
    )
    return lines.select(
        *alias_columns(
            key=key, file=file, offset=offset.cast("long"), length=length.cast("long")
        )
    ).distinct()


def _shorten_key(key: Column) -> Column:
    digest_chars = 40
    hashed = F.concat(F.left(key, F.lit(MAX_KEY_CHARS - digest_chars)), F.sha1(key))
    return F.when(F.length(key) > MAX_KEY_CHARS, hashed).otherwise(key)


def _parse_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]


def _make_span(
    first_key: bytes,
    last_key: bytes,
    file: bytes,
    offset: bytes | int,
    length: bytes | int,
) -> dict:
    """Build a record with the key range and file location of a block or shard directory."""
    location = {"file": file.decode(), "offset": int(offset), "length": int(length)}
    return {"first_key": first_key, "last_key": last_key, **location}


def _match_ranges_to_spans(
    spans: Sequence[dict], ranges: list[_KeyRange]
) -> Iterator[tuple[dict, list[_KeyRange]]]:
    """Pair each span with the ranges that overlap it, skipping spans with none. ``spans`` must be sorted."""
    first_keys, last_keys = (
        [span[field] for span in spans] for field in ("first_key", "last_key")
    )
    ranges_by_span: dict[int, list[_KeyRange]] = {}
    for low, high in ranges:
        for index in range(bisect_left(last_keys, low), bisect_right(first_keys, high)):
            ranges_by_span.setdefault(index, []).append([low, high])
    return (
        (spans[index], span_ranges) for index, span_ranges in ranges_by_span.items()
    )
