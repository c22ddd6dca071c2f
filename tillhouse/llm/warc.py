"""Web archives in the WARC 1.1 format, with a capture index for random access to pages.

Each record is a separate gzip member, so the index can address it by offset. Spark expressions build and
parse the records; Python tasks only compress and append them, or fetch their byte ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.llm.batches import TARGET_BATCH_BYTES, split_batches, none_if_empty
from tillhouse.llm.capture_index import search_index, target_uri, url_key, write_index
from tillhouse.llm.columns import broadcast_if_small, text_or_empty
from tillhouse.llm.members import READ_RANGE_BYTES, new_file, read_members
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import ScratchTables

# The WARC profile for revisit records that omit their payload because it duplicates another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


class WebArchive:
    """A folder with archive files in ``records`` and their capture index in ``index``.

    The read methods return one row per record: ``page_id``, ``url``, ``record_type``, ``payload``
    (null for revisits), ``payload_bytes`` and ``payload_digest`` (the size and hex SHA-1 of the full
    payload), and for revisits ``refers_to`` and ``refers_to_url``, which identify the original response.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)
        self._records, self._index = (
            f"{self._folder.absolute_path()}/{name}" for name in ("records", "index")
        )

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 1000,
        block_lines: int = 3000,
    ) -> None:
        """Write one record per ``(page_id, url, html)`` row. Other columns are ignored.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
        the response and the others become revisits. Null ids sort first, ties are broken by URL, and
        duplicate rows produce identical records. Null html is treated as empty, a null URL as ``about:blank``,
        and a naive ``captured_at`` as UTC. A folder holds one archive, which is never overwritten.
        """
        if self._folder.exists("index/shards"):
            raise FileExistsError(f"{self._folder.path} already holds an archive.")
        records_dir = self._records
        capture_time = (
            captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (sub_batches := none_if_empty(split_batches(batches, "record"))):
                return
            with new_file(records_dir, ".warc.gz") as file:
                for batch in sub_batches:
                    offsets, lengths = zip(
                        *map(file.append, batch["record"].to_pylist())
                    )
                    locations = {
                        "file": [file.name] * len(batch),
                        "offset": offsets,
                        "length": lengths,
                    }
                    yield pa.record_batch({"url": batch["url"], **locations})

        payload = text_or_empty("html")
        page = F.struct(
            F.col("page_id").cast("bigint").alias("id"), target_uri("url").alias("uri")
        )
        pages = pages.select(
            *alias_columns(page=page, payload=payload, digest=F.sha1(payload))
        )
        large_pages = pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        digest_counts = large_pages.groupBy("digest").agg(
            *alias_columns(original=F.max("page"), copies=F.count("*"))
        )
        with ScratchTables() as scratch:
            originals = scratch.write(
                digest_counts.filter(F.col("copies") > 1).drop("copies")
            )
            pages = lookup_join(pages, broadcast_if_small(originals), "digest")
            records = pages.select(
                *alias_columns(
                    url="page.uri",
                    record=_build_record(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
                )
            )
            captures = scratch.write(
                records.mapInArrow(
                    write_partition, "url string, file string, offset long, length long"
                )
            )
            write_index(captures, self._index, block_lines)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return the records for each ``url``, matching on the canonical URL key."""
        return self._read(
            urls.select(url_key("url").alias("low")).withColumn("high", F.col("low"))
        )

    def fetch_domains(self, domains: DataFrame) -> DataFrame:
        """Return the records for each ``domain``, such as ``example.org``, including its subdomains."""
        host = F.substring_index(url_key(F.concat(F.lit("http://"), "domain")), ")", 1)
        # In a key, the host is followed by a terminator, a subdomain or a port. 0xFF never occurs in UTF-8.
        lower_bound = F.explode(
            F.array(*(F.concat(host, F.lit(sep)).cast("binary") for sep in "),:"))
        ).alias("low")
        prefixes = domains.filter(F.isnotnull("domain")).select(lower_bound)
        return self._read(prefixes.withColumn("high", F.concat("low", F.lit(b"\xff"))))

    def with_payloads(self, records: DataFrame) -> DataFrame:
        """Fill in each revisit's payload from its original response. ``records`` must come from this archive."""
        originals = self.fetch(
            records.select(F.col("refers_to_url").alias("url")).dropna()
        )
        payload_lookup = (
            originals.select("payload_digest", F.col("payload").alias("stored"))
            .dropna()
            .distinct()
        )
        joined = lookup_join(records, payload_lookup, "payload_digest")
        return joined.withColumn("payload", F.coalesce("payload", "stored")).drop(
            "stored"
        )

    def _read(self, key_ranges: DataFrame) -> DataFrame:
        records_dir = self._records

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for record in chain.from_iterable(
                read_members(records_dir, batch) for batch in batches
            ):
                buffer.append(_split_record(record))
                if (
                    buffered_bytes := buffered_bytes + len(record)
                ) >= TARGET_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

        locations = search_index(key_ranges, self._index).drop("key")
        offset_bucket = F.floor(F.col("offset") / READ_RANGE_BYTES)
        # Index entries are far smaller than their records, so AQE must not coalesce these partitions by size.
        repartitioned = locations.repartition(
            get_shuffle_partitions(key_ranges.sparkSession), "file", offset_bucket
        )
        sorted_locations = repartitioned.sortWithinPartitions("file", "offset")
        return _parse_sections(
            sorted_locations.mapInArrow(
                read_partition, "warc binary, http binary, body binary"
            )
        )


def _build_record(warc_date: str) -> Column:
    """Build the WARC record for ``page``: a revisit if ``original`` is a different page, otherwise a response."""
    page, payload = F.col("page"), F.col("payload")
    original = F.when(F.col("original") != page, F.col("original"))
    is_revisit = original.isNotNull()

    def build_record_id(page_ref: Column) -> Column:
        id_hash = F.md5(
            F.concat_ws(" ", F.lit(warc_date), "digest", page_ref.uri, page_ref.id)
        )
        return F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(payload)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Page-ID": page.id,
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id(original)),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "WARC-Refers-To-Page-ID": original.id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(
        _build_header("WARC/1.1", warc_fields), http_header, body, F.lit(2 * _LINE_END)
    ).cast("binary")


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _split_record(record: bytes) -> dict[str, bytes]:
    blank_line = 2 * _LINE_END.encode()
    return dict(
        zip(
            ("warc", "http", "body"),
            record.removesuffix(blank_line).split(blank_line, 2),
        )
    )


def _parse_sections(sections: DataFrame) -> DataFrame:
    """Parse records, taking payload size and digest from the body for responses and from headers for revisits."""

    def extract_field(name: str, header: str = "warc") -> Column:
        after_name = F.split_part(
            F.col(header).cast("string"), F.lit(f"{_LINE_END}{name}: "), F.lit(2)
        )
        return F.nullif(F.substring_index(after_name, _LINE_END, 1), F.lit(""))

    payload = F.when(extract_field("WARC-Type") == "response", F.col("body"))
    columns = alias_columns(
        page_id=extract_field("WARC-Page-ID").cast("bigint"),
        url=extract_field("WARC-Target-URI"),
        record_type=extract_field("WARC-Type"),
        payload=payload,
        payload_bytes=F.coalesce(
            F.octet_length(payload),
            extract_field("Content-Length", "http").cast("bigint"),
        ),
        payload_digest=F.coalesce(
            F.sha1(payload),
            F.substring_index(extract_field("WARC-Payload-Digest"), ":", -1),
        ),
        refers_to=extract_field("WARC-Refers-To-Page-ID").cast("bigint"),
        refers_to_url=extract_field("WARC-Refers-To-Target-URI"),
    )
    return sections.select(*columns)
