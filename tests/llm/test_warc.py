"""Tests for WARC format compliance and round trips through the capture index."""

import gzip
import hashlib
from datetime import datetime
from email.parser import BytesHeaderParser

import pytest

from tests.llm.corpus import sort_nulls_first, create_test_df
from tests.support.tables import values
from tillhouse.llm.capture_index import MAX_KEY_CHARS, url_key
from tillhouse.llm.warc import WebArchive

PAGES = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
SHARED, SMALL = "é" * 500, "x" * 999

# All pages and URLs are synthetic. Page 11 attempts header injection, and page 12 record injection.
ROWS = [
    (1, "https://www.example.org/a", SHARED),
    (3, "http://example.org/a#top", SHARED),
    (3, "http://example.org/a#top", SHARED),
    (None, "http://shop.example.org:8080/", SHARED),
    (4, "http://example.org.evil.test/", SMALL),
    (5, "http://example-two.org/", SMALL),
    (6, None, None),
    (7, "", ""),
    (8, "not a url", "🙂"),
    (9, "http://long.test/" + "p" * 5000, "long " * 10**6),
    (11, "http://odd.test/\r\nWARC-Type: revisit", "\r\n\r\n"),
    (12, "http://odd.test/東京\x01", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *((100 + i, "http://hot.test/", f"visit {i}") for i in range(60)),
    *((200 + i, f"http://host{i % 7}.test/{i}", f"page {i}") for i in range(90)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("an archive")


@pytest.fixture(scope="module")
def archive(spark, folder):
    archive = WebArchive(spark, str(folder))
    archive.write(create_test_df(spark, ROWS, PAGES), CAPTURED_AT, block_lines=4)
    return archive


def fetch_urls(spark, archive, *urls):
    return archive.fetch(create_test_df(spark, zip(urls), "url string"))


def test_round_trip_preserves_every_page(spark, archive):
    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == SHARED and page_id != 3
        type_fields = ("revisit", 3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_fields,
            payload,
        )

    records_df = archive.with_payloads(
        archive.fetch(create_test_df(spark, ROWS, PAGES))
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert values(records_df, *columns) == sort_nulls_first(
        build_expected_row(*row) for row in ROWS
    )


@pytest.mark.usefixtures("archive")
def test_writes_standard_warc_files(folder):
    records = []
    for path in (folder / "records").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                header = BytesHeaderParser().parsebytes(
                    b"".join(iter(stream.readline, b"\r\n"))
                )
                records.append((header, stream.read(int(header["Content-Length"]))))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(records) == len(ROWS) and {
        header["WARC-Date"] for header, _ in records
    } == {"2024-05-06T07:08:09Z"}
    blocks_by_id = {header["WARC-Record-ID"]: block for header, block in records}
    revisits = [
        (header, block) for header, block in records if header["WARC-Type"] == "revisit"
    ]
    assert [
        blocks_by_id[header["WARC-Refers-To"]] == block + SHARED.encode()
        for header, block in revisits
    ] == [True, True]


def test_url_key_canonicalizes_and_truncates_urls(spark):
    # The credentials are fake.
    expected_keys = {
        "HTTPS://user:secret@WWW2.Example.org.:443/A/b?y=2&x=1#top": "org,example)/a/b?x=1&y=2",
        "http://blog.example.org:8080?": "org,example,blog:8080)/",
        "mailto:Someone": "mailto:someone",
        None: "about:blank",
    }
    urls_df = create_test_df(
        spark, zip([*expected_keys, "http://a.test/" + "p" * 600]), "url string"
    )
    actual_keys = dict(values(urls_df.select("url", url_key("url"))))
    assert (
        actual_keys.items() >= expected_keys.items()
        and max(map(len, actual_keys.values())) == MAX_KEY_CHARS
    )


def test_fetch_handles_multi_block_and_missing_urls(spark, archive):
    records_df = fetch_urls(
        spark,
        archive,
        "https://HOT.test",
        "http://hot.test/",
        "aaa",
        "http://hot.test/no",
        "zzz",
    )
    assert values(records_df, "page_id") == [(100 + i,) for i in range(60)]


def test_fetch_domains_includes_subdomains_and_excludes_lookalikes(spark, archive):
    domains_df = create_test_df(
        spark, zip(["example.org", "shop.example.org", None]), "domain string"
    )
    assert values(archive.fetch_domains(domains_df), "page_id") == [
        (None,),
        (1,),
        (3,),
        (3,),
    ]


def test_lookup_reads_only_matching_index_block_and_record(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_test_df(spark, ROWS[-90:], PAGES), CAPTURED_AT, block_lines=4)

    def erase_outside_byte_range(pattern, file_name, offset, length):
        offset, length = int(offset), int(length)
        for path in tmp_path.glob(pattern):
            retained_bytes = (
                path.read_bytes()[offset : offset + length]
                if path.name == file_name
                else b""
            )
            path.write_bytes(bytes(offset) + retained_bytes)
            yield gzip.decompress(retained_bytes).decode()

    key = "test,host3)/45"
    block_index = "".join(
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("index/*.idx.gz")
    )
    [block_location] = (
        location
        for min_key, max_key, *location in map(str.split, block_index.splitlines())
        if min_key <= key <= max_key
    )
    lines = "".join(
        erase_outside_byte_range("index/*.cdx.gz", *block_location)
    ).splitlines()
    assert lines == sorted(lines) and len(lines) <= 4
    [record_location] = (
        location for record_key, *location in map(str.split, lines) if record_key == key
    )
    assert "page 45" in "".join(erase_outside_byte_range("records/*", *record_location))
    assert values(
        fetch_urls(spark, archive, "http://host3.test/45"), "page_id", "payload"
    ) == [(245, b"page 45")]


def test_write_allows_empty_input_and_rejects_overwrite(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_test_df(spark, [], PAGES), CAPTURED_AT)
    assert fetch_urls(spark, archive, "http://example.org/").isEmpty()
    with pytest.raises(FileExistsError):
        archive.write(create_test_df(spark, ROWS, PAGES), CAPTURED_AT)
