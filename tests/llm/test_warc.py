"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from sproutline.llm import capture_index, warc
from sproutline.llm.member_files import MemberFolder
from tests.compare import sort_rows, rows
from tests.factory import make_df
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
LONG_URL = "http://example.org/" + "deep/" * 100
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", LARGE),
    (3, "https://www.example.org/a#top", LARGE),
    (3, "https://www.example.org/a#top", LARGE),
    (None, None, LARGE),
    (4, "", SMALL),
    (5, "not a url\r\nWARC-Type: forged", SMALL),
    (6, f"{LONG_URL}1", None),
    (7, f"{LONG_URL}2", ""),
    (8, "http://[::1]:8080/数据", "\r\n\r\nWARC/1.1\r\n\r\n" + "😀" * 1_000_000),
]
BULK_PAGES = [
    (n, f"http://h{n % 7}.example.net/{n * (n % 3 > 0)}", f"<p>{n}")
    for n in range(100, 400)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive with low size limits so that it spans many files and index blocks."""
    folder = tmp_path_factory.mktemp("web") / "an archive"
    pages_df = make_df(spark, EDGE_CASE_PAGES + BULK_PAGES, PAGES_SCHEMA).select(
        "*", *map(lit(0).alias, CONFLICTING_COLUMN_NAMES)
    )
    captured_at = datetime(2020, 5, 1, tzinfo=UTC)
    warc.write_archive(
        pages_df, str(folder), captured_at, file_records=20, block_lines=4
    )
    return folder


def look_up_captures(spark, folder, *urls):
    return warc.read_captures(make_df(spark, zip(urls), "url string"), str(folder))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "HTTPS://user@WWW.Blog.Example.com:443/A?b=2&a=1#top",
            "com,example,blog)/a?a=1&b=2",
        ),
        ("http://example.com:8080", "com,example:8080)/"),
        ("http://example.com?q=a b", "com,example)/?q=a%20b"),
        ("urn:page:7", "urn:page:7"),
    ],
)
def test_url_key_starts_with_reversed_host(url, key):
    assert capture_index.url_key(url) == key


def test_round_trip_preserves_all_payloads(spark, archive):
    urls_df = make_df(spark, EDGE_CASE_PAGES + BULK_PAGES, PAGES_SCHEMA).select(
        warc.target_url()
    )
    captures_df = warc.read_captures(urls_df, str(archive))
    expected_revisits = {1: ("revisit", 3), None: ("revisit", 3)}
    assert rows(
        captures_df, "page_id", "payload", "record_type", "refers_to"
    ) == sort_rows(
        (
            page_id,
            (html or "").encode(),
            *expected_revisits.get(page_id, ("response", None)),
        )
        for page_id, _, html in EDGE_CASE_PAGES + BULK_PAGES
    )


def test_lookup_returns_exactly_the_matching_captures(spark, archive):
    hot_url = "http://h1.example.net/0"
    unknown_urls = [None, "", "a", "zzz", "http://h1.example.net/1"]
    captures_df = look_up_captures(
        spark, archive, hot_url, hot_url.upper(), f"{LONG_URL}2", *unknown_urls
    )
    assert rows(captures_df, "page_id") == [(7,)] + [
        (n,) for n, url, _ in BULK_PAGES if url == hot_url
    ]


def test_warc_files_can_be_read_sequentially(archive):
    records = []
    for path in archive.glob("warc/*"):
        content = gzip.decompress(path.read_bytes())
        offset = 0
        while offset < len(content):
            assert content.startswith(b"WARC/1.1\r\n", offset)
            headers, payload = warc.parse_record(content[offset:])
            assert (headers["WARC-Type"] == "warcinfo") == (offset == 0)
            offset = (
                content.index(b"\r\n\r\n", offset) + int(headers["Content-Length"]) + 8
            )
            records.append(headers | {"payload": payload})
    by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert sum("WARC-Target-URI" in record for record in records) == len(
        EDGE_CASE_PAGES + BULK_PAGES
    )
    assert {record["WARC-Date"] for record in records} == {"2020-05-01T00:00:00Z"}
    pairs = [
        (record["payload"], by_id[record["WARC-Refers-To"]]["payload"])
        for record in revisits
    ]
    assert pairs == [(b"", LARGE.encode())] * 2


def test_lookup_prunes_index_blocks_by_key_range(spark, tmp_path):
    folder = tmp_path / "archive"
    warc.write_archive(
        make_df(spark, BULK_PAGES, PAGES_SCHEMA), str(folder), block_lines=4
    )
    _, url, html = BULK_PAGES[100]
    for path in folder.glob("index/*.directory.gz"):
        for block in json.loads(gzip.decompress(path.read_bytes())):
            if not block["first"] <= capture_index.url_key(url) <= block["last"]:
                # Corrupt blocks that cannot contain the key, so reading any of them would fail.
                with path.with_name(block["file"]).open("r+b") as file:
                    file.seek(block["offset"])
                    file.write(b"?" * block["length"])
    assert rows(look_up_captures(spark, folder, url), "payload") == [(html.encode(),)]


def test_interrupted_and_retried_writes_leave_one_complete_file(spark, tmp_path):
    def generate_members(fail):
        yield b"first", {}
        if fail:
            raise OSError("executor lost")
        yield b"second", {}

    member_folder = MemberFolder.at(spark, str(tmp_path))
    with pytest.raises(OSError):
        member_folder.write(generate_members(fail=True), ".gz")
    locations = member_folder.write(generate_members(fail=False), ".gz")
    assert member_folder.write(generate_members(fail=False), ".gz") == locations
    assert [content for _, content in member_folder.read(locations)] == [
        b"first",
        b"second",
    ]
    assert len(list(tmp_path.glob("*.gz"))) == 1


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    folder = str(tmp_path / "archive")
    pages_df = make_df(spark, [], PAGES_SCHEMA)
    warc.write_archive(pages_df, folder)
    assert rows(look_up_captures(spark, folder, "http://example.org/")) == []
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, folder)
