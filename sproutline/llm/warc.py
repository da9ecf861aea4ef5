"""Web archives: WARC 1.1 files with revisit records, and lookups by URL through a capture index.

An archive is a folder. ``warc/`` holds files with one gzip member per record, which any WARC reader
accepts, and ``index/`` stores the location of each capture. The index is written last, so its
presence marks a complete archive. File I/O runs on executors; payloads never reach the driver.
"""

import base64
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from sproutline.llm import capture_index
from sproutline.llm.documents import decodable, null_to_empty
from sproutline.llm.member_files import MemberFolder
from sproutline.llm.tasks import map_rows
from sproutline.operators.joins import join_with_salting
from sproutline.scratch import materialize, drop_scratch_tables
from sproutline.session import get_shuffle_partitions
from sproutline.sources import storage

MIN_REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 100_000

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LOCATION_SCHEMA = "file string, offset long, length long"
_CAPTURE_SCHEMA = (
    f"{_LOCATION_SCHEMA}, original struct<file: string, offset: long, length: long>"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, captured_at string, "
    f"payload binary, {_LOCATION_SCHEMA}"
)


def target_url() -> Column:
    """Return a page's target URL, falling back to a URN built from its id if it has none."""
    fallback = concat(lit("urn:page:"), null_to_empty(col("page_id").cast("string")))
    return coalesce(nullif(decodable("url"), lit("")), fallback).alias("url")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_records: int = RECORDS_PER_FILE,
    block_lines: int = capture_index.BLOCK_LINES,
) -> None:
    """Write one record for each row of ``page_id, url, html`` to a new folder, and index them.

    The payload is the UTF-8 html, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response record and
    the others get revisit records (null ids sort lowest). Duplicate rows each get a record of the
    same type. Other columns are ignored, and empty input produces an empty archive. Records are
    timestamped with ``captured_at``, which defaults to now.
    """
    spark = pages.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    warc_files = MemberFolder.at(spark, f"{folder}/warc")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            batch = itertools.chain(
                [first_row], itertools.islice(rows, file_records - 1)
            )
            records = (_build_page_record(row, warc_date) for row in batch)
            yield from warc_files.write(
                itertools.chain(
                    [_build_warcinfo_record(first_row, warc_date)], records
                ),
                ".warc.gz",
            )[1:]

    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        target_url(),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    n_pages = pages.count()
    duplicate_payloads = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(count("*").alias("n"), F.max(struct("page_id", "url")).alias("response"))
        .filter("n > 1"),
        "payloads",
    )
    salt_columns = ["page_id", spark_partition_id()]
    pages_with_response = join_with_salting(
        hashed_pages, duplicate_payloads, ["content"], salt_columns, "left", n_pages
    )
    # Sort deterministically so that a retried task writes the same files.
    sorted_pages = pages_with_response.sortWithinPartitions("url", "page_id", "content")
    schema = f"key string, content string, is_revisit boolean, {_LOCATION_SCHEMA}"
    captures = materialize(map_rows(sorted_pages, write_partition, schema), "captures")

    location = struct("file", "offset", "length")
    originals = materialize(
        captures.groupBy("content")
        .agg(
            count("*").alias("n"),
            F.min(when(~col("is_revisit"), location)).alias("original"),
        )
        .filter("n > 1"),
        "originals",
    )
    resolved = join_with_salting(
        captures, originals, ["content"], [location], "left", n_pages
    ).selectExpr(
        "key", "file", "offset", "length", "if(is_revisit, original, null) as original"
    )
    capture_index.write_index(resolved, f"{folder}/index", block_lines)
    drop_scratch_tables(duplicate_payloads, captures, originals)


def read_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Look up each ``url`` and read each of its captures once, by byte range.

    Returns ``page_id, url, record_type, refers_to, captured_at, payload, file, offset, length``. A
    revisit includes the id and payload of its original response. Null or unknown URLs return no
    rows. A payload digest mismatch fails the job.
    """
    spark = urls.sparkSession
    warc_files = MemberFolder.at(spark, f"{folder}/warc")

    def read_partition(captures: Iterator[dict]) -> Iterator[dict]:
        captures, lookahead = itertools.tee(captures)
        responses = warc_files.read(
            capture["original"] or capture for capture in lookahead
        )
        for capture, (_, response) in zip(captures, responses):
            fields, payload = parse_record(response)
            if capture["original"]:
                [(_, revisit)] = warc_files.read([capture])
                fields, _ = parse_record(revisit)
            if fields["WARC-Payload-Digest"] != _sha1_digest(payload):
                raise ValueError(
                    f"The payload of {fields['WARC-Record-ID']} is damaged"
                )
            yield capture | {
                "page_id": _parse_optional_int(fields.get("Page-ID")),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
                "captured_at": fields["WARC-Date"],
                "payload": payload,
            }

    matched_captures = capture_index.lookup_captures(
        urls, f"{folder}/index", _CAPTURE_SCHEMA
    )
    partitioned = matched_captures.repartitionByRange(
        get_shuffle_partitions(spark), "file", "offset"
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP body."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _build_page_record(page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index metadata."""
    response = page["response"]
    payload = page["payload"]
    is_revisit = response is not None and response["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["content"], warc_date
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture_index.percent_encode_url(page["url"]),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                *response.values(), page["content"], warc_date
            ),
            "WARC-Refers-To-Target-URI": capture_index.percent_encode_url(
                response["url"]
            ),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": response["page_id"],
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    metadata = {"key": capture_index.url_key(page["url"]), "content": page["content"]}
    return _serialize_record(fields, block), metadata | {"is_revisit": is_revisit}


def _build_warcinfo_record(first_page: dict, warc_date: str) -> tuple[bytes, dict]:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(
            "warcinfo", first_page["page_id"], first_page["url"], warc_date
        ),
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return (
        _serialize_record(
            fields, b"software: sproutline\r\nformat: WARC File Format 1.1\r\n"
        ),
        {},
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"\r\n\r\n".join([header.encode(), block, b""])


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _sha1_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
