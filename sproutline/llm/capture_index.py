"""A two-level index that maps URLs to capture locations.

Each index line holds a key and a JSON object. Lines are sorted by key and compressed in blocks.
Each index file has a sparse directory with the first and last key of every block. A lookup searches
the file manifest, then a directory, then a block read by byte range. Only the manifest, which has
one row per file, is collected to the driver.
"""

import bisect
import itertools
import json
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, from_json, inline, struct, to_json

from sproutline.llm.member_files import MemberFolder
from sproutline.llm.tasks import map_rows, map_text
from sproutline.session import get_shuffle_partitions

BLOCK_LINES = 1_000
# Directory keys are truncated to a fixed length, so this caps the file manifest at about 40 MB.
MAX_FILES = 65_536

_FENCE_KEY_LENGTH = 256
_LOCATION_SCHEMA = "file string, offset long, length long"
_FENCE_POINTER_SCHEMA = f"first string, last string, {_LOCATION_SCHEMA}"
_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)"
    r"(?P<port>:\d*)?(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def percent_encode_url(url: str) -> str:
    """Percent-encode every character in a URL except visible ASCII."""
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), url)


def url_key(url: str) -> str:
    """Build a SURT-style key that sorts pages by domain: ``com,example,blog)/path?a=1&b=2``.

    The key ignores case, scheme, user info, ``www``, default ports, the fragment and query
    parameter order. Input that is not a URL with a host is only percent-encoded and lowercased.
    """
    url = percent_encode_url(url).lower()
    if not (parts := _URL_PATTERN.fullmatch(url)):
        return url
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    default_ports = (None, ":", _DEFAULT_PORTS.get(parts["scheme"]))
    port = "" if parts["port"] in default_ports else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'] or '/'}{query}"


def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of rows by ``key`` to a new folder. Lookups return the other columns.

    Rows are range-partitioned on the whole line, so even a single hot key spreads over many files.
    """
    spark = captures.sparkSession
    files = MemberFolder.at(spark, folder)

    def build_blocks(lines: Iterable[str]) -> Iterator[tuple[bytes, dict]]:
        for block in itertools.batched(lines, block_lines):
            first, last = (
                _extract_key(line)[:_FENCE_KEY_LENGTH] for line in (block[0], block[-1])
            )
            yield "".join(f"{line}\n" for line in block).encode(), {
                "first": first,
                "last": last,
            }

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        lines = map(itemgetter("line"), rows)
        for first_line in lines:
            directory = files.write(
                build_blocks(itertools.chain([first_line], lines)), ".cdxj.gz"
            )
            key_range = {"first": directory[0]["first"], "last": directory[-1]["last"]}
            yield from files.write(
                [(json.dumps(directory).encode(), key_range)], ".directory.gz"
            )

    fields = to_json(struct(*(name for name in captures.columns if name != "key")))
    lines = captures.select(concat_ws(" ", "key", fields).alias("line"))
    sorted_lines = _range_partition_and_sort(
        lines, min(get_shuffle_partitions(spark), MAX_FILES)
    )
    map_rows(sorted_lines, write_partition, _FENCE_POINTER_SCHEMA).write.parquet(
        f"{folder}/files"
    )


def lookup_captures(urls: DataFrame, folder: str, schema: str) -> DataFrame:
    """Return each capture that matches the key of a ``url`` once, with the given schema."""
    spark = urls.sparkSession
    files = MemberFolder.at(spark, folder)
    manifest = (
        spark.read.schema(_FENCE_POINTER_SCHEMA)
        .parquet(f"{folder}/files")
        .toArrow()
        .to_pylist()
    )
    directories = spark.sparkContext.broadcast(
        sorted(manifest, key=itemgetter("first", "last"))
    )

    def find_directories(keys: Iterator[dict]) -> Iterator[dict]:
        return (
            location
            for row in keys
            for location in _find_covering_ranges(directories.value, row["key"])
        )

    def find_blocks(keys: Iterator[dict]) -> Iterator[dict]:
        for directory, key in _parsed(files.read(find_directories(keys)), json.loads):
            yield from _find_covering_ranges(directory, key)

    def find_lines(blocks: Iterator[dict]) -> Iterator[dict]:
        for lines, key in _parsed(
            files.read(blocks), lambda data: data.decode().split("\n")[:-1]
        ):
            start = bisect.bisect_left(lines, key, key=_extract_key)
            for line in lines[
                start : bisect.bisect_right(lines, key, start, key=_extract_key)
            ]:
                yield {"fields": line[len(key) + 1 :]}

    keys = urls.select(map_text(url_key, "string", "url").alias("key")).distinct()
    n_partitions = get_shuffle_partitions(spark)
    blocks = map_rows(
        _range_partition_and_sort(keys, n_partitions),
        find_blocks,
        f"{_LOCATION_SCHEMA}, key string",
    )
    matches = map_rows(
        _range_partition_and_sort(blocks, n_partitions), find_lines, "fields string"
    )
    return matches.select(inline(array(from_json("fields", schema))))


def _range_partition_and_sort(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.repartitionByRange(n_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )


def _find_covering_ranges(fence_pointers: list[dict], key: str) -> Iterator[dict]:
    """Binary-search the fence pointers for locations whose key range may contain ``key``."""
    start = bisect.bisect_left(
        fence_pointers, key[:_FENCE_KEY_LENGTH], key=itemgetter("last")
    )
    end = bisect.bisect_right(
        fence_pointers, key[:_FENCE_KEY_LENGTH], key=itemgetter("first")
    )
    return ({**location, "key": key} for location in fence_pointers[start:end])


def _parsed(reads: Iterator[tuple[dict, bytes]], parse) -> Iterator[tuple[list, str]]:
    """Yield (parsed content, key) pairs, parsing once for consecutive keys that share content."""
    for content, group in itertools.groupby(reads, itemgetter(1)):
        parsed = parse(content)
        yield from ((parsed, location["key"]) for location, _ in group)


def _extract_key(line: str) -> str:
    return line[: line.index(" ")]
