"""Round-trip tests for archive files, using small part sizes to force multi-part files."""

import itertools
import random
from datetime import date
from pathlib import Path

import pytest

from sproutline.jobs import layout
from sproutline.operators.files import match_patterns
from sproutline.operators.ledger import parse_url_hours
from sproutline.operators.numbering import partition_and_sort_lines, with_line_offset
from sproutline.sources import lists, schemas
from sproutline.sources.tables import VersionedFolder
from tests.compare import rows
from tests.factory import make_df, make_lines_df, read_files, list_visible_files


def make_numbered_lines(prefix, n):
    return [f"{prefix} {number}" for number in range(n)]


@pytest.mark.parametrize(
    "id_range", [range(1000), range(-3000, 3000), range(-(2**61), 2**61)]
)
def test_offsets_are_exact_and_part_sizes_bounded_for_any_id_range(spark, id_range):
    rng = random.Random(0)
    lines = [(n, rng.choice("hhhhab"), "") for n in rng.sample(id_range, 1000)]
    partitioned_df = partition_and_sort_lines(
        make_df(spark, lines, schemas.LINES_SCHEMA), part_lines=40
    )

    by_file = itertools.groupby(
        sorted((name, n) for n, name, _ in lines), key=lambda row: row[0]
    )
    expected = [
        (*row, offset) for _, group in by_file for offset, row in enumerate(group)
    ]
    assert (
        rows(with_line_offset(partitioned_df), "file_name", "line_id", "offset")
        == expected
    )
    assert max(
        rows(partitioned_df.groupBy("file_name", "part_start").count(), "count")
    ) <= (45,)


def test_only_oversized_files_are_split_into_parts(spark):
    lines_df = make_lines_df(
        spark, {"short.json": ["x"], "long.json": make_numbered_lines("line", 24)}
    )
    parts_df = (
        partition_and_sort_lines(lines_df, part_lines=8)
        .select("file_name", "part_start")
        .distinct()
    )
    assert rows(parts_df) == [
        ("long.json", 0),
        ("long.json", 8),
        ("long.json", 16),
        ("short.json", 0),
    ]


def test_compaction_sorts_hours_numerically_and_rerun_replaces_output(spark, tmp_path):
    names = [
        "2019-01-01-10",
        "2019-01-01-9",
        "2019-01-01-09",
        "2019-01-01",
        "2019-01-01-0",
    ]
    files = {f"{name}.json": make_numbered_lines(name, 7) for name in [*names, "retry"]}
    output = VersionedFolder(spark, str(tmp_path))

    layout.compact_days(make_lines_df(spark, files), output, part_lines=8)
    day_lines = [
        line for name in reversed(names) for line in make_numbered_lines(name, 7)
    ]
    expected = {"2019-01-01.json": day_lines, "retry.json": files["retry.json"]}
    assert read_files(output.current()) == expected

    layout.compact_days(make_lines_df(spark, {"2019-01-01-3.json": ["only"]}), output)
    assert read_files(output.current()) == {"2019-01-01.json": ["only"]}


@pytest.mark.parametrize(
    ("n_lines", "sizes"),
    [(12, [4, 4, 4]), (10, [3, 3, 4]), (2, [1, 1]), (100, [33, 33, 34])],
)
def test_concatenated_shards_match_source_file(spark, tmp_path, n_lines, sizes):
    lines = make_numbered_lines("line", n_lines)
    lines_df = make_lines_df(
        spark, {"tie.json": lines[::-1], "big.json": lines, "a.json": ["x"]}
    )
    output = VersionedFolder(spark, str(tmp_path))

    summary_df = layout.reshard_largest_file(lines_df, output, [1, 3], part_lines=8)

    files = read_files(output.current())
    assert files.pop("n_shards=1/shard=0") == lines
    assert list(files) == [f"n_shards=3/shard={shard}" for shard in range(len(sizes))]
    assert list(itertools.chain(*files.values())) == lines
    assert list(map(len, files.values())) == sizes
    assert rows(summary_df.filter("n_shards = 3"), "shard", "n_lines") == list(
        enumerate(sizes)
    )


def test_reshard_splits_named_file_and_preserves_output_on_unknown_name(
    spark, tmp_path
):
    lines_df = make_lines_df(
        spark,
        {"big.json": make_numbered_lines("line", 9), "small.json": ["a", "b", "c"]},
    )
    output = VersionedFolder(spark, str(tmp_path))

    layout.reshard_file(lines_df, "small.json", output, [2])
    with pytest.raises(FileNotFoundError):
        layout.reshard_file(lines_df, "other.json", output, [2])

    assert list(read_files(output.current()).values()) == [["a"], ["b", "c"]]


@pytest.mark.parametrize("n_lines", [12, 130_000])
def test_each_day_and_shard_has_one_path_regardless_of_size(spark, tmp_path, n_lines):
    lines = make_numbered_lines("line", n_lines)
    lines_df = make_lines_df(spark, {"2019-01-01-5.json": lines})
    days, shards = (
        VersionedFolder(spark, f"{tmp_path}/{name}") for name in ("days", "shards")
    )

    layout.compact_days(lines_df, days)
    layout.reshard_largest_file(lines_df, shards, [6])

    assert spark.read.text(f"{days.current()}/day=2019-01-01").count() == n_lines
    assert read_files(days.current()) == {"2019-01-01.json": lines}
    assert (len(list_visible_files(days.current())) > 1) == (n_lines > 12)
    assert len(list_visible_files(shards.current())) == 6
    third_shard = spark.read.text(f"{shards.current()}/n_shards=6/shard=2").collect()
    assert [row.value for row in third_shard] == lines[
        2 * (n_lines // 6) : 3 * (n_lines // 6)
    ]


def test_list_file_is_readable_after_manual_edit(spark, tmp_path):
    path = str(tmp_path / "todo.txt")
    lists.replace_list(
        make_df(spark, [("a",)], "path string"), path, "path", order_by="path"
    )
    Path(path).write_text("b\n")
    assert rows(lists.read_list(spark, path, "path")) == [("b",)]


def test_asterisk_is_the_only_pattern_wildcard(spark):
    files_df = make_df(
        spark, [("a.json",), ("ab.json",), ("a_%\\.json",)], "file_name string"
    )
    patterns = ["x/a*", "y/a*", "a?json", "A.json", "a", "*_%\\.json", "*b*n"]
    matched_df = match_patterns(files_df, make_df(spark, zip(patterns), "path string"))
    assert rows(matched_df) == [("a.json", 1), ("a_%\\.json", 2), ("ab.json", 2)]


def test_missing_list_is_empty_and_entries_are_trimmed(spark, tmp_path):
    path = str(tmp_path / "todo.txt")
    assert rows(lists.read_list(spark, path, "path")) == []
    Path(path).write_text(" a \t\n\n\t\nb\r\nb")
    assert rows(lists.read_list(spark, path, "path")) == [("a",), ("b",), ("b",)]


def test_entries_with_carriage_returns_stay_unsplit_and_invalid(spark, tmp_path):
    urls_df = make_df(
        spark, [("2019-01-01-1.json.gz\r",), ("2019-01-01-2.json.gz\rx",)], "url string"
    )
    lists.append_to_list(urls_df, str(tmp_path), "url", order_by="url")
    reloaded_df = lists.read_list(spark, str(tmp_path), "url")
    assert reloaded_df.count() == 2 and parse_url_hours(reloaded_df).isEmpty()
