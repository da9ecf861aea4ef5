"""Tests for cluster conditions: task failures and non-local storage."""

import uuid
from datetime import date, datetime

import pytest

from sproutline.functions.periods import DAY
from sproutline.jobs import ingest, layout
from sproutline.jobs.datasets import restore_files
from sproutline.site import Site
from sproutline.sources import lists
from sproutline.sources.tables import VersionedFolder
from tests.compare import rows
from tests.factory import creation_line, make_lines_df, read_files, write_files


def hadoop_only_folder():
    """Return a unique path on a file system that, like HDFS, is only accessible through Hadoop."""
    return f"viewfs://test/shared/{uuid.uuid4().hex}"


def test_uncommitted_output_of_killed_job_is_not_published_by_next_run(spark, tmp_path):
    uncommitted_dir = (
        "_temporary/0/task_20190101000000_0000_m_000000/day=none/file=a.json/part=0"
    )
    write_files(tmp_path / uncommitted_dir, {"part-00000.txt": ["once"]})
    restore_files(make_lines_df(spark, {"a.json": ["once"]}), str(tmp_path))
    assert read_files(tmp_path) == {"a.json": ["once"]}


def test_nightly_run_works_on_hadoop_file_system(spark):
    site = Site(spark, hadoop_only_folder(), first_day=date(2019, 1, 1))
    files = {"2019-01-01-5.json": [creation_line("2019-01-01T05:00:00Z")] * 20}
    restore_files(make_lines_df(spark, files), site.source_dir, gzip=True, part_lines=8)

    for _ in range(2):
        ingest.nightly(site, datetime(2019, 1, 2))
        assert rows(site.series(DAY).read()) == [(date(2019, 1, 1), 20, 0.0)]
        assert ingest.read_ledger(site).count() == 1
        assert lists.read_list(spark, site.pending_list, "url").isEmpty()


def test_concatenated_shards_match_source_on_hadoop_file_system(spark):
    lines = [str(n) for n in range(90)]
    output = VersionedFolder(spark, hadoop_only_folder())
    layout.reshard_largest_file(
        make_lines_df(spark, {"a.json": lines}), output, [2, 7], 16
    )
    for n_shards in (2, 7):
        shards_df = spark.read.text(
            f"{output.current()}/n_shards={n_shards}", wholetext=True
        )
        contents = rows(shards_df, "_metadata.file_path", "value")
        assert "".join(content for _, content in contents).split() == lines
