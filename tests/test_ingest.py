"""Test planning and ingestion of hourly files. All files, valid or corrupt, are synthetic."""

import dataclasses
import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.jobs import ingest
from sproutline.session import session_settings
from sproutline.site import BASE_URL, Site
from sproutline.sources import lists, storage
from tests.compare import rows
from tests.factory import creation_line, read_files, list_visible_files, write_files
from tests.faults import stopped_at

RUN_TIME = datetime(2019, 2, 3, 0, 15)


def url(hour):
    return f"{BASE_URL}{hour}.json.gz"


def write_pending_urls(site, urls):
    path = Path(site.pending_list)
    write_files(path.parent, {path.name: urls})


def pending_list(site):
    return Path(site.pending_list).read_text().splitlines()


@pytest.mark.parametrize(
    ("ledger", "run_time", "expected"),
    [
        (None, datetime(2011, 2, 13, 0, 15), [f"2011-02-12-{h}" for h in range(24)]),
        (["2019-02-02-1"], RUN_TIME, [f"2019-02-02-{h}" for h in range(2, 24)]),
        (
            ["2019-02-02-22", "2019-02-02-9", "2019-02-02-24"],
            RUN_TIME,
            ["2019-02-02-23"],
        ),
        (["2019-02-02-23"], datetime(2019, 2, 3, 18), []),
        (["2020-01-01-0"], RUN_TIME, []),
    ],
)
def test_pending_list_is_overwritten_in_chronological_order(
    site, ledger, run_time, expected
):
    write_pending_urls(site, ["left over"])
    if ledger:
        write_files(site.ledger_dir, {"old.txt": map(url, ledger)})
    ingest.plan_new_hours(site, run_time)
    assert pending_list(site) == [url(hour) for hour in expected]


def test_missing_hours_include_gaps_but_exclude_days_with_daily_files(site):
    hour_urls = [url(f"2011-02-13-{hour}") for hour in range(23) if hour != 9]
    write_files(site.ledger_dir, {"old.txt": ["x2011-02-12.json", *hour_urls]})
    missing_df = ingest.plan_missing_hours(site, datetime(2011, 2, 14))
    assert pending_list(site) == [url("2011-02-13-9"), url("2011-02-13-23")]
    assert [is_gap for _, _, is_gap in rows(missing_df)] == [True, False]


def test_ingest_stores_lines_unchanged_and_records_only_successes(site):
    lines = ["{}", "", "{}", "not json\r", "é😀" * 40_000]
    source = {"1": lines, "01": ["padded"], "2": ["x"], "4": []}
    write_files(
        site.source_dir, {f"2019-01-01-{h}.json.gz": text for h, text in source.items()}
    )
    write_files(site.ledger_dir, {"old.txt": [url("2019-01-01-2")]})
    write_pending_urls(site, [url(f"2019-01-01-{hour}") for hour in (1, 1, 2, 3, 4)])

    report_df = ingest.build_ingest_report(site, ingest.ingest_pending_hours(site))

    assert rows(report_df, "object_name", "status", "n_lines") == [
        ("2019-01-01-1.json", "landed", 6),
        ("2019-01-01-2.json", "skipped", 0),
        ("2019-01-01-3.json", "missing", 0),
        ("2019-01-01-4.json", "landed", 0),
    ]
    landed_files = read_files(site.landing_dir)
    assert landed_files == {
        "2019-01-01-01.json": ["padded"],
        "2019-01-01-1.json": lines,
    }
    assert rows(ingest.read_ledger(site)) == [
        (url(f"2019-01-01-{h}"),) for h in (1, 2, 4)
    ]
    assert pending_list(site) == []


def with_source_as_base_url(site):
    """Return a copy of the site whose base URL points to its source directory."""
    return dataclasses.replace(site, base_url=Path(site.source_dir).as_uri())


def test_download_preserves_content_byte_for_byte(site):
    site = with_source_as_base_url(site)
    # Several batches of synthetic lines, followed by a carriage return and invalid UTF-8.
    content = (
        b"".join(b"%d %s\n" % (n, b"x" * 999) for n in range(20_000)) + b"\n\r\xff\n"
    )
    Path(site.source_dir).mkdir(parents=True)
    Path(site.source_dir, "2019-01-01-1.json.gz").write_bytes(gzip.compress(content))
    write_pending_urls(site, [url("2019-01-01-1"), url("2019-01-01-2")])

    status_df = ingest.ingest_pending_hours(site, download=True)

    assert [status for _, status, _ in rows(status_df)] == ["landed", "missing"]
    [landed_file] = list_visible_files(
        f"{site.landing_dir}/day=2019-01-01/file=2019-01-01-1.json"
    )
    assert landed_file.read_bytes() == content
    assert rows(ingest.read_ledger(site)) == [
        (f"{site.base_url}/2019-01-01-1.json.gz",)
    ]


@pytest.mark.parametrize("download", [False, True])
def test_corrupt_files_are_skipped_without_blocking_valid_files(site, download, caplog):
    site = with_source_as_base_url(site)
    hours = [f"2019-01-01-{hour}" for hour in range(4)]
    write_files(
        site.source_dir, {f"{hour}.json.gz": map(str, range(50_000)) for hour in hours}
    )
    # Simulate corruption: a truncated file, a bad checksum and a non-gzip file.
    valid_gzip = Path(site.source_dir, f"{hours[0]}.json.gz").read_bytes()
    for hour, content in zip(
        hours[1:], [valid_gzip[:-500], valid_gzip[:-8] + bytes(8), b"<html>"]
    ):
        Path(site.source_dir, f"{hour}.json.gz").write_bytes(content)
    write_pending_urls(site, map(url, hours))

    # This limit prevents any file from being read as a single binary value.
    with session_settings(site.spark, {"spark.sql.sources.binaryFile.maxLength": 1}):
        status_df = ingest.ingest_pending_hours(site, download)

    assert [status for _, status, _ in rows(status_df)] == ["landed"] + ["missing"] * 3
    assert read_files(site.landing_dir) == {
        "2019-01-01-0.json": list(map(str, range(50_000)))
    }
    assert ingest.read_ledger(site).count() == 1
    assert "3 pending hours" in caplog.text


def prepare_nightly_run(spark, root):
    site = Site(spark, str(root), first_day=date(2019, 1, 26))
    on_time_line, early_line = map(
        creation_line, ["2019-01-26T01:00:00Z", "2019-02-02T05:00:00Z"]
    )
    files = {
        "2019-01-26-1.json.gz": [on_time_line, early_line],
        "2019-02-02-23.json.gz": [creation_line("2019-02-02T23:00:00Z")],
        "2019-02-03-0.json.gz": [creation_line("2019-02-02T23:59:59Z")],
    }
    write_files(site.source_dir, files)
    return site


def assert_nightly_run_complete(site):
    assert list(read_files(site.landing_dir)) == [
        "2019-01-26-1.json",
        "2019-02-02-23.json",
    ]
    assert rows(ingest.read_ledger(site)) == [
        (url("2019-01-26-1"),),
        (url("2019-02-02-23"),),
    ]
    daily_rows = rows(site.series(DAY).read())
    assert daily_rows == [(date(2019, 1, 26), 1, 0.0), (date(2019, 2, 2), 2, 1.0)]
    for grain in (WEEK, MONTH):
        assert rows(site.series(grain).read(), "n", "growth_rate") == [
            (1, 0.0),
            (2, 1.0),
        ]


def test_nightly_run_is_idempotent(spark, tmp_path):
    site = prepare_nightly_run(spark, tmp_path)
    for _ in range(2):
        ingest.nightly(site, RUN_TIME)
        assert_nightly_run_complete(site)


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (lists, "append_to_list", 1),
        (lists, "clear_list", 1),
        (storage, "create_record", 1),
        (storage, "create_record", 2),
    ],
)
def test_nightly_run_recovers_from_failure_at_any_stage(
    spark, tmp_path, owner, step, call
):
    site = prepare_nightly_run(spark, tmp_path)
    with stopped_at(owner, step, call):
        ingest.nightly(site, RUN_TIME)
    if call == 1:
        assert site.series(DAY).read().isEmpty()
    ingest.nightly(site, RUN_TIME)
    assert_nightly_run_complete(site)


def test_incremental_merge_of_late_data_matches_full_history(spark, tmp_path):
    site = Site(spark, str(tmp_path), first_day=date(2019, 1, 1))
    for day in (1, 2, 3, 4):
        lines = [
            creation_line(datetime(2019, 1, event_day))
            for event_day in range(1, day + 1)
        ]
        write_files(site.source_dir, {f"2019-01-0{day}-5.json.gz": lines})
    for run_day in (2, 3, 4, 4, 5):
        ingest.nightly(site, datetime(2019, 1, run_day), merge_late=True)
    expected = [(date(2019, 1, day), 5 - day) for day in (1, 2, 3, 4)]
    assert rows(site.series(DAY).read(), "period", "n") == expected


def site_with_missing_hours(site):
    """Set up hours 1 and 5 as ingested, with missing hour 2 at the source and 3 on a mirror."""
    site = dataclasses.replace(
        site, first_day=date(2019, 1, 1), mirrors=[f"{site.root}/mirror"]
    )
    jan1_line, jan8_line = (creation_line(datetime(2019, 1, day)) for day in (1, 8))
    write_files(
        site.landing_dir,
        {"2019-01-01-1.json": [jan1_line], "2019-01-08-5.json": [jan8_line] * 2},
    )
    write_files(
        site.ledger_dir, {"old.txt": [url("2019-01-01-1"), url("2019-01-08-5")]}
    )
    source_files = {
        "2019-01-01-2.json.gz": [jan1_line, jan1_line],
        "2019-01-09-0.json.gz": [jan1_line],
    }
    write_files(site.source_dir, source_files)
    write_files(
        *site.mirrors,
        source_files | {"2019-01-01-03.json.gz": [jan1_line, creation_line("never")]},
    )
    return site
