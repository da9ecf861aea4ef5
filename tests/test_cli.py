"""End-to-end CLI tests. The events and the malformed line are synthetic."""

import re
from datetime import date
from pathlib import Path

import pytest

from sproutline.cli import main
from sproutline.functions.periods import DAY, MONTH
from sproutline.jobs.event_table import EventTable
from sproutline.plans.catalog import all_queries
from sproutline.session import session_settings
from sproutline.site import Site
from sproutline.sources.database import Database
from sproutline.sources.dataset import Dataset
from tests.compare import rows
from tests.factory import creation_line, read_files, write_files

FILES = {
    "2019-01-01-5.json": [creation_line("2019-01-01T05:00:00Z", repo=1)] * 2 + ["{"],
    "2019-01-08-5.json": [creation_line("2019-01-08T05:00:00Z", repo=2)] * 3,
}
SERIES = [(date(2019, 1, 1), 2, 0.0), (date(2019, 1, 8), 3, 0.5)]


@pytest.fixture(scope="module")
def installed(spark, tmp_path_factory):
    """Return a site after its first nightly run and the path of a dataset captured from it."""
    site = Site(spark, str(tmp_path_factory.mktemp("site")))
    write_files(site.source_dir, {f"{name}.gz": lines for name, lines in FILES.items()})
    main(
        [
            "nightly",
            "--root",
            site.root,
            "--first-day",
            "2019-01-01",
            "--run-time",
            "2019-01-09",
        ]
    )
    main(["capture", "--root", site.root, "--data", f"{site.root}/data"])
    return site, f"{site.root}/data"


@pytest.mark.parametrize("mode", [[], ["future"]])
def test_missing_or_unknown_mode_exits_without_writing(site, mode):
    with pytest.raises(SystemExit) as exc_info:
        main([*mode, "--root", site.root])
    assert exc_info.value.code == 2 and not Path(site.root).exists()


def test_modes_are_case_insensitive(site):
    first_batch, second_batch = ({name: lines} for name, lines in FILES.items())
    write_files(site.landing_dir, first_batch)
    main(["HISTORY", "--root", site.root])
    write_files(site.landing_dir, second_batch)
    main(["Present", "--root", site.root, "--target-day", "2019-01-08"])
    assert rows(site.series(DAY).read()) == SERIES


def test_only_hours_after_recorded_files_are_listed_and_ingested(site):
    write_files(site.landing_dir, {"2019-01-01-22.json": ["old"]})
    write_files(
        site.source_dir, {f"2019-01-01-{hour}.json.gz": ["new"] for hour in (22, 23)}
    )
    for command in (["record"], ["pending", "--run-time", "2019-01-02"], ["land"]):
        main([*command, "--root", site.root])
    assert list(read_files(site.landing_dir).values()) == [["old"], ["new"]]


def test_hours_covered_by_recorded_daily_file_are_not_reingested(site):
    write_files(site.landing_dir, {"2019-01-01.json": FILES["2019-01-01-5.json"]})
    write_files(site.source_dir, {f"{name}.gz": lines for name, lines in FILES.items()})
    for command in (["history"], ["record"], ["nightly", "--run-time", "2019-01-09"]):
        main([*command, "--root", site.root])
    assert rows(site.series(DAY).read()) == SERIES


def test_query_on_captured_dataset_matches_stored_series(spark, installed, tmp_path):
    site, data_dir = installed
    main(
        [
            "query",
            "daily_wow_growth",
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/result"))
        == rows(site.series(DAY).read())
        == SERIES
    )


@pytest.mark.parametrize(
    ("name", "shown"),
    [("serving_feed", "|50.0%|"), ("normalize_ledger", "2019-01-08-5.json.gz")],
)
def test_captured_lists_and_series_can_be_queried(installed, capsys, name, shown):
    main(["query", name, "--data", installed[1]])
    assert shown in capsys.readouterr().out


def test_query_accepts_parameters_as_cli_options(installed, capsys):
    options = ["--target-day", "2019-01-09", "--landing", "s3a://files"]
    main(["query", "pending_day_globs", "--data", installed[1], *options])
    globs = re.findall(r"s3a:[^|]*", capsys.readouterr().out)
    assert globs == ["s3a://files/2019-01-08*", "s3a://files/2019-01-09*"]


def test_exported_tables_can_be_fetched_and_imported(spark, installed, site, capsys):
    database = Database.in_memory(spark)
    with session_settings(spark, {"spark.sproutline.jdbc.url": database.url}):
        main(["export", "--root", installed[0].root, "--prefix", "repos_"])
        main(["fetch", "repos_monthly"])
        with pytest.raises(ValueError, match="2019-01-08"):
            main(["adopt", "repos_daily", "--root", site.root])
        main(
            [
                "adopt",
                "repos_daily",
                "--root",
                site.root,
                "--landing",
                installed[0].landing_dir,
            ]
        )
    assert rows(database.read("repos_daily")) == rows(site.series(DAY).read()) == SERIES
    assert "month_created_at_1" in capsys.readouterr().out


def test_jobs_export_to_database_when_configured(spark, site):
    database = Database.in_memory(spark)
    settings = {
        "spark.sproutline.jdbc.url": database.url,
        "spark.sproutline.jdbc.driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        "spark.sproutline.dashboard.prefix": "repos_",
    }
    commands = [
        ["history"],
        ["present", "--target-day", "2019-01-02"],
        ["nightly", "--first-day", "2019-01-03", "--run-time", "2019-01-04"],
        ["refresh-dashboard", "--target-day", "2019-01-04"],
    ]
    for day, command in enumerate(commands, start=1):
        line = creation_line(f"2019-01-0{day}T05:00:00Z")
        write_files(site.landing_dir, {f"2019-01-0{day}-5.json": [line]})
        with session_settings(spark, settings):
            main([*command, "--root", site.root])
        assert database.read("repos_daily").count() == day
        for table in ("repos_weekly", "repos_monthly"):
            assert rows(database.read(table), "count_1") == [(day,)]


def test_sequential_corrections_do_not_double_count_late_creations(site):
    write_files(site.landing_dir, FILES)
    main(["history", "--root", site.root])
    gap_lines = [creation_line("2019-01-05T00:00:00Z")]
    write_files(
        site.landing_dir,
        {"2019-01-05-0.json": gap_lines, "2019-01-09-0.json": gap_lines},
    )
    write_files(site.ledger_dir, {"old.txt": ["2019-01-05-0.json.gz\r"]})
    data_dir = f"{site.root}/data"

    for command in (
        ["capture", "--data", data_dir],
        ["repair"],
        ["backfill", "--data", data_dir],
    ):
        main([*command, "--root", site.root])
    main(["merge-late", "--root", site.root])

    assert rows(site.series(DAY).read()) == sorted(
        [*SERIES, (date(2019, 1, 5), 2, 0.0)]
    )
    assert rows(site.series(MONTH).read(), "n") == [(7,)]
    assert rows(Dataset(site.spark, data_dir).ledger(), "url") == [
        ("2019-01-05-0.json.gz",)
    ]


def test_builds_repository_and_event_tables(installed, capsys):
    site, data_dir = installed
    main(["register", "--root", site.root, "--data", data_dir])
    for pattern in ("*", "2019-01-08-*"):
        main(["land-events", "--root", site.root, "--pattern", pattern])
    assert rows(site.table("repositories").read(), "repo_id", "n_events") == [
        (1, 2),
        (2, 3),
    ]
    assert EventTable.of(site).events().count() == 5
    main(["show", "quarantine", "--root", site.root])
    assert "|malformed|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "names"),
    [
        (["compact"], ["2019-01-01.json", "2019-01-08.json"]),
        (["reshard", "--shards", "2"], ["n_shards=2/shard=0", "n_shards=2/shard=1"]),
    ],
)
def test_compact_and_reshard_print_output_directory(
    installed, tmp_path, capsys, command, names
):
    main([*command, "--data", installed[1], str(tmp_path)])
    assert list(read_files(capsys.readouterr().out.strip())) == names


def test_show_prints_streaming_table(installed, capsys):
    main(["follow", "headline", "--root", installed[0].root])
    main(["show", "headline", "--root", installed[0].root])
    assert "|2019-01-08|3  |3    |" in capsys.readouterr().out


def test_queries_read_events_committed_by_stream(site, tmp_path):
    for name, lines in FILES.items():
        write_files(site.landing_dir, {name: lines})
        main(["follow", "archive_events", "--root", site.root])
    main(
        [
            "query",
            "daily_wow_growth",
            "--data",
            site.dataset_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert rows(site.spark.read.parquet(f"{tmp_path}/out")) == SERIES

    # Simulate an interrupted batch, which leaves files that are not in the sink's metadata log.
    committed_file = next(Path(site.dataset_dir).glob("*/part-*"))
    committed_file.with_name("part-unlogged.parquet").write_bytes(
        committed_file.read_bytes()
    )
    streamed_df = all_queries()["stream_daily_counts"](site.spark, site.dataset_dir)
    assert rows(streamed_df) == [row[:2] for row in SERIES]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
