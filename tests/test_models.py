"""Test models against brute-force reference implementations and held-out data."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sproutline.functions.times import event_time
from sproutline.models import automation, clusters, outages, series, survival
from sproutline.operators.quality import nowcast
from sproutline.plans import models
from sproutline.plans.common_sql import EVENTS, counts
from sproutline.sources.dataset import Dataset
from tests.compare import assert_rows_equal, rows, run_sql
from tests.factory import creation, event, make_events_df, make_df

DAILY = "period date, n bigint"
MONDAY = date(2018, 1, 1)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, datasets):
    return datasets[request.param]


def series_by_type(data_dir):
    _, daily_counts = run_sql(
        data_dir,
        f"""WITH {EVENTS} SELECT type, day, count(*) FROM dated_events
        WHERE type IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    groups = itertools.groupby(daily_counts, key=lambda row: row[0])
    return {event_type: [row[1:] for row in group] for event_type, group in groups}


def make_daily_df(spark, values):
    days = [
        (MONDAY + timedelta(days=offset), n) for offset, n in enumerate(values) if n
    ]
    return make_df(spark, days, DAILY)


def test_smoothing_matches_reference_recurrence(spark, data_dir):
    expected = []
    for event_type, days in series_by_type(data_dir).items():
        level = days[0][1]
        factors = dict.fromkeys(range(1, 8), 1.0)
        for day, n in days:
            seasonal_factor = factors[day.isoweekday()]
            predicted = level * seasonal_factor
            level = 0.2 * n / seasonal_factor + 0.8 * level
            factors[day.isoweekday()] = 0.1 * n / level + 0.9 * seasonal_factor
            expected.append(
                (event_type, day, n, predicted, level, factors[day.isoweekday()])
            )
    assert_rows_equal(rows(models.smoothed_activity(spark, data_dir)), expected)


def test_trend_matches_least_squares_fit(spark, data_dir):
    expected = []
    for event_type, days in series_by_type(data_dir).items():
        x = [
            [1, (day - date(2011, 2, 12)).days / 365.25, day.weekday() >= 5]
            for day, _ in days
        ]
        if len(days) >= 14 and len({row[2] for row in x}) == 2:
            coefs = np.linalg.lstsq(np.array(x, float), np.log([n for _, n in days]))[0]
            expected.append(
                (
                    event_type,
                    len(days),
                    *(0.0 if abs(c) < 1e-9 else float(c) for c in coefs),
                )
            )
    assert_rows_equal(rows(models.fit_growth_trend(spark, data_dir)), expected)


def test_fit_trend_is_zero_for_flat_series_and_skips_weekday_only_series(spark):
    flat_df = make_daily_df(spark, [3] * 21).withColumn("type", lit("flat"))
    weekdays_df = make_daily_df(spark, [1, 2, 3, 4, 5, 0, 0] * 4).withColumn(
        "type", lit("weekdays")
    )
    assert rows(series.fit_trend(flat_df.union(weekdays_df), ["type"])) == [
        ("flat", 21, pytest.approx(math.log(3)), 0.0, 0.0)
    ]


def test_models_handle_dates_outside_python_range(spark):
    daily_df = spark.sql(
        "select date_add(date'9999-12-31', 1) as period, 1L as n, 'a' as type"
    )
    assert (
        series.apply_exponential_smoothing(daily_df, ["type"]).count()
        == series.segment_by_level_shifts(daily_df).count()
        == 1
    )


def brute_force_segments(days):
    y = np.log([n for _, n in days])

    def cost(start, stop):
        return ((y[start:stop] - y[start:stop].mean()) ** 2).sum()

    bounds = [0, len(y)]
    for _ in range(8):
        gains = {
            split: cost(start, stop) - cost(start, split) - cost(split, stop)
            for start, stop in itertools.pairwise(bounds)
            for split in range(start + 14, stop - 13)
        }
        best = max(gains.values(), default=0)
        if best > 1e-9:
            bounds = sorted(
                [*bounds, min(split for split in gains if gains[split] >= best - 1e-9)]
            )
    return [
        (
            days[start][0],
            days[stop - 1][0],
            stop - start,
            math.exp(y[start:stop].mean()),
        )
        for start, stop in itertools.pairwise(bounds)
    ]


def test_change_points_match_brute_force_segmentation(spark, data_dir):
    _, days = run_sql(
        data_dir, f"WITH {EVENTS} FROM {counts('dated_creations')} ORDER BY 1"
    )
    assert_rows_equal(
        rows(models.trend_change_points(spark, data_dir)), brute_force_segments(days)
    )


@pytest.mark.parametrize(
    ("values", "max_cuts", "lengths"),
    [
        ([7] * 60, 8, [60]),
        ([1] * 13 + [9] * 14, 8, [27]),
        ([1] * 14 + [9] * 14 + [1] * 14, 1, [14, 28]),
        ([5], 8, [1]),
    ],
)
def test_segmentation_handles_flat_short_and_tied_series(
    spark, values, max_cuts, lengths
):
    segments_df = series.segment_by_level_shifts(make_daily_df(spark, values), max_cuts)
    assert [row[2] for row in rows(segments_df)] == lengths


@pytest.mark.parametrize("dataset", ["sample", "large"])
def test_forecast_holdout_error_is_within_tolerance(spark, datasets, dataset):
    days = rows(models.forecast_daily_creations(spark, datasets[dataset]))
    assert [day for day, _, _ in days] == [
        date(2018, 11, 19) + timedelta(n) for n in range(28)
    ]
    total = sum(actual for _, actual, _ in days)
    error = sum(abs(actual - forecast) for _, actual, forecast in days)
    assert error <= 0.15 * total + 5 * math.sqrt(total) + 30


def test_forecast_is_robust_to_spikes_and_outages_without_data_leakage(spark):
    actuals = [
        round(10_000 * 1.002**n * (0.6 if n % 7 >= 5 else 1)) for n in range(238)
    ]
    history = [n * 30 if day % 23 == 0 else n for day, n in enumerate(actuals[:210])]
    history[190:200] = [0] * 10
    first_day = MONDAY + timedelta(days=210)

    def run_forecast(values):
        return [
            row[2]
            for row in rows(series.forecast(make_daily_df(spark, values), first_day))
        ]

    assert run_forecast(history) == pytest.approx(actuals[210:], rel=0.03)
    assert run_forecast(history + [1] * 28) == run_forecast(history)
    assert run_forecast([0] * 210 + [5] * 28) == [0.0] * 28


@pytest.mark.parametrize(
    ("history", "week", "tolerance"),
    [
        ([1000] * 185 + [30_000] * 12 + [1000] * 13, [1000] * 7, 30),
        ([1000] * 204 + [30_000] * 6, [1000] * 7, 30),
        ([1000] * 180 + [0] * 29 + [30_000], [1000] * 7, 30),
        (([1000] * 5 + [300, 1500]) * 30, [1000] * 5 + [300, 1500], 1),
        ([1, 0, 0, 0] * 12 + [1000, 0] + [1, 0, 0, 0] * 40, [0.25] * 7, 0.05),
        ([1] + [0] * 209, [0] * 7, 0.01),
        ([1] * 420 + [1000] * 395 + [0] * 25, [1000] * 7, 30),
    ],
    ids=[
        "wave",
        "final wave",
        "late spike",
        "weekend",
        "sparse",
        "gone quiet",
        "final outage",
    ],
)
def test_forecast_handles_edge_case_histories(spark, history, week, tolerance):
    forecast_df = series.forecast(
        make_daily_df(spark, history), MONDAY + timedelta(days=len(history))
    )
    assert [row[2] for row in rows(forecast_df)] == pytest.approx(
        week * 4, abs=tolerance
    )


def test_forecast_uses_full_history(spark):
    def forecast_sunday(old_weekly_pattern):
        history = old_weekly_pattern * 110 + [1000] * 7 * 60
        first_day = MONDAY + timedelta(days=len(history))
        return rows(series.forecast(make_daily_df(spark, history), first_day, 7, 5000))[
            -1
        ][2]

    assert forecast_sunday([1000] * 6 + [500]) < 0.8 * forecast_sunday([1000] * 7)


def test_survival_auc_and_calibration_on_held_out_repositories(spark, datasets):
    scored = models.predict_repository_survival(spark, datasets["large"]).toPandas()
    n_pushed = scored.was_pushed.sum()
    ranks = scored.probability.rank()
    auc = (ranks[scored.was_pushed].mean() - (n_pushed + 1) / 2) / (
        len(scored) - n_pushed
    )
    assert len(scored) >= 1000 and auc >= 0.62
    assert abs(scored.probability.mean() - scored.was_pushed.mean()) <= 0.08


def test_survival_label_is_push_within_thirty_days(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""WITH {EVENTS},
        births AS (SELECT repo.id AS repo_id, min(ts) AS birth FROM dated_creations GROUP BY 1)
        SELECT repo_id, EXISTS (FROM dated_events WHERE repo.id = repo_id AND type = 'PushEvent'
            AND ts BETWEEN birth AND birth + INTERVAL 30 DAY)
        FROM births WHERE repo_id IS NOT NULL AND birth >= '2018-10-01' AND birth < '2019-01-01'""",
    )
    scored = rows(models.predict_repository_survival(spark, data_dir))
    assert_rows_equal([row[:2] for row in scored], expected)
    assert all(0 <= probability <= 1 for _, _, probability in scored)


def test_future_events_do_not_leak_into_survival_probabilities(spark, datasets):
    events_df = Dataset(spark, datasets["sample"]).events()
    cutoff = event_time(lit("2018-10-09T12:30:00Z"))
    pre_cutoff_df = events_df.where(event_time(events_df.created_at) < cutoff)
    date_range = date(2018, 10, 1), date(2018, 12, 31)
    full_probs, cutoff_probs = (
        dict(rows(survival.predict_survival(df, *date_range), "repo_id", "probability"))
        for df in (events_df, pre_cutoff_df)
    )
    assert len(cutoff_probs) > 10
    assert cutoff_probs == pytest.approx(
        {repo: full_probs[repo] for repo in cutoff_probs}, abs=1e-9
    )


@pytest.mark.parametrize("dataset", ["sample", "large", "odd"])
def test_clusters_converge_with_low_within_cluster_variance(spark, datasets, dataset):
    points_df = clusters.creator_points(Dataset(spark, datasets[dataset]).events())
    clustered = clusters.cluster_points(points_df).toPandas()
    _, expected = run_sql(
        datasets[dataset],
        f"""WITH {EVENTS} SELECT actor.id, count(*) FROM timed WHERE actor.id IS NOT NULL
        GROUP BY 1 HAVING bool_or(is_creation)""",
    )
    assert_rows_equal(
        zip(clustered.actor_id.tolist(), clustered.n_events.tolist()), expected
    )

    shares = clustered[list(clusters.SHARE_COLUMNS)]
    centroids = shares.groupby(clustered.cluster_id).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(clustered)), clustered.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "shares", [[1.0], [1.0, 0.5, 0.2], [1.0, 0.5, 0.5001, 0.5002, 0.5003]]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, shares):
    schema = ", ".join(f"{name} double" for name in clusters.SHARE_COLUMNS)
    points_df = make_df(spark, [(share, 0.0, 0.0, 0.0) for share in shares * 3], schema)
    assignments = set(
        rows(clusters.cluster_points(points_df), "creation_share", "cluster_id")
    )
    assert len(assignments) == len(shares)
    assert {cluster for _, cluster in assignments} == set(range(min(len(shares), 4)))


def test_detects_automation_in_accounts_not_labelled_by_rules(spark):
    """Synthetic actor IDs start at 0 for humans, 1000 for highly active humans, 2000 for bots."""
    rng = random.Random(0)

    def generate_events(actor, n_creations, n_pushes, interval_range):
        start = timestamp = datetime(2018, 1, 1, 0, 55) + timedelta(
            hours=rng.randrange(2000)
        )
        is_spam = actor >= 2000
        for n in range(n_creations):
            name = f"x/offer{n}" if is_spam and actor % 2 else "x/tool"
            description = "notes" if rng.random() < (0.1 if is_spam else 0.7) else None
            yield creation(timestamp, description, repo=n, actor=actor, repo_name=name)
            timestamp += timedelta(seconds=rng.randint(*interval_range))
        for _ in range(n_pushes):
            yield event(start + timedelta(hours=rng.randrange(500)), actor=actor)

    rapid = (30, 30)
    irregular = (600, 90_000)
    periodic = (1795, 1805)
    specs = {
        actor: (rng.randint(1, 4), rng.randrange(15), irregular) for actor in range(400)
    }
    specs |= {actor: (3, rng.randint(4, 12), rapid) for actor in range(1000, 1030)}
    specs |= {
        actor: (40, rng.randint(80, 200), irregular) for actor in range(1030, 1040)
    }
    specs |= {
        actor: (rng.randint(9, 19), rng.randrange(2), rapid)
        for actor in range(2000, 2030)
    }
    specs |= {
        actor: (rng.randint(15, 300), 0, irregular) for actor in range(2030, 2050)
    }
    specs |= {actor: (4, 0, rapid) for actor in range(2050, 2070)}
    specs |= {actor: (rng.randint(20, 29), 0, rapid) for actor in range(3000, 3010)}
    specs |= {3101: (5000, 0, periodic), 3102: (30, 0, periodic)}
    records = [
        record
        for actor, spec in specs.items()
        for record in generate_events(actor, *spec)
    ]
    records += [creation(datetime(2018, 1, 1), actor=3200, login="helper[bot]")]
    records += [creation(datetime(2018, 1, 1))]
    events_df = make_events_df(spark, records)

    scores_df = automation.score_creators(events_df)

    predictions = rows(scores_df, "actor_id", "evidence", "is_automated")
    # Every burst starts five minutes before the hour, so no clock hour contains twenty creations.
    by_rule = [
        evidence
        for actor, evidence, flagged in predictions
        if actor >= 3000 and flagged
    ]
    assert by_rule == ["burst"] * 10 + ["clockwork"] * 2 + ["login"]
    assert all(
        evidence == "model" for actor, evidence, _ in predictions if actor < 3000
    )
    assert not any(flagged for actor, _, flagged in predictions if 1000 <= actor < 2000)
    unlabelled = dict(
        rows(scores_df.where("example_of is null"), "actor_id", "is_automated")
    )
    bot_flags = [flagged for actor, flagged in unlabelled.items() if actor >= 2000]
    assert len(bot_flags) == 40 and len(unlabelled) > 100
    assert sum(bot_flags) >= 0.95 * len(bot_flags) and sum(bot_flags) >= 0.9 * sum(
        unlabelled.values()
    )
    flagged = sum(n for (n,) in rows(scores_df.where("is_automated"), "n_creations"))
    total = sum(n for n, _, _ in specs.values()) + 2
    daily_df = automation.growth_without_automated(events_df, scores_df)
    totals_df = daily_df.groupBy().sum("n_all", "n_automated", "n")
    assert rows(totals_df) == [(total, flagged, total - flagged)]


def test_automation_precision_and_recall_on_held_out_reviews(spark, datasets):
    data = Dataset(spark, datasets["large"])
    reviews_df = spark.read.parquet(data.path("account_reviews"))
    scores_df = automation.score_creators(data.events()).where("evidence = 'model'")
    reviewed = scores_df.join(
        reviews_df.where("verdict in ('automated', 'human')"), "actor_id"
    ).toPandas()
    y_true = reviewed.verdict == "automated"
    assert (
        y_true[reviewed.is_automated].mean() >= 0.9
        and reviewed.is_automated[y_true].mean() >= 0.7
    )


def test_duplicate_creations_are_not_flagged_as_burst(spark):
    duplicates = [creation(datetime(2018, 1, 1), repo=1, actor=1)] * 50
    distinct = [creation(datetime(2018, 1, 1), actor=2, id=str(n)) for n in range(50)]
    scores_df = automation.score_creators(make_events_df(spark, duplicates + distinct))
    assert rows(scores_df, "n_creations", "is_automated") == [(1, False), (50, True)]


def test_nowcast_accounts_for_late_arriving_events(spark):
    records = [
        creation(
            datetime(2019, 1, 5) + timedelta(n - lag), file_name=f"{file_date}-0.json"
        )
        for n, file_date in enumerate(
            date(2019, 1, 5) + timedelta(n) for n in range(45)
        )
        for lag in [0] * 9 + [10]
    ]
    nowcast_df = nowcast(make_events_df(spark, records), date(2019, 2, 2))
    assert rows(nowcast_df, "age", "n") == [
        (age, 9 if age < 10 else 10) for age in range(28)
    ]
    assert [n for (n,) in rows(nowcast_df, "n_expected")] == pytest.approx([10] * 28)


@pytest.mark.parametrize(
    ("hidden", "is_unlisted"),
    [
        (r"2018-(02-0[5-9]-|06-1\d-1\d|08-2[56]-|11-\d[16]-)", True),
        (r"2018-(02-0[5-9]-|06-1\d-1\d|08-2[56]-|11-\d[16]-)", False),
        (r"2019-01-[12]\d-([6-9]|1\d|2[0-3])\.", False),
    ],
    ids=["unlisted", "still listed", "after the ledger"],
)
def test_estimated_outage_losses_approximate_held_out_counts(
    spark, datasets, hidden, is_unlisted
):
    data = Dataset(spark, datasets["large"])
    events_df = data.events().where(~col("file_name").rlike(hidden))
    ledger_df = data.ledger().where(~(col("url").rlike(hidden) & is_unlisted))

    def get_totals(daily_df):
        return rows(
            daily_df.where("year(period) > 2017").groupBy().sum("n_observed", "n_lost")
        )[0]

    baseline_observed, baseline_lost = get_totals(
        outages.corrected_daily_series(data.events(), data.ledger())
    )
    observed, lost = get_totals(outages.corrected_daily_series(events_df, ledger_df))
    assert baseline_observed - observed > 400
    assert lost - baseline_lost == pytest.approx(baseline_observed - observed, rel=0.15)


def test_outage_correction_imputes_only_missing_hours_net_of_late_arrivals(spark):
    hours = [datetime(2018, 1, 1) + timedelta(hours=n) for n in range(24 * 70)]
    gap = {
        hour for hour in hours if date(2018, 1, 15) <= hour.date() <= date(2018, 2, 20)
    }
    fetched = [hour for hour in hours if hour not in gap]
    records = [creation(hour) for hour in fetched] + [
        creation(datetime(2018, 1, 15))
    ] * 4
    ledger_df = make_df(
        spark, [(f"{h:%Y-%m-%d-%H}.json.gz",) for h in fetched], "url string"
    )

    daily_df = outages.corrected_daily_series(make_events_df(spark, records), ledger_df)

    columns = ["n_lost", "n_corrected", "growth_rate", "is_far_from_data", "n_guessed"]
    by_day = {row[0]: row[1:] for row in rows(daily_df, "period", *columns)}
    assert [row[1] or row[4] for row in by_day.values()] == pytest.approx([24.0] * 70)
    assert by_day[date(2018, 1, 14)] == (0.0, 24.0, 0.0, False, None)
    assert by_day[date(2018, 1, 15)][:3] == pytest.approx((20, 24, 0))
    assert by_day[date(2018, 2, 1)] == (None, None, None, True, pytest.approx(24))
    assert by_day[date(2018, 2, 8)][1:4] == (pytest.approx(24), None, False)


@pytest.mark.parametrize(
    ("hidden", "n_listed"),
    [(range(480, 504), 1000), (range(721, 744), 600)],
    ids=["still listed", "after the ledger"],
)
def test_anomalous_gap_is_outage_regardless_of_ledger(spark, hidden, n_listed):
    hours = [datetime(2018, 1, 1) + timedelta(hours=n) for n in range(1000)]
    ledger_df = make_df(
        spark, [(f"{hour:%F-%H}.json.gz",) for hour in hours[:n_listed]], "url string"
    )
    landed = [hour for index, hour in enumerate(hours) if index not in hidden]
    events_df = make_events_df(
        spark, [creation(h, file_name=f"{h:%F-%H}.json") for h in landed] * 10
    )
    outage_df = outages.corrected_daily_series(events_df, ledger_df).where("n_lost > 0")
    assert rows(outage_df, "n_lost") == [(pytest.approx(10 * len(hidden), rel=0.02),)]


def test_empty_boundary_hour_does_not_bias_long_gap_estimate(spark):
    hours = [datetime(2018, 1, 1) + timedelta(hours=n) for n in range(24 * 130)]
    before = hours[: 24 * 20]
    empty_hour = hours[24 * 20]
    after = hours[24 * 110 :]
    urls = [(f"{hour:%Y-%m-%d-%H}.json.gz",) for hour in [*before, empty_hour, *after]]
    events_df = make_events_df(spark, map(creation, before + after))
    daily_df = outages.corrected_daily_series(
        events_df, make_df(spark, urls, "url string")
    )
    [estimates] = rows(daily_df.groupBy().sum("n_lost", "n_guessed"))
    assert sum(estimates) == pytest.approx(24 * 90, rel=0.01)


def test_only_days_without_files_are_outages_after_ledger_ends(spark):
    days = [datetime(2018, 1, day, 12) for day in range(1, 31) if day != 25]
    events_df = make_events_df(
        spark, [creation(day, file_name=f"{day:%F}-12.json") for day in days]
    )
    ledger_df = make_df(spark, [(f"{day:%F}.json",) for day in days[:20]], "url string")
    outage_df = outages.corrected_daily_series(events_df, ledger_df).where(
        "n_hours_missing > 0"
    )
    assert rows(outage_df, "period", "n_lost") == [
        (date(2018, 1, 25), pytest.approx(1, abs=0.05))
    ]
