"""Test sketch and sampling estimates against exact counts."""

import bisect
import math
import random
from datetime import datetime

import pytest

from sproutline.operators.estimates import find_heavy_hitters, sampled_monthly_counts
from sproutline.plans import estimates
from sproutline.plans.common_sql import EVENTS, LINES, counts, start_of
from sproutline.sources.dataset import Dataset
from tests.compare import rows, run_sql
from tests.factory import event, make_events_df


@pytest.fixture(params=["large", "odd"])
def data_dir(request, datasets):
    return datasets[request.param]


def test_approx_distinct_actors_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {EVENTS}
        SELECT grain, date_trunc(grain, day)::DATE, count(*), count(DISTINCT actor.id),
            count(DISTINCT actor.id) FILTER (is_creation)
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM dated_events)
        WHERE actor.id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimated = rows(estimates.approx_distinct_actors(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, exact_count in zip(estimated_row[3:], exact_row[3:]):
            assert abs(estimate - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {EVENTS},
        births AS (SELECT repo.id AS repo_id, min(ts) AS birth FROM dated_creations GROUP BY 1)
        SELECT {start_of("month")}, list_sort(list(date_diff('second', birth, ts)))
        FROM dated_events JOIN births ON repo.id = repo_id AND ts >= birth
        WHERE type = 'PushEvent' GROUP BY 1 ORDER BY 1""",
    )
    estimated = rows(estimates.approx_push_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (month, len(delays)) for month, delays in exact
    ]
    for (_, n, *quantiles), (_, delays) in zip(estimated, exact):
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert bisect.bisect_left(delays, value) / n <= q + 0.005
            assert bisect.bisect_right(delays, value) / n >= q - 0.005


def test_heavy_hitters_include_all_frequent_and_no_infrequent_actors(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {EVENTS}
        SELECT {start_of("month")} AS period, actor.id, count(*),
            sum(count(*)) OVER (PARTITION BY period)
        FROM dated_events WHERE actor.id IS NOT NULL GROUP BY 1, 2""",
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(estimates.approx_heavy_actors(spark, data_dir))
    }
    for month, actor, n, n_month in exact:
        if (month, actor) in heavy_hitters:
            estimate, total = heavy_hitters.pop((month, actor))
            assert total == n_month and n >= 0.004 * n_month
            assert abs(estimate - n) <= 0.001 * n_month
        else:
            assert n < 0.005 * n_month
    assert not heavy_hitters


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    actors = [-1] * 500 + [-2] * 399 + [-3] * 33_000
    actors += range(100_000 - len(actors))
    random.Random(0).shuffle(actors)
    events_df = make_events_df(
        spark, [event(datetime(2019, 1, 1), actor=actor) for actor in actors]
    )
    heavy_hitters = dict(rows(find_heavy_hitters(events_df), "actor_id", "n_estimate"))
    assert heavy_hitters == {
        -1: pytest.approx(500, abs=100),
        -3: pytest.approx(33_000, abs=100),
    }


def test_sampled_monthly_counts_are_within_error_bound(spark, data_dir):
    _, exact = run_sql(
        data_dir, f"WITH {LINES} FROM {counts('line_creations', 'month')}"
    )
    sample_df = estimates.sampled_monthly_creations(spark, data_dir)
    estimates_by_month = {row[0]: row[1:] for row in rows(sample_df)}
    for month, exact_count in exact:
        if month:
            n_sampled, estimate = estimates_by_month.pop(month, (0, 0))
            assert n_sampled <= exact_count and estimate == 10 * n_sampled
            assert abs(estimate - exact_count) <= 30 + 15 * math.sqrt(exact_count)
    assert not estimates_by_month


def test_sample_depends_on_seed_but_not_partitioning(spark, datasets):
    lines_df = Dataset(spark, datasets["sample"]).lines()
    sample = rows(sampled_monthly_counts(lines_df))
    assert rows(sampled_monthly_counts(lines_df.repartition(5))) == sample
    assert rows(sampled_monthly_counts(lines_df, seed=1)) != sample
