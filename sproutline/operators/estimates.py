"""Single-pass approximate aggregations with known error and bounded memory use."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sproutline.functions.periods import DAY, MONTH, YEAR, Grain
from sproutline.operators.events import flatten_events, dated
from sproutline.operators.growth import count_by_period
from sproutline.operators.parsing import line_creations
from sproutline.operators.repositories import births, compute_push_delays

# 2 ** 14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# At this size, the frequent-items sketch has a count error below 0.03% of its input rows.
_MAX_TRACKED_ACTORS = 10_000


def build_daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of actors and creators, and count events with an actor."""
    creator_id = when(col("is_creation"), col("actor_id"))
    return (
        _get_events_with_actor(events)
        .groupBy(col("event_date").alias("period"))
        .agg(
            count("*").alias("n_events"),
            hll_sketch_agg("actor_id", _SKETCH_BITS).alias("actors"),
            hll_sketch_agg(creator_id, _SKETCH_BITS).alias("creators"),
        )
    )


def estimate_distinct_actors(
    sketches: DataFrame, grains: Sequence[Grain] = (DAY, MONTH, YEAR)
) -> DataFrame:
    """Estimate distinct actors and creators per period by merging daily sketches."""
    grain_periods = [grain.named_start(col("period")) for grain in grains]
    return (
        sketches.select(inline(array(*grain_periods)), "n_events", "actors", "creators")
        .groupBy("grain", "period")
        .agg(
            F.sum("n_events").alias("n_events"),
            hll_sketch_estimate(hll_union_agg("actors")).alias("n_actors"),
            hll_sketch_estimate(hll_union_agg("creators")).alias("n_creators"),
        )
    )


def estimate_push_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of repository age at push time, by month of the push."""
    quantiles = percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        compute_push_delays(events, births(events))
        .groupBy(MONTH.start(col("event_date")).alias("period"))
        .agg(count("*").alias("n_pushes"), quantiles.alias("q"))
        .selectExpr("period", "n_pushes", "q[0] as p50", "q[1] as p90", "q[2] as p99")
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Return actors with at least ``min_share`` of a month's events, with estimated counts.

    Tasks shuffle one sketch per month instead of one count per actor. Estimates are compared with
    ``min_share - tolerance`` so that sketch error cannot cause false negatives.
    """
    share_threshold = min_share - tolerance
    top_actors = expr(
        f"approx_top_k(actor_id, {2 * math.ceil(1 / share_threshold)}, {_MAX_TRACKED_ACTORS})"
    )
    return (
        _get_events_with_actor(events)
        .groupBy(MONTH.start(col("event_date")).alias("period"))
        .agg(count("*").alias("n_month"), top_actors.alias("top"))
        .select("period", inline("top").alias("actor_id", "n_estimate"), "n_month")
        .filter(col("n_estimate") >= share_threshold * col("n_month"))
    )


def sampled_monthly_counts(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Count monthly creations in a random ``fraction`` of the lines and extrapolate the totals.

    Sampling uses a hash of ``line_id``, so it is deterministic across partitionings and retries.
    Lines outside the sample are never parsed.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "line_id"), 11) / float(2**53)
    monthly_counts = count_by_period(
        dated(line_creations(lines.filter(uniform_hash < fraction))), MONTH
    )
    estimate = F.round(col("n") / fraction).cast("bigint")
    return monthly_counts.select(
        "period", col("n").alias("n_sampled"), estimate.alias("n_estimate")
    )


def _get_events_with_actor(events: DataFrame) -> DataFrame:
    return dated(flatten_events(events)).filter("actor_id is not null")
