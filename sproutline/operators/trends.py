"""Growth trends for creations and other events, by segment and comparison period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    desc,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    nullifzero,
    percentile,
    regexp_extract_all,
    sqrt,
    struct,
    weekday,
    when,
    zeroifnull,
)

from sproutline.functions.events import (
    CREATE_TYPES,
    CREATED_KINDS,
    ISSUES,
    PUSH,
    has_type,
    is_creation,
    payload_has_kind,
)
from sproutline.functions.periods import (
    DAY,
    DAY_OVER_YEAR,
    MONTH,
    MONTH_OVER_YEAR,
    QUARTER,
    WEEK,
    YEAR,
    growth_rate,
)
from sproutline.functions.times import (
    to_epoch_hour,
    hour_of_day,
    truncate_to_hour,
    may_fall_between,
    utc_date,
    written_date,
)
from sproutline.operators.calendar import fill_missing_days
from sproutline.operators.events import (
    flatten_events,
    creations,
    dated,
    with_event_time,
)
from sproutline.operators.growth import (
    count_by_period,
    growth_at_grains,
    value_at_lag,
    with_growth,
)
from sproutline.operators.ledger import parse_url_hours
from sproutline.operators.ranking import top_per_group

HOURS_PER_WEEK = 168

# A term is a maximal run of letters, combining marks and decimal digits.
_TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
_MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def daily_creations(events: DataFrame) -> DataFrame:
    """Count creations with a valid timestamp per day."""
    return count_by_period(dated(creations(events)))


def hourly_creations(events: DataFrame) -> DataFrame:
    """Count creations with a valid timestamp per ``archive_hour``."""
    hour = truncate_to_hour("created_time").alias("archive_hour")
    return dated(creations(events)).groupBy(hour).agg(count("*").alias("n"))


def daily_counts_by_type(events: DataFrame) -> DataFrame:
    """Count events with a valid timestamp per type and day. Null types form their own group."""
    return count_by_period(dated(flatten_events(events)), keys=["type"])


def growth_by_local_date(events: DataFrame) -> DataFrame:
    """Compute daily creation growth using each timestamp's local date instead of its UTC date."""
    created = events.filter(is_creation()).withColumn(
        "event_date", written_date(col("created_at"))
    )
    return with_growth(count_by_period(created))


def growth_over_shared_hours(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute daily growth using only hours fetched for both that day and a week earlier."""
    hourly = (
        parse_url_hours(ledger)
        .distinct()
        .join(hourly_creations(events), "archive_hour", "left")
        .fillna(0)
        .withColumn(
            "n_base", value_at_lag("n", to_epoch_hour("archive_hour"), HOURS_PER_WEEK)
        )
    )
    daily = hourly.groupBy(utc_date("archive_hour").alias("period")).agg(
        count("n_base").alias("n_hours"),
        F.sum(expr("if(n_base is null, 0, n)")).alias("n"),
        F.sum(zeroifnull("n_base")).alias("n_base"),
    )
    return daily.withColumn("growth_rate", growth_rate(col("n"), col("n_base")))


def public_repository_growth(events: DataFrame) -> DataFrame:
    """Compute daily growth of public repositories, deduplicated to their first public creation."""
    public_creations = dated(creations(events)).filter("public and repo_id is not null")
    first_seen = public_creations.groupBy("repo_id").agg(
        F.min("event_date").alias("event_date")
    )
    return with_growth(count_by_period(first_seen))


def estimate_policy_effect(events: DataFrame, month: date) -> DataFrame:
    """Compare public creation growth in ``month`` with the same month of the prior year.

    The prior year serves as the seasonal baseline. Always returns one row per segment
    (organization, personal and all), even if there are no events.
    """
    months = [_subtract_months(month, offset) for offset in (13, 12, 1, 0)]
    count_cols = [f"n_{_MONTH_NAMES[m.month - 1]}_{m.year}" for m in months]
    period = MONTH.start(col("event_date"))
    prior_prefilter, current_prefilter = (
        may_fall_between(col("created_at"), start_month, end_month + timedelta(days=30))
        for start_month, end_month in (months[:2], months[2:])
    )
    counts = (
        creations(events.filter(prior_prefilter | current_prefilter))
        .filter("public")
        .groupBy(expr("if(org_id is null, 'personal', 'organization')").alias("owner"))
        .agg(
            *(count_if(period == m).alias(name) for m, name in zip(months, count_cols))
        )
    )
    owners = events.sparkSession.sql(
        "values ('personal'), ('organization') as owners(owner)"
    )
    segments = (
        owners.unionByName(counts, allowMissingColumns=True)
        .withColumn("segment", explode(array("owner", lit("all"))))
        .groupBy("segment")
        .agg(*(F.sum(zeroifnull(name)).alias(name) for name in count_cols))
    )
    prior_base, prior_count, current_base, current_count = map(col, count_cols)
    before = growth_rate(prior_count, prior_base)
    after = growth_rate(current_count, current_base)
    return segments.withColumns(
        {"growth_before": before, "growth_after": after, "effect": after - before}
    )


def growth_by_type(events: DataFrame) -> DataFrame:
    """Compute each event type's daily count, share of the daily total and growth rate."""
    share = col("n") / F.sum("n").over(Window.partitionBy("period"))
    return with_growth(
        daily_counts_by_type(events).withColumn("day_share", share), keys=["type"]
    )


def growth_by_kind(events: DataFrame) -> DataFrame:
    """Compute repository, branch and tag creation growth at every grain from day to year.

    An event whose two payload keys specify different kinds is counted under both.
    """
    kinds = array_compact(
        array(*(when(payload_has_kind(kind), kind) for kind in CREATED_KINDS))
    )
    created = events.filter(has_type(*CREATE_TYPES)).select(
        "created_at", kinds.alias("kinds")
    )
    by_kind = dated(with_event_time(created)).withColumn("kind", explode("kinds"))
    daily = count_by_period(by_kind, keys=["kind"])
    return growth_at_grains(daily, [DAY, WEEK, MONTH, QUARTER, YEAR], ["kind"]).drop(
        "n_base"
    )


def organization_growth(events: DataFrame) -> DataFrame:
    """Compute monthly creations, running total and growth per ``org_id`` (null if personal)."""
    monthly = count_by_period(dated(creations(events)), MONTH, ["org_id"])
    window = Window.partitionBy("org_id").orderBy("period")
    return with_growth(
        monthly.withColumn("n_total", F.sum("n").over(window)), MONTH, ["org_id"]
    )


def year_over_year(daily: DataFrame) -> DataFrame:
    """Compute year-over-year growth by day (52-week lag, to align weekdays) and by month."""
    return growth_at_grains(daily, [DAY_OVER_YEAR, MONTH_OVER_YEAR])


def month_to_date(daily: DataFrame) -> DataFrame:
    """Compare each day's month-to-date count with the same days of the previous month.

    Each day is exploded into two rows: one for its own month's total and one for the next month's
    baseline.
    """
    exploded = daily.select("*", explode(lit([0, 1])).alias("months_on"))
    month_index = MONTH.position(col("period")) + col("months_on")
    mtd_window = Window.partitionBy(month_index).orderBy(dayofmonth("period"))
    totals = exploded.select(
        "period",
        "months_on",
        F.sum(expr("if(months_on = 0, n, 0)")).over(mtd_window).alias("n_to_date"),
        F.sum(expr("if(months_on = 1, n, 0)")).over(mtd_window).alias("n_base"),
    )
    rate = growth_rate(col("n_to_date"), col("n_base"))
    return (
        totals.filter("months_on = 0").drop("months_on").withColumn("growth_rate", rate)
    )


def densify_with_moving_averages(daily: DataFrame) -> DataFrame:
    """Fill missing days, then add 7-day and 28-day moving averages and a running total.

    The windows are unpartitioned, which is safe because there is only one row per calendar day.
    """
    date_window = Window.orderBy("period")
    return fill_missing_days(daily).select(
        "*",
        avg("n").over(date_window.rowsBetween(-6, 0)).alias("avg_7"),
        avg("n").over(date_window.rowsBetween(-27, 0)).alias("avg_28"),
        F.sum("n").over(date_window).alias("n_total"),
    )


def hour_of_week_profile(events: DataFrame) -> DataFrame:
    """Compute each year's creation count and share for all 168 hours of the week."""
    hour_of_week = weekday("event_date") * 24 + hour_of_day("created_time")
    yearly = (
        dated(creations(events))
        .groupBy(F.year("event_date").alias("event_year"), hour_of_week.alias("slot"))
        .agg(count("*").alias("n"))
        .groupBy("event_year")
        .agg(
            map_from_entries(collect_list(struct("slot", "n"))).alias("by_slot"),
            F.sum("n").alias("n_year"),
        )
    )
    slots = yearly.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) as slot"
    )
    return slots.selectExpr(
        "event_year",
        "cast(slot div 24 + 1 as int) as weekday",
        "slot % 24 as hour_of_day",
        "coalesce(by_slot[slot], 0) as n",
        "coalesce(by_slot[slot], 0) / n_year as year_share",
    )


def detect_weekday_anomalies(
    daily: DataFrame, weeks: int = 8, min_peers: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Score each day against the median of the same weekday in the preceding weeks.

    Counts vary by roughly their square root, so deviations are scaled by the square root of the
    median. Zero-count days may be outages, so they are scored but excluded from the baseline.
    """
    lookback = (
        Window.partitionBy(weekday("period")).orderBy("period").rowsBetween(-weeks, -1)
    )
    nonzero_count = nullifzero("n")
    with_baseline = fill_missing_days(daily).select(
        "*",
        percentile(nonzero_count, 0.5).over(lookback).alias("usual"),
        count(nonzero_count).over(lookback).alias("n_peers"),
    )
    score = (col("n") - col("usual")) / sqrt("usual")
    label = (
        when(score > threshold, "high")
        .when(score < -threshold, "low")
        .otherwise("normal")
    )
    return with_baseline.filter(col("n_peers") >= min_peers).select(
        "period", "n", "usual", score.alias("score"), label.alias("verdict")
    )


def growth_of_commits_and_issues(events: DataFrame) -> DataFrame:
    """Compute monthly growth of commits and opened/closed issues, using first occurrences only."""
    pushes = events.filter(has_type(PUSH)).selectExpr(
        "created_at", "payload.commits.sha as shas"
    )
    commits = dated(with_event_time(pushes)).selectExpr(
        "'commits' as measure", "explode(shas) as item", "event_date"
    )
    issue_events = events.filter(
        has_type(ISSUES) & col("payload.action").isin("opened", "closed")
    )
    issues = issue_events.selectExpr(
        "'issues_' || payload.action as measure",
        "payload.issue.id as item",
        "created_at",
    )
    issues = dated(with_event_time(issues))
    monthly = _count_first_occurrences(commits).union(_count_first_occurrences(issues))
    return with_growth(monthly, MONTH, ["measure"])


def top_description_terms(events: DataFrame, k: int = 20) -> DataFrame:
    """Return each month's top ``k`` terms in new repository descriptions by document frequency."""
    terms = array_distinct(
        regexp_extract_all(lower("description"), lit(_TERM_PATTERN), 0)
    )
    descriptions = dated(creations(events)).filter("description is not null")
    monthly = count_by_period(
        descriptions.withColumn("term", explode(terms)), MONTH, ["term"]
    )
    top = top_per_group(
        with_growth(monthly, MONTH, ["term"]), ["period"], [desc("n"), "term"], k
    )
    return top.select("period", "position", "term", "n", "growth_rate")


def _count_first_occurrences(occurrences: DataFrame) -> DataFrame:
    valid_items = occurrences.filter("item is not null")
    first_seen = valid_items.groupBy("measure", "item").agg(
        F.min("event_date").alias("event_date")
    )
    return count_by_period(first_seen, MONTH, ["measure"])


def _subtract_months(month: date, distance: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 - distance, 12)
    return date(year, month_index + 1, 1)
