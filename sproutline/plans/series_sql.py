"""DuckDB SQL equivalents of the plans in :mod:`sproutline.plans.series`."""

from sproutline.plans.common_sql import (
    EVENTS,
    FILE_DAY,
    FIRST_DAY,
    LANDING_URL,
    LINES,
    STORED,
    TARGET_DAY,
    counts,
    growth,
    growth_by_grain,
    start_of,
)


def refresh_ctes(creations_table: str) -> str:
    """Build the CTEs ``fresh`` (recomputed counts) and ``merged`` (their upsert into ``stored``)."""
    return f"""
fresh AS (
    SELECT day AS period, count(*) AS n FROM {creations_table}
    WHERE day BETWEEN (FROM resume) AND {TARGET_DAY}
        AND file_day BETWEEN (FROM resume) - 1 AND {TARGET_DAY} + 1
    GROUP BY 1),
merged AS (FROM fresh UNION ALL FROM stored ANTI JOIN fresh USING (period))"""


def format_percent(rate: str) -> str:
    tenths = f"CAST(round_even({rate} * 1000, 0) AS HUGEINT)"
    return f"""CASE WHEN isfinite({rate}) THEN
        if({tenths} < 0, '-', '') || abs({tenths}) // 10 || '.' || abs({tenths}) % 10 || '%' END"""


HISTORY_BACKFILL_SQL = (
    f"WITH {LINES} {growth_by_grain('line_creations', 'day', 'month')}"
)

INCREMENTAL_REFRESH_SQL = f"""
WITH {LINES}, {STORED}, {refresh_ctes("line_creations")}
{growth("merged")}"""

HISTORY_THEN_PRESENT_SQL = f"""
WITH {LINES},
stored AS {counts("line_creations WHERE file_name < '2018-12'")},
resume AS (SELECT coalesce(max(period), {FIRST_DAY}) FROM stored WHERE period <= {TARGET_DAY}),
{refresh_ctes("line_creations")},
monthly AS (
    SELECT {start_of("month", "period")} AS period, sum(n)::BIGINT AS n FROM merged GROUP BY 1)
{growth("monthly", "1 MONTH")}"""

CATCH_UP_RUNS_SQL = f"""
WITH {LINES},
runs AS (SELECT unnest(['2019-01-08', '2019-01-09', '2019-02-02']::DATE[]) AS target_day),
recounted AS (
    SELECT target_day, day AS period, count(*) AS n
    FROM runs JOIN line_creations ON day <= target_day AND file_day <= target_day + 1
    GROUP BY ALL)
{growth("recounted", key="target_day")}"""

REFRESH_DASHBOARD_DATABASE_SQL = f"""
WITH {LINES}, {STORED}, {refresh_ctes("line_creations")},
weekly AS (
    SELECT {start_of("week", "period")} AS period, sum(n)::BIGINT AS n FROM merged GROUP BY 1),
monthly AS (
    SELECT {start_of("month", "period")} AS period, sum(n)::BIGINT AS n FROM merged GROUP BY 1)
SELECT 'day' AS grain, * FROM ({growth("merged")})
UNION ALL SELECT 'week', * FROM ({growth("weekly")})
UNION ALL SELECT 'month', * FROM ({growth("monthly", "1 MONTH")})"""

PENDING_DAY_GLOBS_SQL = f"""
WITH {STORED},
days AS (
    SELECT CAST(unnest(generate_series(period, {TARGET_DAY}, INTERVAL 1 DAY)) AS DATE) AS period
    FROM resume)
SELECT period, '{LANDING_URL}' || period || '*' AS path_glob FROM days"""

PROCESSED_DAYS_SQL = f"""
WITH {STORED},
days AS (
    SELECT {FILE_DAY} AS period, count(DISTINCT file_name) AS n_files FROM archive_lines GROUP BY 1)
SELECT *, EXISTS (FROM stored s WHERE s.period = d.period) AS is_processed,
    (SELECT max(period) FROM stored s WHERE s.period <= d.period) AS last_processed_day
FROM days d WHERE period IS NOT NULL"""

REPAIR_STORED_SERIES_SQL = f"""
WITH days AS (
    SELECT date_created_at_1 AS period, max(count_1) AS n, count(*) AS n_stored,
        any_value(weekly_increase_rate) AS old_rate
    FROM stored_daily GROUP BY 1)
SELECT period, n, growth_rate, n_stored, if(n_stored > 1, 'repeated', 'rate') AS reason
FROM ({growth("days")})
WHERE n_stored > 1 OR old_rate IS NULL OR NOT isfinite(old_rate)
    OR abs(old_rate - growth_rate) > 1e-9"""

BACKFILL_MISSING_DAYS_SQL = f"""
WITH {EVENTS}, {STORED},
filled AS (
    FROM {counts("dated_creations")} ANTI JOIN stored USING (period)
    WHERE period BETWEEN (SELECT min(period) FROM stored) AND (SELECT max(period) FROM stored)),
merged AS (SELECT *, 'filled' AS reason FROM filled UNION ALL SELECT *, 'rerated' FROM stored)
SELECT period, n, growth_rate, reason FROM ({growth("merged")})
WHERE reason = 'filled' OR period - 7 IN (SELECT period FROM filled)"""

MERGE_LATE_CREATIONS_SQL = f"""
WITH {EVENTS}, {STORED},
last_day AS (SELECT max(period) FROM stored),
late AS {counts(f"creations WHERE day < (FROM last_day) AND {FILE_DAY} > (FROM last_day)")},
merged AS (
    SELECT period, coalesce(l.n, 0) AS n_added, coalesce(s.n, 0) + coalesce(l.n, 0) AS n
    FROM stored s FULL JOIN late l USING (period))
FROM ({growth("merged")}) WHERE n_added > 0 OR period - 7 IN (SELECT period FROM late)"""

AUDIT_STORED_SERIES_SQL = f"""
WITH {EVENTS}, {STORED}
SELECT coalesce(s.period, c.period) AS period, s.n AS n_stored, c.n AS n_counted,
    CASE WHEN s.n IS NULL THEN 'not_stored' WHEN c.n IS NULL THEN 'not_in_archive'
        WHEN s.n = c.n THEN 'equal' ELSE 'different' END AS status
FROM stored s FULL JOIN {counts("creations")} c ON s.period IS NOT DISTINCT FROM c.period"""

RECONCILE_STORED_GRAINS_SQL = f"""
WITH {STORED},
from_days AS (
    SELECT grain, CAST(date_trunc(grain, period) AS DATE) AS period, count(*) AS n_days,
        sum(n)::BIGINT AS n_from_days
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM stored WHERE period IS NOT NULL)
    GROUP BY 1, 2),
coarse AS (
    SELECT grain, CAST(date_trunc(grain, moment) AS DATE) AS period, max(count_1) AS n_stored
    FROM (SELECT 'week' AS grain, week_created_at_1 AS moment, count_1 FROM stored_weekly
        UNION ALL SELECT 'month', month_created_at_1, count_1 FROM stored_monthly)
    WHERE moment IS NOT NULL AND count_1 IS NOT NULL GROUP BY 1, 2)
SELECT grain, period, coalesce(n_days, 0) AS n_days, n_from_days, n_stored,
    n_stored - n_from_days AS difference
FROM from_days FULL JOIN coarse USING (grain, period)"""

PUBLISH_SERIES_DATABASE_SQL = f"""
WITH {EVENTS}
SELECT 'daily' AS table_name, * FROM ({growth(counts("creations"))})
UNION ALL SELECT 'daily', * FROM stored_daily
UNION ALL SELECT 'monthly', * FROM ({growth(counts("creations", "month"), "1 MONTH")})"""

SERVING_FEED_SQL = f"""
WITH series(grain, period, n, rate) AS (
    SELECT 'day', * FROM stored_daily
    UNION ALL SELECT 'week', * FROM stored_weekly
    UNION ALL SELECT 'month', * FROM stored_monthly)
SELECT grain,
    row_number() OVER (
        PARTITION BY grain ORDER BY period::DATE, n NULLS FIRST, rate NULLS FIRST) AS position,
    CAST(period AS DATE) AS period, n, {format_percent("rate")} AS label
FROM series WHERE period IS NOT NULL"""

LATEST_DAY_HEADLINE_SQL = f"""
WITH {STORED}
SELECT *, format('{{:,}}', n) AS label FROM stored
WHERE period = (SELECT max(period) FROM stored)"""
