"""DuckDB SQL equivalents of the plans in :mod:`sproutline.plans.steps`."""

from sproutline.plans.common_sql import (
    ARCHIVE_NAME_PATTERN,
    COVERED_HOURS,
    EVENTS,
    FILE_DAY,
    FIRST_DAY,
    LANDING_URL,
    LEDGER,
    LINES,
    MATCHED_FILES,
    STORED,
    TARGET_DAY,
    counts,
    growth_by_grain,
    hour_url,
    hours_missing_from,
    extract_hour,
    rate,
    start_of,
    trimmed,
)
from sproutline.plans.files_sql import COUNTING_FIELDS, RECORD_SHAPES_SQL
from sproutline.plans.growth_sql import DAILY_WOW_GROWTH_SQL, MONTHLY_MOM_GROWTH_SQL
from sproutline.plans.series_sql import format_percent


def _with_base_count(series_table: str, lag_interval: str = "7 DAY") -> str:
    return f"""SELECT a.*, b.n AS n_base
        FROM {series_table} a LEFT JOIN {series_table} b ON b.period = a.period - INTERVAL {lag_interval}"""


PROJECT_NESTED_SQL = """
SELECT id, created_at, type, payload.object AS object, payload.ref_type AS ref_type
FROM archive_events"""

FILTER_PAYLOAD_KIND_SQL = f"""
{PROJECT_NESTED_SQL} WHERE payload.object = 'repository' OR payload.ref_type = 'repository'"""

FILTER_EVENT_TYPE_SQL = f"{PROJECT_NESTED_SQL} WHERE type IN ('CreateEvent', 'Event')"

FILTER_PAYLOAD_VERSION_SQL = (
    f"{FILTER_EVENT_TYPE_SQL} AND payload.object = 'repository'"
)

TO_EVENT_DATE_SQL = f"WITH {EVENTS} SELECT id, created_at, day AS event_date FROM timed"

TO_EVENT_MONTH_SQL = f"""
WITH {EVENTS} SELECT id, created_at, {start_of("month")} AS event_month FROM timed"""

COUNT_BY_DAY_SQL = f"WITH {EVENTS} FROM {counts('creations')}"

COUNT_BY_WEEK_SQL = f"WITH {EVENTS} FROM {counts('creations', 'week')}"

COUNT_BY_MONTH_SQL = f"WITH {EVENTS} FROM {counts('creations', 'month')}"

SHIFT_DAYS_SQL = f"SELECT period, period - 7 AS base_period FROM ({COUNT_BY_DAY_SQL})"

SHIFT_MONTHS_SQL = f"""
SELECT period, CAST(period - INTERVAL 1 MONTH AS DATE) AS base_period FROM ({COUNT_BY_MONTH_SQL})"""

JOIN_WEEK_AGO_SQL = f"WITH {EVENTS} {_with_base_count(counts('creations'))}"

JOIN_MONTH_AGO_SQL = (
    f"WITH {EVENTS} {_with_base_count(counts('creations', 'month'), '1 MONTH')}"
)

DEFAULT_BASELINE_SQL = f"""
SELECT period, n, coalesce(n_base, n) AS baseline FROM ({JOIN_WEEK_AGO_SQL})"""

GROWTH_RATIO_SQL = (
    f"SELECT *, {rate('n', 'n_base')} AS growth_rate FROM ({JOIN_WEEK_AGO_SQL})"
)

JOIN_STORED_HISTORY_SQL = f"""
WITH {EVENTS}, {STORED},
fresh AS {counts("creations WHERE day >= (FROM resume)")},
merged AS (FROM fresh UNION ALL FROM stored ANTI JOIN fresh USING (period))
FROM ({_with_base_count("merged")}) WHERE period >= (FROM resume)"""

SEMI_JOIN_PROCESSED_DAYS_SQL = f"""
SELECT DISTINCT {FILE_DAY} AS period FROM archive_lines
WHERE period IN (SELECT date_created_at_1 FROM stored_daily)"""

LAST_PROCESSED_DAY_SQL = f"""
WITH {EVENTS}
SELECT coalesce(max(day), {FIRST_DAY}) AS period FROM creations WHERE day <= {TARGET_DAY}"""

DAY_SPINE_GLOBS_SQL = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS period
    FROM (SELECT {FILE_DAY} AS day FROM archive_lines))
SELECT period, '{LANDING_URL}' || period || '*' AS path_glob FROM days"""

COUNT_LINES_SQL = "SELECT file_name, count(*) AS n_lines FROM archive_lines GROUP BY 1"

DISTINCT_RECORD_SHAPES_SQL = f"SELECT payload_keys, n FROM ({RECORD_SHAPES_SQL})"

PARSE_ARCHIVE_HOUR_SQL = f"""
SELECT DISTINCT file_name, {extract_hour(trimmed("file_name"), ARCHIVE_NAME_PATTERN)} AS archive_hour
FROM archive_lines"""

FORMAT_ARCHIVE_URL_SQL = f"""
WITH {COVERED_HOURS} SELECT hour AS archive_hour, {hour_url("hour")} AS url FROM covered"""

ARCHIVE_OBJECT_NAME_SQL = f"""
SELECT url, object_name, n_lines
FROM (SELECT url, regexp_replace({trimmed("url")}, '^.*/|[.]gz$', '', 'g') AS object_name
    FROM saved_urls)
LEFT JOIN ({COUNT_LINES_SQL}) ON file_name = object_name"""

HOUR_SPINE_SQL = f"""
WITH {COVERED_HOURS}
SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS archive_hour
FROM covered"""

COMPLETE_DAY_CUTOFF_SQL = f"""
WITH {EVENTS}
SELECT DISTINCT date_trunc('hour', ts) AS event_hour, day - INTERVAL 1 HOUR AS cutoff
FROM dated_events"""

LAST_INGESTED_HOUR_SQL = f"""
WITH {COVERED_HOURS}
SELECT coalesce(max(hour), TIMESTAMP '2011-02-11 23:00') AS archive_hour FROM covered"""

ANTI_JOIN_MISSING_HOURS_SQL = f"WITH {COVERED_HOURS} {hours_missing_from('covered')}"

SCAN_MANIFEST_SQL = f"WITH {MATCHED_FILES} FROM matched"

SCAN_JSON_PATHS_SQL = f"""
WITH {LINES}, {MATCHED_FILES}
SELECT {COUNTING_FIELDS} FROM lines SEMI JOIN matched USING (file_name) WHERE NOT is_blank"""

SINK_MANIFEST_SQL = f"SELECT path_glob AS path FROM ({DAY_SPINE_GLOBS_SQL})"

APPEND_LEDGER_SQL = f"""
WITH {LEDGER}, {COVERED_HOURS},
unlisted AS (FROM covered EXCEPT FROM ledger)
SELECT {trimmed("url")} AS url FROM saved_urls WHERE {trimmed("url")} <> ''
UNION ALL SELECT {hour_url("hour")} FROM unlisted"""

SINK_APPEND_SQL = f"""
FROM ({MONTHLY_MOM_GROWTH_SQL})
UNION ALL SELECT month_created_at_1::DATE, count_1, monthly_increase_rate FROM stored_monthly"""

SINK_OVERWRITE_SQL = MONTHLY_MOM_GROWTH_SQL

SCAN_RESULT_TABLE_SQL = (
    f"WITH {EVENTS} {growth_by_grain('creations', 'day', 'week', 'month')}"
)

PROJECT_RENAME_SQL = f"""
SELECT CAST(period AS TIMESTAMP) AS month_created_at_1, n AS count_1,
    growth_rate AS monthly_increase_rate
FROM ({MONTHLY_MOM_GROWTH_SQL})"""

ORDERED_SERIES_SQL = f"FROM ({DAILY_WOW_GROWTH_SQL}) ORDER BY period NULLS LAST"

LATEST_DAY_SQL = (
    f"WITH {EVENTS} FROM {counts('dated_creations')} ORDER BY period DESC LIMIT 1"
)

PERCENT_LABEL_SQL = f"""
SELECT period, growth_rate, {format_percent("growth_rate")} AS label FROM ({DAILY_WOW_GROWTH_SQL})"""

THOUSANDS_LABEL_SQL = (
    f"SELECT *, format('{{:,}}', n) AS label FROM ({COUNT_BY_MONTH_SQL})"
)
