"""DuckDB SQL equivalents of the plans in :mod:`sproutline.plans.ingest`."""

from sproutline.plans.common_sql import (
    ARCHIVE_NAME_PATTERN,
    COVERED_HOURS,
    DATE,
    FILE_HOUR,
    LEDGER,
    LINES,
    STORED,
    URL_HOUR,
    growth,
    hour_file_name,
    hour_url,
    hours_missing_from,
    extract_day,
    extract_hour,
    trimmed,
)
from sproutline.plans.series_sql import refresh_ctes

_PENDING = f"""{LEDGER},
pending AS (
    SELECT unnest(generate_series(
        coalesce(max(hour), TIMESTAMP '2011-02-11 23:00') + INTERVAL 1 HOUR,
        TIMESTAMP '2019-02-02 23:00', INTERVAL 1 HOUR)) AS hour
    FROM ledger)"""

PENDING_ARCHIVE_HOURS_SQL = f"""
WITH {_PENDING}
SELECT hour AS archive_hour, {hour_url("hour")} AS url FROM pending"""

MISSING_ARCHIVE_HOURS_SQL = f"""
WITH {LEDGER},
whole_days AS (SELECT {extract_day(trimmed("url"), f"({DATE})[.]json$")} AS day FROM saved_urls),
named AS (FROM ledger UNION SELECT day + to_hours(unnest(range(24))) FROM whole_days)
{hours_missing_from("named")}"""

LAND_GZIP_ARCHIVE_SQL = f"""
WITH {LEDGER},
offered AS (SELECT {FILE_HOUR} AS hour, count(*) AS n FROM archive_lines GROUP BY 1),
hours AS (
    SELECT hour, n, CASE WHEN hour IN (FROM ledger) THEN 'skipped'
        WHEN n IS NULL THEN 'missing' ELSE 'landed' END AS status
    FROM (SELECT DISTINCT {URL_HOUR} AS hour FROM coming_urls) LEFT JOIN offered USING (hour)
    WHERE hour IS NOT NULL)
SELECT hour AS archive_hour, {hour_file_name("hour")} AS object_name, status,
    if(status = 'landed', n, 0) AS n_lines,
    if(status = 'landed', {hour_url("hour")}, NULL) AS ledger_url
FROM hours"""

NIGHTLY_RUN_SQL = f"""
WITH {LINES}, {STORED}, {_PENDING},
landed AS (FROM line_creations WHERE {FILE_HOUR} IN (FROM ledger UNION FROM pending)),
{refresh_ctes("landed")}
FROM ({growth("merged")}) SEMI JOIN fresh USING (period)"""

REPAIR_ARCHIVE_HOLES_SQL = f"""
WITH {LINES}, {LEDGER},
delivered AS (
    SELECT day, {FILE_HOUR} AS hour, hour IS NOT NULL AND hour NOT IN (FROM ledger) AS is_unlisted
    FROM line_creations),
repaired AS (
    SELECT day AS period, count(*) AS n, count(*) FILTER (is_unlisted) AS n_added FROM delivered
    WHERE NOT is_unlisted OR hour < (SELECT max(hour) FROM ledger)
    GROUP BY 1)
{growth("repaired")}"""

NORMALIZE_LEDGER_SQL = f"""
WITH names AS (SELECT line_no, regexp_extract({trimmed("url")}, '[^/]*$') AS name FROM saved_urls)
SELECT line_no, {extract_hour("name", ARCHIVE_NAME_PATTERN)} AS archive_hour,
    if(archive_hour IS NULL, NULL, regexp_replace(name, '[.]gz$', '')) AS object_name,
    'http://data.example.org/' || object_name || '.gz' AS canonical_url
FROM names"""

ARCHIVE_OUTAGE_RANGES_SQL = f"""
WITH {COVERED_HOURS},
uncovered AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM covered
    EXCEPT FROM covered),
runs AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run,
        count(*) OVER (PARTITION BY CAST(hour AS DATE)) = 24 AS in_whole_day
    FROM uncovered)
SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours,
    count(*) FILTER (in_whole_day) // 24 AS n_whole_days
FROM runs GROUP BY run"""

THIN_ARCHIVE_HOURS_SQL = f"""
WITH hours AS (
    SELECT {FILE_HOUR} AS archive_hour, count(*) AS n_lines FROM archive_lines GROUP BY 1),
peers AS (SELECT archive_hour + to_days(unnest(range(1, 15))) AS archive_hour, n_lines FROM hours),
compared AS (
    SELECT archive_hour, h.n_lines, if(count(p.n_lines) >= 7, median(p.n_lines), NULL) AS usual
    FROM hours h LEFT JOIN peers p USING (archive_hour) WHERE archive_hour IS NOT NULL
    GROUP BY 1, 2)
SELECT *, n_lines < 0.25 * usual AS is_thin FROM compared"""

RECONCILE_LEDGER_FILES_SQL = f"""
WITH {LINES}, {LEDGER},
entries AS (SELECT hour, count(*) AS n FROM ledger GROUP BY 1),
files AS (
    SELECT {FILE_HOUR} AS hour, count(DISTINCT file_name) AS n, count(*) AS n_lines,
        count(doc) AS n_events
    FROM lines GROUP BY 1)
SELECT hour AS archive_hour, coalesce(e.n, 0) AS n_entries, coalesce(f.n, 0) AS n_files,
    coalesce(f.n_lines, 0) AS n_lines,
    CASE WHEN f.n IS NULL THEN 'not_landed' WHEN e.n IS NULL THEN 'not_listed'
        WHEN n_events = 0 THEN 'unreadable' ELSE 'ok' END AS status
FROM entries e FULL JOIN files f USING (hour) WHERE hour IS NOT NULL"""
