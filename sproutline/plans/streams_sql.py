"""DuckDB SQL equivalents of the final outputs of :mod:`sproutline.plans.streams`."""

from sproutline.plans.common_sql import EVENTS, LEDGER, LINES, counts, growth_by_grain
from sproutline.plans.files_sql import integer_at

STREAM_NEW_FILES_SQL = f"""
WITH {LINES}
SELECT doc ->> '$.id' AS id, ts AS created_time, {integer_at("$.repo.id")} AS repo_id
FROM line_creations"""

STREAM_DAILY_COUNTS_SQL = f"WITH {EVENTS} FROM {counts('creations')}"

STREAM_LATEST_DAY_SQL = f"""
WITH {EVENTS}
SELECT *, format('{{:,}}', n) AS label FROM {counts("dated_creations")}
ORDER BY period DESC LIMIT 1"""

STREAM_GROWTH_UPSERT_SQL = f"""
WITH {LINES} {growth_by_grain("line_creations", "day", "week", "month")}"""

STREAM_DISTINCT_CREATIONS_SQL = f"""
WITH {EVENTS}
SELECT date_trunc('hour', ts) AS event_hour,
    count(DISTINCT (id, ts)) FILTER (id IS NOT NULL) + count(*) FILTER (id IS NULL) AS n
FROM dated_creations GROUP BY 1"""

STREAM_SLIDING_ACTIVITY_SQL = f"""
WITH {EVENTS},
windowed AS (SELECT type, day - unnest(range(7))::INT AS first_day FROM dated_events)
SELECT first_day, first_day + 6 AS last_day, type, count(*) AS n FROM windowed GROUP BY ALL"""

STREAM_FIRST_PUSH_SQL = f"""
WITH {EVENTS}
SELECT c.repo.id AS repo_id, c.ts AS created_time, min(p.ts) AS first_push_time,
    date_diff('second', c.ts, min(p.ts)) AS wait_seconds
FROM dated_creations c JOIN dated_events p
    ON p.type = 'PushEvent' AND p.repo.id = c.repo.id
    AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 1 HOUR
GROUP BY 1, 2"""

STREAM_DAY_COMPLETENESS_SQL = f"""
WITH {LEDGER},
days AS (SELECT hour::DATE AS period, list(DISTINCT hour(hour)) AS seen FROM ledger GROUP BY 1)
SELECT period, len(seen) AS n_hours, len(seen) = 24 AS is_complete,
    coalesce(array_to_string([h FOR h IN range(24) IF NOT list_contains(seen, h)], ','), '')
        AS missing_hours
FROM days"""
