"""DuckDB reference SQL for :mod:`sproutline.plans.events`."""

from sproutline.plans.common_sql import EVENTS, FILE_DAY, TARGET_DAY, rate, start_of

EXTRACT_CREATIONS_SQL = f"""
WITH {EVENTS}
SELECT id, ts AS created_time, day AS event_date, {start_of("month")} AS event_month,
    repo.id AS repo_id, repo.name AS repo_name, actor.id AS actor_id, org.id AS org_id,
    CASE WHEN payload.object = payload.ref_type THEN 'both'
        WHEN payload.object = 'repository' THEN 'object' ELSE 'ref_type' END AS matched_by
FROM creations"""

DEDUPLICATE_EVENTS_SQL = f"""
WITH {EVENTS}
SELECT id, type, ts AS created_time, file_name,
    if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS n_copies
FROM timed
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY id ORDER BY ts NULLS LAST, file_name, type NULLS LAST) = 1"""

PAYLOAD_VERSION_COUNTS_SQL = f"""
WITH {EVENTS}
SELECT {start_of("month")} AS period, count(*) AS n,
    count(*) FILTER (payload.object = 'repository') AS n_object,
    count(*) FILTER (payload.ref_type = 'repository') AS n_ref_type,
    count(*) FILTER (payload.object = payload.ref_type) AS n_both,
    count(*) FILTER (payload.object <> payload.ref_type) AS n_conflict
FROM creations GROUP BY 1"""

LATE_EVENT_PROFILE_SQL = f"""
WITH {EVENTS},
lags AS (
    SELECT CAST({FILE_DAY} - day AS INT) AS lag_days, count(*) AS n_events,
        count(*) FILTER (is_creation) AS n_creations
    FROM timed GROUP BY 1)
SELECT *, (SELECT sum(n_events) FROM lags o WHERE o.lag_days <= l.lag_days)
    / (SELECT sum(n_events) FROM lags WHERE lag_days IS NOT NULL) AS share_arrived
FROM lags l"""

LATE_FILE_RESTATEMENT_SQL = f"""
WITH {EVENTS},
filed AS (SELECT day, {FILE_DAY} AS file_day FROM dated_creations),
days AS (
    SELECT period,
        (SELECT count(*) FROM filed WHERE day = period AND file_day <= period) AS n_first,
        (SELECT count(*) FROM filed WHERE day = period - 7 AND file_day <= period) AS first_base,
        (SELECT count(*) FROM filed WHERE day = period) AS n_final,
        (SELECT count(*) FROM filed WHERE day = period - 7) AS final_base
    FROM (SELECT DISTINCT day AS period FROM filed))
SELECT period, n_first, {rate("n_first", "first_base")} AS growth_first,
    n_final, {rate("n_final", "final_base")} AS growth_final
FROM days"""

NOWCAST_RECENT_DAYS_SQL = f"""
WITH {EVENTS},
filed AS (SELECT day, {FILE_DAY} AS file_day FROM dated_creations),
aged AS (
    SELECT day, file_day - day AS lag, ({TARGET_DAY} - day)::INT AS age FROM filed
    WHERE file_day <= {TARGET_DAY}),
settled AS (
    FROM aged WHERE age >= 28 AND lag <= 28 AND day IN (SELECT day FROM aged WHERE lag = 0)),
recent AS (
    SELECT day AS period, age, count(*) AS n FROM aged WHERE age BETWEEN 0 AND 27 GROUP BY ALL)
SELECT *, n / share_arrived AS n_expected
FROM (SELECT *, (SELECT nullif(count(*), 0) FROM settled WHERE lag <= recent.age)
    / (SELECT count(*) FROM settled) AS share_arrived FROM recent)"""
