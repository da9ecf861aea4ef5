"""DuckDB reference SQL for :mod:`sproutline.plans.creators`."""

from sproutline.plans.common_sql import EVENTS, counts, growth, start_of

_ACTOR_MONTHS = f"""
WITH {EVENTS},
actor_months AS (
    SELECT actor.id AS actor_id, {start_of("month")} AS period, count(*) AS n
    FROM dated_creations WHERE actor.id IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT actor_id, min(period) AS cohort FROM actor_months GROUP BY 1)"""

TOP_CREATORS_BY_MONTH_SQL = f"""
{_ACTOR_MONTHS}
SELECT period,
    CAST(row_number() OVER (PARTITION BY period ORDER BY a.n DESC, actor_id) AS INT) AS position,
    actor_id, a.n, a.n / total.n AS month_share
FROM actor_months a JOIN {counts("dated_creations", "month")} total USING (period)
QUALIFY position <= 10"""

GROWTH_CONTRIBUTORS_SQL = f"""
{_ACTOR_MONTHS},
month_before AS (
    SELECT actor_id, CAST(period + INTERVAL 1 MONTH AS DATE) AS period, n FROM actor_months),
pairs AS (
    SELECT period, cohort, coalesce(a.n, 0) AS now, coalesce(b.n, 0) AS earlier
    FROM actor_months a FULL JOIN month_before b USING (actor_id, period)
    JOIN cohorts USING (actor_id))
SELECT period, sum(now)::BIGINT AS n, sum(earlier)::BIGINT AS n_before,
    sum(if(cohort = period, now, 0))::BIGINT AS from_new,
    sum(if(cohort < period AND earlier = 0, now, 0))::BIGINT AS from_returning,
    sum(if(now > 0 AND earlier > 0, now - earlier, 0))::BIGINT AS from_continuing,
    sum(if(now = 0, earlier, 0))::BIGINT AS from_lost
FROM pairs GROUP BY 1 HAVING sum(now) > 0"""

CREATOR_COHORTS_SQL = f"""
{_ACTOR_MONTHS},
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort, date_diff('month', cohort, period)::INT AS months_later, count(*) AS n_creators,
    cohort_size, count(*) / cohort_size AS retention
FROM actor_months JOIN cohorts USING (actor_id) JOIN sizes USING (cohort) GROUP BY 1, 2, 4"""

CREATION_BURSTS_SQL = f"""
WITH {EVENTS},
made AS (
    SELECT actor.id AS actor_id, repo.id AS repo_id, ts,
        ts - lag(ts) OVER (PARTITION BY actor.id ORDER BY ts) > INTERVAL 600 SECOND AS starts_run
    FROM dated_creations WHERE actor.id IS NOT NULL AND repo.id IS NOT NULL),
runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY actor_id ORDER BY ts) AS run
    FROM made)
SELECT actor_id, min(ts) AS first_time, max(ts) AS last_time, count(DISTINCT repo_id) AS n_repos
FROM runs GROUP BY actor_id, run HAVING n_repos >= 5"""

GROWTH_WITHOUT_BULK_CREATORS_SQL = f"""
WITH {EVENTS},
flagged AS (
    SELECT day, count(actor.id) OVER (PARTITION BY actor.id, day) >= 5 AS is_bulk
    FROM dated_creations),
days AS (
    SELECT day AS period, count(*) FILTER (NOT is_bulk) AS n, count(*) FILTER (is_bulk) AS n_bulk
    FROM flagged GROUP BY 1)
{growth("days")}"""
