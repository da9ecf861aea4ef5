"""DuckDB SQL equivalents of the plans in :mod:`sproutline.plans.repositories`."""

from sproutline.plans.common_sql import EVENTS, growth, start_of

UPSERT_REPOSITORY_REGISTER_SQL = f"""
WITH {EVENTS}
SELECT repo.id AS repo_id,
    first(repo.name ORDER BY ts DESC, repo.name DESC) FILTER (repo.name IS NOT NULL) AS repo_name,
    min(ts) FILTER (is_creation) AS created_time, min(ts) AS first_seen, max(ts) AS last_seen,
    count(*) AS n_events
FROM dated_events WHERE repo.id IS NOT NULL GROUP BY 1"""

NEW_REPOSITORIES_BY_ORIGIN_SQL = f"""
WITH {EVENTS},
sightings AS (
    SELECT repo.id AS id, 'created' AS origin, day FROM dated_creations
    UNION ALL SELECT payload.forkee.id, 'forked', day FROM dated_events WHERE type = 'ForkEvent'
    UNION ALL SELECT repo.id, 'unknown', day FROM dated_events),
firsts AS (SELECT DISTINCT ON (id) * FROM sightings WHERE id IS NOT NULL ORDER BY origin, day),
monthly AS (SELECT origin, {start_of("month")} AS period, count(*) AS n FROM firsts GROUP BY ALL)
{growth("monthly", "1 MONTH", "origin")}"""

TIME_TO_FIRST_PUSH_SQL = f"""
WITH {EVENTS},
births AS (
    SELECT repo.id AS repo_id, min(ts) AS birth FROM dated_creations
    WHERE repo.id IS NOT NULL GROUP BY 1),
waits AS (
    SELECT birth, date_diff('second', birth, min(ts)) AS wait
    FROM births LEFT JOIN (FROM dated_events WHERE type = 'PushEvent')
        ON repo.id = repo_id AND ts >= birth
    GROUP BY repo_id, birth)
SELECT {start_of("month", "birth")} AS period, count(*) AS n_repos, count(wait) AS n_pushed,
    count(*) FILTER (wait <= 3600) AS n_within_hour,
    count(*) FILTER (wait <= 86400) AS n_within_day,
    quantile_disc(wait, 0.5) AS median_wait
FROM waits GROUP BY 1"""

TRENDING_REPOSITORIES_SQL = f"""
WITH {EVENTS},
weekly AS (
    SELECT {start_of("week")} AS period, repo.id AS repo_id, count(DISTINCT actor.id) AS n
    FROM dated_events WHERE repo.id IS NOT NULL GROUP BY 1, 2),
compared AS (
    SELECT a.*, coalesce(b.n, 0) AS n_before
    FROM weekly a LEFT JOIN weekly b ON a.repo_id = b.repo_id AND b.period = a.period - 7)
SELECT period,
    row_number() OVER (PARTITION BY period ORDER BY n - n_before DESC, repo_id)::INT AS position,
    repo_id, n, n_before
FROM compared WHERE n > n_before QUALIFY position <= 10"""

ROLLING_ACTIVE_REPOSITORIES_SQL = f"""
WITH {EVENTS},
active AS (SELECT DISTINCT repo.id AS repo_id, day FROM dated_events WHERE repo.id IS NOT NULL)
SELECT period, count(DISTINCT repo_id) FILTER (day = period) AS active_1,
    count(DISTINCT repo_id) FILTER (day > period - 7) AS active_7,
    count(DISTINCT repo_id) AS active_28
FROM (SELECT DISTINCT day AS period FROM active) JOIN active ON day BETWEEN period - 27 AND period
GROUP BY 1"""

FORK_LINEAGE_SQL = """
WITH RECURSIVE parents AS (
    SELECT payload.forkee.id AS repo_id, min(repo.id) AS parent_id FROM archive_events
    WHERE type = 'ForkEvent' AND payload.forkee.id <> repo.id GROUP BY 1),
descendants AS (
    SELECT repo_id, parent_id AS root_id, 1 AS depth FROM parents
    WHERE parent_id NOT IN (SELECT repo_id FROM parents)
    UNION ALL
    SELECT p.repo_id, d.root_id, d.depth + 1
    FROM descendants d JOIN parents p ON p.parent_id = d.repo_id)
SELECT repo_id, parent_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS family_size
FROM parents LEFT JOIN descendants USING (repo_id)"""
