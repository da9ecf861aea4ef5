"""DuckDB SQL equivalents of the plans in :mod:`sproutline.plans.growth`."""

from sproutline.plans.common_sql import (
    DATE,
    EVENTS,
    LEDGER,
    counts,
    growth,
    extract_day,
    rate,
    start_of,
)

_DAILY = f"WITH {EVENTS}, daily AS {counts('dated_creations')}"

_DENSE = f"""{_DAILY},
calendar AS (
    SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS DATE) AS period
    FROM daily),
dense AS (SELECT period, coalesce(n, 0) AS n FROM calendar LEFT JOIN daily USING (period))"""

DAILY_WOW_GROWTH_SQL = f"WITH {EVENTS} {growth(counts('creations'))}"

WEEKLY_WOW_GROWTH_SQL = f"WITH {EVENTS} {growth(counts('creations', 'week'))}"

MONTHLY_MOM_GROWTH_SQL = (
    f"WITH {EVENTS} {growth(counts('creations', 'month'), '1 MONTH')}"
)

WRITTEN_DATE_GROWTH_SQL = f"""
WITH {EVENTS},
written AS (SELECT {extract_day("created_at", f"^({DATE})([T ]|$)")} AS day FROM creations)
SELECT period AS date_created_at_1, n AS count_1, growth_rate AS weekly_increase_rate
FROM ({growth(counts("written"))})"""

COVERAGE_ADJUSTED_GROWTH_SQL = f"""
WITH {EVENTS}, {LEDGER},
hours AS (
    SELECT hour, hour - INTERVAL 7 DAY IN (SELECT hour FROM ledger) AS is_shared,
        (SELECT count(*) FROM creations WHERE date_trunc('hour', ts) = hour) AS n,
        (SELECT count(*) FROM creations
            WHERE date_trunc('hour', ts) = hour - INTERVAL 7 DAY) AS base
    FROM (SELECT DISTINCT hour FROM ledger)),
days AS (
    SELECT CAST(hour AS DATE) AS period, count(*) FILTER (is_shared) AS n_hours,
        coalesce(sum(n) FILTER (is_shared), 0)::BIGINT AS n,
        coalesce(sum(base) FILTER (is_shared), 0)::BIGINT AS n_base
    FROM hours GROUP BY 1)
SELECT *, {rate("n", "n_base")} AS growth_rate FROM days"""

PUBLIC_DISTINCT_GROWTH_SQL = f"""
WITH {EVENTS},
firsts AS (
    SELECT min(day) AS day FROM dated_creations
    WHERE public AND repo.id IS NOT NULL GROUP BY repo.id)
{growth(counts("firsts"))}"""

FREE_PRIVATE_REPOS_EFFECT_SQL = f"""
WITH {EVENTS},
public_creations AS (
    SELECT strftime(day, '%Y-%m') AS month,
        unnest(['all', if(org.id IS NULL, 'personal', 'organization')]) AS segment
    FROM dated_creations WHERE public),
segments AS (
    SELECT segment,
        count(*) FILTER (month = '2017-12') AS n_dec_2017,
        count(*) FILTER (month = '2018-01') AS n_jan_2018,
        count(*) FILTER (month = '2018-12') AS n_dec_2018,
        count(*) FILTER (month = '2019-01') AS n_jan_2019
    FROM (VALUES ('all'), ('personal'), ('organization')) names(segment)
    LEFT JOIN public_creations USING (segment) GROUP BY 1)
SELECT *, {rate("n_jan_2018", "n_dec_2017")} AS growth_before,
    {rate("n_jan_2019", "n_dec_2018")} AS growth_after, growth_after - growth_before AS effect
FROM segments"""

GROWTH_BY_EVENT_TYPE_SQL = f"""
WITH {EVENTS},
typed AS (SELECT type, day AS period, count(*) AS n FROM dated_events GROUP BY ALL),
shared AS (
    SELECT *, n / (SELECT sum(n) FROM typed o WHERE o.period = t.period) AS day_share FROM typed t)
{growth("shared", key="type")}"""

GROWTH_BY_CREATED_KIND_SQL = f"""
WITH {EVENTS},
created AS (
    SELECT day, unnest(list_distinct([payload.object, payload.ref_type])) AS kind
    FROM dated_events WHERE type IN ('CreateEvent', 'Event')),
grained AS (
    SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain,
        unnest(['7 days', '7 days', '1 month', '3 months', '1 year'])::INTERVAL AS back
    FROM created WHERE kind IN ('repository', 'branch', 'tag')),
series AS (
    SELECT kind, grain, back, CAST(date_trunc(grain, day) AS DATE) AS period, count(*) AS n
    FROM grained GROUP BY ALL)
SELECT a.kind, a.grain, a.period, a.n, {rate("a.n", "b.n")} AS growth_rate
FROM series a LEFT JOIN series b
    ON a.kind = b.kind AND a.grain = b.grain AND b.period = a.period - a.back"""

ORG_MONTHLY_GROWTH_SQL = f"""
WITH {EVENTS},
monthly AS (
    SELECT org.id AS org_id, {start_of("month")} AS period, count(*) AS n
    FROM dated_creations GROUP BY ALL),
totalled AS (
    SELECT *, (SELECT sum(n) FROM monthly o
        WHERE o.org_id IS NOT DISTINCT FROM m.org_id AND o.period <= m.period)::BIGINT AS n_total
    FROM monthly m)
{growth("totalled", "1 MONTH", "org_id")}"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
{_DAILY},
series AS (
    SELECT 'day' AS grain, *, period - INTERVAL 364 DAY AS base_period FROM daily
    UNION ALL
    SELECT 'month', *, period - INTERVAL 12 MONTH FROM {counts("dated_creations", "month")})
SELECT a.grain, a.period, a.n, b.n AS n_base, {rate("a.n", "b.n")} AS growth_rate
FROM series a LEFT JOIN series b ON a.grain = b.grain AND b.period = a.base_period"""

MONTH_TO_DATE_GROWTH_SQL = f"""
{_DAILY},
totals AS (
    SELECT period,
        (SELECT sum(n) FROM daily o
            WHERE o.period BETWEEN date_trunc('month', d.period) AND d.period)::BIGINT AS n_to_date,
        (SELECT coalesce(sum(n), 0) FROM daily o
            WHERE date_diff('month', o.period, d.period) = 1
                AND day(o.period) <= day(d.period))::BIGINT AS n_base
    FROM daily d)
SELECT *, {rate("n_to_date", "n_base")} AS growth_rate FROM totals"""

DENSE_DAILY_SERIES_SQL = f"""
{_DENSE}
SELECT period, n,
    (SELECT avg(n) FROM dense o WHERE o.period BETWEEN d.period - 6 AND d.period) AS avg_7,
    (SELECT avg(n) FROM dense o WHERE o.period BETWEEN d.period - 27 AND d.period) AS avg_28,
    (SELECT sum(n) FROM daily o WHERE o.period <= d.period)::BIGINT AS n_total
FROM dense d"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {EVENTS},
years AS (SELECT year(ts)::INT AS event_year, count(*) AS total FROM dated_creations GROUP BY 1),
weekdays AS (SELECT *, unnest(range(1, 8))::INT AS weekday FROM years),
slots AS (SELECT *, unnest(range(24))::INT AS hour_of_day FROM weekdays)
SELECT event_year, weekday, hour_of_day, count(ts) AS n, count(ts) / total AS year_share
FROM slots LEFT JOIN dated_creations
    ON year(ts) = event_year AND isodow(ts) = weekday AND hour(ts) = hour_of_day
GROUP BY event_year, weekday, hour_of_day, total"""

DAILY_COUNT_ANOMALIES_SQL = f"""
{_DENSE},
peers AS (SELECT period + 7 * unnest(range(1, 9))::INT AS period, n FROM daily),
compared AS (
    SELECT period, d.n, median(p.n) AS usual FROM dense d JOIN peers p USING (period)
    GROUP BY ALL HAVING count(*) >= 4)
SELECT *, (n - usual) / sqrt(usual) AS score,
    CASE WHEN score > 3 THEN 'high' WHEN score < -3 THEN 'low' ELSE 'normal' END AS verdict
FROM compared"""

COMMIT_AND_ISSUE_GROWTH_SQL = f"""
WITH {EVENTS},
sightings AS (
    SELECT 'commits' AS measure, unnest(payload.commits).sha AS item, day
    FROM dated_events WHERE type = 'PushEvent'
    UNION ALL
    SELECT 'issues_' || payload.action, CAST(payload.issue.id AS VARCHAR), day
    FROM dated_events WHERE type = 'IssuesEvent' AND payload.action IN ('opened', 'closed')),
firsts AS (
    SELECT measure, item, min(day) AS day FROM sightings WHERE item IS NOT NULL GROUP BY ALL),
monthly AS (SELECT measure, {start_of("month")} AS period, count(*) AS n FROM firsts GROUP BY ALL)
{growth("monthly", "1 MONTH", "measure")}"""

DESCRIPTION_TERM_TRENDS_SQL = rf"""
WITH {EVENTS},
terms AS (
    SELECT {start_of("month")} AS period, unnest(list_distinct(
        regexp_extract_all(lower(payload.description), '[\pL\pM\p{{Nd}}]+'))) AS term
    FROM dated_creations),
monthly AS (SELECT period, term, count(*) AS n FROM terms GROUP BY ALL)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY n DESC, term)::INT AS position,
    term, n, growth_rate
FROM ({growth("monthly", "1 MONTH", "term")})
QUALIFY position <= 20"""
