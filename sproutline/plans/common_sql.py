"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

The reference queries favor simple self-joins and correlated subqueries, which keeps them
independent of the Spark code they validate. DuckDB accepts NaN and trailing commas as valid JSON,
so such lines are validated against Python's parser instead.
"""

DATE = r"\d{4}-\d\d-\d\d"
LANDING_URL = "s3n://archive.example/"
TARGET_DAY = "DATE '2019-02-02'"
FIRST_DAY = "DATE '2011-02-12'"


def parse_date(text: str) -> str:
    return f"CASE WHEN {text} >= '0001' THEN TRY_CAST({text} AS DATE) END"


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(9))"


def parse_utc_time(text: str) -> str:
    pattern = rf"{DATE}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)"
    offset = f"""CASE WHEN {text}[20] = 'Z' THEN 0 ELSE CASE {text}[20] WHEN '+' THEN 1 ELSE -1 END
        * (TRY_CAST({text}[21:22] AS INT) * 60 + TRY_CAST({text}[24:25] AS INT)) END"""
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        AND abs({offset}) <= 18 * 60
        THEN TRY_CAST({text}[1:19] AS TIMESTAMP) - to_minutes({offset}) END"""


def extract_day(text: str, pattern: str) -> str:
    return parse_date(f"regexp_extract({text}, '{pattern}', 1)")


def extract_hour(text: str, pattern: str) -> str:
    hour = f"coalesce(TRY_CAST(regexp_extract({text}, '{pattern}', 2) AS INT), 0)"
    return f"CASE WHEN {hour} < 24 THEN {extract_day(text, pattern)} + to_hours({hour}) END"


def hour_file_name(hour: str) -> str:
    return f"strftime({hour}, '%Y-%m-%d-%-H') || '.json'"


def hour_url(hour: str) -> str:
    return f"'http://data.example.org/' || {hour_file_name(hour)} || '.gz'"


def start_of(grain: str, day: str = "day") -> str:
    return f"CAST(date_trunc('{grain}', {day}) AS DATE)"


def rate(n: str, base: str) -> str:
    return (
        f"CASE WHEN {base} <> 0 THEN CAST({n} - {base} AS DOUBLE) / {base} ELSE 0.0 END"
    )


def counts(table: str, grain: str = "day") -> str:
    """Build a ``period, n`` count subquery over a table with a ``day`` column."""
    return (
        f"(SELECT {start_of(grain)} AS period, count(*) AS n FROM {table} GROUP BY 1)"
    )


def growth(series: str, lag: str = "7 DAY", key: str | None = None) -> str:
    """Build a query that adds ``growth_rate`` to a series, relative to ``lag`` earlier."""
    key_condition = f"AND a.{key} IS NOT DISTINCT FROM b.{key}" if key else ""
    return f"""SELECT a.*, {rate("a.n", "b.n")} AS growth_rate
        FROM {series} a LEFT JOIN {series} b ON b.period = a.period - INTERVAL {lag} {key_condition}"""


def growth_by_grain(table: str, *grains: str) -> str:
    """Build a ``grain, period, n, growth_rate`` query over a table with a ``day`` column."""
    lags = {"day": "7 DAY", "week": "7 DAY", "month": "1 MONTH"}
    return " UNION ALL ".join(
        f"SELECT '{grain}' AS grain, * FROM ({growth(counts(table, grain), lags[grain])})"
        for grain in grains
    )


FILE_DAY = extract_day("file_name", f"^({DATE})")
FILE_HOUR = extract_hour("file_name", rf"^({DATE})-(\d\d?)\.json$")
URL_HOUR = extract_hour(trimmed("url"), rf"({DATE})-(\d\d?)\.json\.gz$")
ARCHIVE_NAME_PATTERN = rf"({DATE})(?:-(\d\d?))?\.json(?:\.gz)?$"

EVENTS = f"""
timed AS (
    SELECT *, {parse_utc_time("created_at")} AS ts, CAST(ts AS DATE) AS day,
        coalesce(type IN ('CreateEvent', 'Event')
            AND 'repository' IN (payload.object, payload.ref_type), false) AS is_creation
    FROM archive_events),
creations AS (SELECT * FROM timed WHERE is_creation),
dated_events AS (SELECT * FROM timed WHERE ts IS NOT NULL),
dated_creations AS (SELECT * FROM creations WHERE ts IS NOT NULL)"""

LINES = f"""
documents_of_lines AS (
    SELECT *, {trimmed("line")} = '' AS is_blank, {FILE_DAY} AS file_day,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line END AS doc
    FROM archive_lines),
parsed AS (
    SELECT *, doc ->> '$.created_at' AS created_at, doc ->> '$.type' AS type,
        doc ->> '$.payload.object' AS payload_object,
        doc ->> '$.payload.ref_type' AS payload_ref_type
    FROM documents_of_lines),
lines AS (
    SELECT *, {parse_utc_time("created_at")} AS ts, CAST(ts AS DATE) AS day,
        coalesce(type IN ('CreateEvent', 'Event')
            AND 'repository' IN (payload_object, payload_ref_type), false) AS is_creation
    FROM parsed),
line_creations AS (SELECT * FROM lines WHERE is_creation)"""

STORED = f"""
stored AS (
    SELECT date_created_at_1 AS period, max(count_1) AS n FROM stored_daily GROUP BY 1),
resume AS (
    SELECT coalesce(max(period), {FIRST_DAY}) AS period FROM stored WHERE period <= {TARGET_DAY})"""

LEDGER = f"""
ledger AS (SELECT * FROM (SELECT {URL_HOUR} AS hour FROM saved_urls) WHERE hour IS NOT NULL)"""

COVERED_HOURS = f"""
file_names AS (SELECT DISTINCT file_name FROM archive_lines),
whole_days AS (SELECT {extract_day("file_name", rf"^({DATE})[.]json$")} AS day FROM file_names),
covered AS (
    SELECT * FROM (
        SELECT {FILE_HOUR} AS hour FROM file_names
        UNION SELECT day + to_hours(unnest(range(24))) FROM whole_days)
    WHERE hour IS NOT NULL)"""

MATCHED_FILES = f"""
patterns AS (
    SELECT DISTINCT regexp_extract({trimmed("path")}, '[^/]*$') AS pattern
    FROM todo_paths WHERE {trimmed("path")} <> ''),
matched AS (
    SELECT file_name, count(*) AS n_patterns
    FROM (SELECT DISTINCT file_name FROM archive_lines)
    JOIN patterns ON regexp_full_match(file_name, replace(regexp_escape(pattern), '\\*', '.*'))
    GROUP BY 1)"""


def hours_missing_from(table: str) -> str:
    """Build a query for the expected archive hours missing from a table's ``hour`` column."""
    return f"""
SELECT archive_hour, {hour_url("archive_hour")} AS url,
    coalesce(archive_hour < (SELECT max(hour) FROM {table}), false) AS is_hole
FROM generate_series(TIMESTAMP '2011-02-12', TIMESTAMP '2019-02-02 23:00', INTERVAL 1 HOUR)
    expected(archive_hour)
ANTI JOIN {table} ON hour = archive_hour"""
