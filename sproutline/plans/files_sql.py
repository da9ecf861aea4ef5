"""DuckDB reference SQL for :mod:`sproutline.plans.files`."""

from sproutline.plans.common_sql import FILE_HOUR, LINES, MATCHED_FILES

COUNTING_FIELDS = "created_at, type, payload_object, payload_ref_type"


def text_at(path: str) -> str:
    return (
        f"if(json_type(doc, '{path}') IN ('OBJECT', 'ARRAY'), NULL, doc ->> '{path}')"
    )


def integer_at(path: str) -> str:
    cast_expr = f"TRY_CAST(doc ->> '{path}' AS BIGINT)"
    return f"if(json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT'), {cast_expr}, NULL)"


SCAN_JSON_GLOB_SQL = (
    f"WITH {LINES} SELECT {COUNTING_FIELDS} FROM lines WHERE NOT is_blank"
)

SCAN_MANIFEST_PATHS_SQL = f"""
WITH {LINES}, {MATCHED_FILES}
SELECT file_name, n_patterns, count(doc) AS n_events, count(*) FILTER (is_creation) AS n_creations
FROM matched JOIN lines USING (file_name) GROUP BY ALL"""

PREVIEW_ROWS_SQL = f"""
WITH {LINES}
SELECT line_id, {COUNTING_FIELDS} FROM lines WHERE doc IS NOT NULL ORDER BY line_id LIMIT 20"""

COUNT_FILE_LINES_SQL = """
SELECT file_name, count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes,
    max(strlen(line)) AS longest_line
FROM archive_lines GROUP BY 1"""

RECORD_SHAPES_SQL = f"""
WITH {LINES}
SELECT CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN
        coalesce(array_to_string(list_sort(list_distinct(json_keys(doc, '$.payload'))), ','), '')
    END AS payload_keys,
    count(*) AS n, count(DISTINCT file_name) AS n_files
FROM lines WHERE doc IS NOT NULL GROUP BY 1"""

ARCHIVE_QUALITY_REPORT_SQL = f"""
WITH {LINES}
SELECT file_day, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (doc IS NULL AND NOT is_blank) AS n_malformed, count(doc) AS n_events,
    count(doc) FILTER (ts IS NULL) AS n_undated,
    count(doc) FILTER ((doc ->> '$.id') IS NULL) AS n_no_id,
    count(doc) FILTER (type IS NULL) AS n_no_type,
    count(doc) FILTER (json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT') AS n_no_payload
FROM lines GROUP BY 1"""

FIELD_TYPE_DRIFT_SQL = f"""
WITH {LINES},
objects AS (
    SELECT 'event' AS parent, CAST(doc AS JSON) AS body, file_day FROM lines WHERE doc IS NOT NULL
    UNION ALL
    SELECT 'payload', json_extract(doc, '$.payload'), file_day FROM lines
    WHERE json_type(doc, '$.payload') = 'OBJECT'),
fields AS (
    SELECT parent, file_day, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind
    FROM objects)
SELECT parent, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n, min(file_day) AS first_day, max(file_day) AS last_day
FROM fields GROUP BY 1, 2, 3"""

LAND_PARTITIONED_EVENTS_SQL = f"""
WITH {LINES}
SELECT line_id,
    CASE WHEN is_blank THEN 'blank' WHEN doc IS NULL THEN 'malformed'
        WHEN ts IS NULL THEN 'undated' ELSE 'dated' END AS status,
    day AS event_date, {text_at("$.id")} AS id, {text_at("$.type")} AS type,
    if(json_type(doc, '$.public') = 'BOOLEAN', (doc ->> '$.public') = 'true', NULL) AS public,
    {integer_at("$.repo.id")} AS repo_id, {integer_at("$.actor.id")} AS actor_id,
    {integer_at("$.org.id")} AS org_id, {text_at("$.payload.description")} AS description,
    if(json_type(doc, '$.payload.commits') = 'ARRAY',
        json_array_length(doc, '$.payload.commits'), NULL)::INT AS n_commits
FROM lines"""

COMPACT_DAY_FILES_SQL = f"""
WITH moved AS (
    SELECT line_id, file_name, {FILE_HOUR} AS file_hour,
        coalesce(strftime(file_hour, '%Y-%m-%d.json'), file_name) AS day_file
    FROM archive_lines)
SELECT line_id, day_file, row_number() OVER (
    PARTITION BY day_file ORDER BY coalesce(hour(file_hour), 0), file_name, line_id) AS position
FROM moved"""

RESHARD_LINES_SQL = """
WITH largest AS (
    SELECT file_name, count(*) AS total FROM archive_lines GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS place
    FROM archive_lines JOIN largest USING (file_name)),
layouts AS (SELECT *, unnest(range(6, 61, 6))::INT AS n_shards FROM numbered)
SELECT n_shards, least(place // greatest(total // n_shards, 1), n_shards - 1)::INT AS shard,
    count(*) AS n_lines, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
    sum(strlen(line) + 1)::BIGINT AS n_bytes
FROM layouts GROUP BY 1, 2"""
