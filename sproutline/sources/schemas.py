"""Explicit schemas, used for all reads because schema inference requires an extra data scan."""

from pyspark.sql import DataFrame, SparkSession

# The subset of event fields that the counting jobs read.
COUNTING_SCHEMA = (
    "created_at string, payload struct<object string, ref_type string>, type string"
)

# COUNTING_SCHEMA plus the event and repository IDs.
COUNTING_WITH_IDS_SCHEMA = f"{COUNTING_SCHEMA}, id string, repo struct<id bigint>"

_ISSUE_STRUCT = """struct<id bigint, number bigint, title string, state string, created_at string,
    closed_at string, comments bigint, labels array<string>, body string>"""


def _build_event_schema(url_field: str, account_link_fields: str) -> str:
    return f"""
        id string, type string, created_at string, public boolean,
        repo struct<id bigint, name string{url_field}>,
        actor struct<login string, id bigint{account_link_fields}>,
        org struct<login string, id bigint{account_link_fields}>,
        payload struct<
            object string, ref_type string, ref string, master_branch string, description string,
            push_id bigint, head string, size bigint,
            commits array<struct<
                sha string, author struct<email string, name string>, message string{url_field}>>,
            action string, issue {_ISSUE_STRUCT}, forkee struct<id bigint, name string>>"""


# The full event schema of the raw files, and a variant without the link fields.
RAW_EVENT_SCHEMA = _build_event_schema(
    ", url string", ", url string, avatar_url string, gravatar_id string"
)
EVENT_SCHEMA = _build_event_schema("", "")

LINES_SCHEMA = "line_id bigint, file_name string, line string"
SERIES_SCHEMA = "period date, n bigint, growth_rate double"
RECEIPTS_SCHEMA = "file_name string, period date, n bigint, state string"

# The column names of the stored series that existing dashboards read, by grain.
LEGACY_COLUMNS = {
    "day": ("date_created_at_1", "count_1", "weekly_increase_rate"),
    "week": ("week_created_at_1", "count_1", "weekly_increase_rate"),
    "month": ("month_created_at_1", "count_1", "monthly_increase_rate"),
}


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    empty_df = spark.range(0).selectExpr(f"cast(null as struct<{schema}>) as row")
    return empty_df.select("row.*").limit(0)


def from_legacy_columns(df: DataFrame, grain_name: str) -> DataFrame:
    """Convert a series from the legacy dashboard columns to ``period, n, growth_rate``."""
    period_col, count_col, rate_col = LEGACY_COLUMNS[grain_name]
    return df.selectExpr(
        f"{period_col}::date as period",
        f"{count_col} as n",
        f"{rate_col} as growth_rate",
    )
