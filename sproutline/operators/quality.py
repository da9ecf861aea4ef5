"""Data quality reports that profile the archive and expose data the series would silently drop."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    from_json,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from sproutline.functions import json_text
from sproutline.functions.events import KIND_KEYS, REPOSITORY, is_creation, matched_key
from sproutline.functions.names import file_day
from sproutline.functions.periods import DAY, MONTH, growth_rate
from sproutline.functions.times import event_time
from sproutline.operators.events import (
    flatten_events,
    creations,
    dated,
    with_column_evaluated_once,
    with_event_time,
)
from sproutline.operators.growth import base_period_value, count_by_period
from sproutline.operators.parsing import (
    counting_fields,
    parse_events,
    parse_lines,
    parse_marked_fields,
)
from sproutline.scratch import materialize
from sproutline.sources import schemas


def get_first_events(lines: DataFrame, n: int) -> DataFrame:
    """Return the counting fields of the ``n`` events with the smallest ``line_id``.

    Nearly all lines are valid events, so the first few lines are usually enough, and filtering on
    their ids skips the remaining text. Falls back to parsing all lines if too few events are found.
    """

    def take_first_events(candidates: DataFrame) -> DataFrame:
        events = parse_lines(candidates).filter("event is not null")
        return events.select("line_id", *counting_fields()).orderBy("line_id").limit(n)

    first_ids = lines.select("line_id").orderBy("line_id").limit(10 * n)
    head = take_first_events(
        lines.filter(col("line_id") <= first_ids.agg(F.max("line_id")).first()[0])
    )
    return head if head.count() == n else take_first_events(lines)


def count_payload_key_sets(lines: DataFrame) -> DataFrame:
    """Count events and files per payload key set, which is null if there is no payload object."""
    keys = array_join(sort_array(array_distinct(map_keys("payload"))), ",")
    return (
        parse_events(lines, "payload map<string, string>")
        .groupBy(keys.alias("payload_keys"))
        .agg(count("*").alias("n"), count_distinct("file_name").alias("n_files"))
    )


def summarize_line_quality(lines: DataFrame) -> DataFrame:
    """Count blank, malformed and valid lines, and events missing required fields, per file day."""
    is_event = isnotnull("event")
    is_blank = json_text.is_blank("line")

    def count_missing(column: Column) -> Column:
        return count_if(is_event & column.isNull())

    return (
        parse_lines(lines, f"{schemas.COUNTING_SCHEMA}, id string")
        .groupBy(file_day("file_name").alias("file_day"))
        .agg(
            count("*").alias("n_lines"),
            count_if(~is_event & is_blank).alias("n_blank"),
            count_if(~is_event & ~is_blank).alias("n_malformed"),
            count_if(is_event).alias("n_events"),
            count_missing(event_time(col("event.created_at"))).alias("n_undated"),
            count_missing(col("event.id")).alias("n_no_id"),
            count_missing(col("event.type")).alias("n_no_type"),
            count_missing(col("event.payload")).alias("n_no_payload"),
        )
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Report the JSON types of each event and payload field, with counts and first and last days.

    Events are pre-aggregated by signature: their keys and the first character of each value.
    There are far fewer signatures than events, and only the signatures are exploded into fields.
    """
    payload_text = col("event")[f"{json_text.STRING_MARKER}payload"]
    payload = when(
        payload_text.startswith("{"), from_json(payload_text, "map<string, string>")
    )
    parsed = with_column_evaluated_once(parse_marked_fields(lines), "payload", payload)

    def build_signature(parent: str) -> Column:
        first_chars = transform(
            map_values(parent), lambda value: substring(value, 1, 1)
        )
        return struct(
            map_keys(parent).alias("keys"), first_chars.alias("initials")
        ).alias(parent)

    def infer_field_types(parent: str) -> Column:
        field_types = zip_with(
            f"{parent}.keys",
            f"{parent}.initials",
            lambda key, first_char: struct(
                lit(parent).alias("parent"),
                substr(key, lit(len(json_text.STRING_MARKER) + 1)).alias("field_name"),
                json_text.infer_marked_type(first_char).alias("json_type"),
            ),
        )
        return coalesce(array_distinct(field_types), array())

    signature_counts = parsed.groupBy(
        build_signature("event"),
        build_signature("payload"),
        file_day("file_name").alias("file_day"),
    ).agg(count("*").alias("n"))
    return (
        signature_counts.select(
            "file_day",
            "n",
            inline(concat(infer_field_types("event"), infer_field_types("payload"))),
        )
        .groupBy("parent", "field_name", "json_type")
        .agg(
            F.sum("n").alias("n"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
        )
    )


def count_payload_versions(events: DataFrame) -> DataFrame:
    """Count monthly creations matched by each API version's key, and conflicts between the keys."""
    old_kind, new_kind = (col(f"payload.{key}") for key in KIND_KEYS)
    creation_events = events.filter(is_creation()).select(
        "created_at",
        matched_key().alias("matched_by"),
        ((old_kind != REPOSITORY) | (new_kind != REPOSITORY)).alias("is_conflict"),
    )
    matched_by = col("matched_by")
    return (
        with_event_time(creation_events)
        .groupBy(MONTH.start(col("event_date")).alias("period"))
        .agg(
            count("*").alias("n"),
            count_if(matched_by != "ref_type").alias("n_object"),
            count_if(matched_by != "object").alias("n_ref_type"),
            count_if(matched_by == "both").alias("n_both"),
            count_if("is_conflict").alias("n_conflict"),
        )
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count events by arrival lag (days from event date to file day), with the cumulative share."""
    lag_counts = (
        flatten_events(events)
        .groupBy(_lag_days().alias("lag_days"))
        .agg(count("*").alias("n_events"), count_if("is_creation").alias("n_creations"))
    )
    has_known_lag = isnotnull("lag_days")
    window = Window.partitionBy(has_known_lag)
    share = F.sum("n_events").over(window.orderBy("lag_days")) / F.sum("n_events").over(
        window
    )
    return lag_counts.withColumn("share_arrived", when(has_known_lag, share))


def compute_restatements(events: DataFrame) -> DataFrame:
    """Compare each day's count and growth rate as first published that night with the final values.

    At first publication the base day was a week old, so its count included a week of late arrivals.
    """
    lag = col("lag_days")
    daily_counts = (
        dated(creations(events))
        .withColumn("lag_days", _lag_days())
        .groupBy(col("event_date").alias("period"))
        .agg(
            count_if(lag <= 0).alias("n_first"),
            count_if(lag <= DAY.lag).alias("n_after_week"),
            count("*").alias("n_final"),
        )
    )
    return daily_counts.select(
        "period",
        "n_first",
        growth_rate(col("n_first"), base_period_value("n_after_week", DAY)).alias(
            "growth_first"
        ),
        "n_final",
        growth_rate(col("n_final"), base_period_value("n_final", DAY)).alias(
            "growth_final"
        ),
    )


def nowcast(events: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Estimate final counts, including late arrivals, for the last ``days`` days through ``as_of``.

    Only files through ``as_of`` are used. Older days provide the share of a day's creations that
    has arrived at each age, relative to all that arrive within ``days``. An older day with no
    same-day arrivals is assumed to have missing files and is excluded, so the series should have
    several creations per day.
    """
    available_creations = dated(creations(events)).filter(
        file_day("file_name") <= lit(as_of)
    )
    lag_counts = count_by_period(
        available_creations.withColumn("lag_days", _lag_days()), keys=["lag_days"]
    )
    arrivals = materialize(
        lag_counts.withColumn("age", datediff(lit(as_of), "period")), "arrivals"
    )
    has_same_day_arrival = bool_or(col("lag_days") == 0).over(
        Window.partitionBy("period")
    )
    cumulative_arrivals = (
        arrivals.withColumn("has_prompt_one", has_same_day_arrival)
        .filter(f"has_prompt_one and age >= {days} and lag_days <= {days}")
        .selectExpr("n", f"explode(sequence(greatest(lag_days, 0), {days})) as age")
        .groupBy("age")
        .agg(F.sum("n").alias("n"))
    )
    share = col("n") / cumulative_arrivals.agg(F.max("n")).scalar()
    recent_by_day = arrivals.filter(f"age between 0 and {days - 1}").groupBy(
        "period", "age"
    )
    return (
        recent_by_day.agg(F.sum("n").alias("n"))
        .join(
            cumulative_arrivals.select("age", share.alias("share_arrived")),
            "age",
            "left",
        )
        .selectExpr(
            "period", "age", "n", "share_arrived", "n / share_arrived as n_expected"
        )
    )


def _lag_days() -> Column:
    return datediff(file_day("file_name"), "event_date")
