"""Data quality audits of feed lines with source_file, line_number and ``raw`` text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.times import to_timestamp_column, utc_day
from skysieve.functions.validity import AsOf, field_is_valid
from skysieve.operators.parsing import (
    has_key,
    parse_json_objects,
    json_type_at,
    drop_blank_lines,
    parse_lines,
    time_is_naive,
    unknown_keys,
    with_typed_fields,
)
from skysieve.operators.validation import has_verdict, judge_lines
from skysieve.primitives.joins import Lookup, join_lookup
from skysieve.schema import (
    EVENT_KEYS,
    FEED_ORDER,
    FIELD_BY_NAME,
    FIELD_NAMES,
    NUMERIC_COLUMNS,
    PAYLOAD_COLUMNS,
)
from skysieve.session import checkpoint


def check_line_syntax(lines: DataFrame) -> DataFrame:
    """Return each non-blank line's syntax status and, for JSON objects, its distinct key count."""
    field_count = F.array_size(F.array_distinct("keys"))
    return parse_lines(drop_blank_lines(lines)).select(
        *FEED_ORDER, F.col("syntax").alias("status"), field_count.alias("field_count")
    )


def find_schema_violations(lines: DataFrame) -> DataFrame:
    """Return one row per missing or unknown field in each JSON object."""
    violating_fields = F.concat(
        F.array_except(F.lit(FIELD_NAMES), "keys"), unknown_keys()
    )
    violation_type = F.when(F.col("field").isin(FIELD_NAMES), "missing").otherwise(
        "unknown_field"
    )
    return (
        parse_json_objects(lines)
        .filter(~F.col("plain"))
        .select(*FEED_ORDER, F.explode(violating_fields).alias("field"))
        .withColumn("problem", violation_type)
    )


def convert_numeric_fields(lines: DataFrame) -> DataFrame:
    """Cast each JSON object's nine numeric fields, listing any that are present but fail to cast."""
    failed_fields = [
        F.when(F.isnull(name) & has_key(name), name) for name in NUMERIC_COLUMNS
    ]
    return with_typed_fields(parse_json_objects(lines)).select(
        *FEED_ORDER,
        *NUMERIC_COLUMNS,
        F.concat_ws(",", *failed_fields).alias("failed_fields")
    )


def normalized_timestamps(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Return each JSON object's UTC timestamp, or null with a status giving the reason."""
    status = (
        F.when(~has_key("timestamp"), "missing")
        .when(F.isnull("timestamp"), "bad_type")
        .when(time_is_naive(), "naive_timestamp")
        .when(F.col("timestamp") > to_timestamp_column(as_of), "future_timestamp")
        .otherwise("ok")
    )
    return (
        with_typed_fields(parse_json_objects(lines))
        .select(*FEED_ORDER, status.alias("status"), "timestamp")
        .withColumn("timestamp", F.when(F.col("status") == "ok", F.col("timestamp")))
    )


def summarise_quality_by_file(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Count received, valid, invalid and duplicate lines for each file in isolation."""
    is_valid = has_verdict("valid")
    return (
        judge_lines(lines, as_of)
        .groupBy("source_file")
        .agg(
            F.count_if(~has_verdict("blank")).alias("received"),
            F.count_distinct(
                *(F.when(is_valid, F.col(name)) for name in EVENT_KEYS)
            ).alias("valid"),
            F.count_if(has_verdict("invalid")).alias("invalid"),
        )
        .withColumn("duplicates", F.col("received") - F.col("valid") - F.col("invalid"))
        .withColumn("publishable", F.col("valid") > 0)
    )


def audit_deliveries(lines: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Reconcile the line counts declared by stations with the lines received."""
    received_counts = lines.groupBy("source_file").agg(
        F.count("*").alias("found_lines")
    )
    log_entries = delivery_log.distinct().withColumn("logged", F.lit(True))
    actual = F.col("found_lines")
    declared = F.col("declared_lines")
    status = (
        F.when(F.isnull("logged"), "not_logged")
        .when(actual.isNull(), "not_delivered")
        .when(declared.isNull(), "no_claim")
        .when(actual < declared, "short")
        .when(actual > declared, "long")
        .otherwise("complete")
    )
    return log_entries.join(received_counts, "source_file", "full").select(
        "source_file",
        "station_id",
        declared,
        F.zeroifnull(actual).alias("found_lines"),
        status.alias("status"),
    )


def reject_reasons_by_station(
    lines: DataFrame, delivery_log: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Compute rejected line counts and rejection rates per station, delivery day and reason.

    Files missing from the delivery log have a null station and day.
    """
    reason_columns = ["reason_field", "reason_code"]
    file_origins = delivery_log.select(
        "source_file", "station_id", utc_day("received_at").alias("day")
    )
    # Wrap station and day in a struct to make the join key null-safe.
    counts = checkpoint(
        judge_lines(lines, as_of)
        .filter(~has_verdict("blank"))
        .groupBy("source_file", *reason_columns)
        .count()
        .join(file_origins.distinct(), "source_file", "left")
        .groupBy(F.struct("station_id", "day").alias("origin"), *reason_columns)
        .agg(F.sum("count").alias("lines"))
    )
    received = counts.groupBy("origin").agg(F.sum("lines").alias("received"))
    rejected = counts.filter(F.isnotnull("reason_code")).withColumnRenamed(
        "lines", "rejected"
    )
    return (
        join_lookup(rejected, received, ["origin"], spread="reason_field")
        .select("origin.*", *reason_columns, "rejected", "received")
        .withColumn("share", F.col("rejected") / F.col("received"))
    )


def profile_schema_drift(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each combination of key and JSON value type."""
    keys = F.col("keys")
    entries = (
        parse_json_objects(lines)
        .withColumn("repeats_keys", ~F.col("plain") & (F.array_distinct(keys) != keys))
        .select("*", F.posexplode(keys).alias("place", "field"))
    )
    last_index = F.size(keys) - F.array_position(F.reverse(keys), F.col("field"))
    return (
        entries.filter(~F.col("repeats_keys") | (F.col("place") == last_index))
        .groupBy("field", json_type_at(F.col("place")).alias("kind"), "source_file")
        .count()
        .groupBy("field", "kind")
        .agg(
            F.col("field").isin(FIELD_NAMES).alias("declared"),
            F.sum("count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
    )


def find_lost_events(
    lines: DataFrame, stored: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Return events that appear only in invalid lines and are missing from the stored records."""
    as_of = to_timestamp_column(as_of)
    id_is_valid, time_is_valid = (
        field_is_valid(FIELD_BY_NAME[name], as_of) for name in EVENT_KEYS
    )
    candidates = Lookup(
        judge_lines(lines, as_of)
        .filter(id_is_valid & time_is_valid)
        .groupBy(*EVENT_KEYS)
        .agg(
            F.bool_and(has_verdict("invalid")).alias("always_invalid"),
            F.count("*").alias("attempts"),
            F.min(F.when(has_verdict("invalid"), F.struct(*FEED_ORDER))).alias("first"),
        )
        .filter("always_invalid")
        .select(*EVENT_KEYS, "attempts", "first.*")
    )
    # Pre-filter with a semi join, because a direct anti join would shuffle every stored key.
    existing_keys = join_lookup(
        stored.select(*EVENT_KEYS), candidates, EVENT_KEYS, "left_semi", spread=None
    )
    return candidates.rows.join(existing_keys, EVENT_KEYS, "left_anti")


def diff_loads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged events per satellite from ``old`` to ``new``."""
    before, after = F.col("before"), F.col("after")
    return (
        old.select(*EVENT_KEYS, F.struct(*PAYLOAD_COLUMNS).alias("before"))
        .join(
            new.select(*EVENT_KEYS, F.struct(*PAYLOAD_COLUMNS).alias("after")),
            EVENT_KEYS,
            "full",
        )
        .groupBy("satellite_id")
        .agg(
            F.count_if(before.isNull()).alias("added"),
            F.count_if(after.isNull()).alias("removed"),
            F.count_if(before != after).alias("changed"),
            F.count_if(before == after).alias("unchanged"),
        )
    )
