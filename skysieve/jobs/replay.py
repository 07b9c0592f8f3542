"""Reprocess quarantined lines after repairing common formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysieve.functions.validity import REASON_COLUMNS, AsOf
from skysieve.jobs.ingest import deduplicate_new_events
from skysieve.operators.fleet import with_health_labels
from skysieve.operators.validation import has_verdict, judge_lines
from skysieve.schema import EVENT_KEYS, FEED_ORDER, FIELD_NAMES
from skysieve.session import checkpoint
from skysieve.sources.store import Store


def replay_quarantine(store: Store, as_of: AsOf = None) -> DataFrame:
    """Load quarantined lines that pass validation after repair, and return each line's outcome.

    A line is 'recovered' into the stored table, a 'duplicate' if its event is already stored or
    recovered from an earlier line, or still 'rejected'. Rejected lines stay in quarantine with
    their original text and reason. Records are committed before lines are removed from quarantine,
    so retrying an interrupted run neither loses nor duplicates data.
    """
    quarantine_df = store.quarantine.read().select(
        *FEED_ORDER, F.struct(*REASON_COLUMNS).alias("original"), "raw"
    )
    validated_df = checkpoint(judge_lines(quarantine_df, as_of, repair=True))
    is_valid = has_verdict("valid")
    repaired_df = validated_df.filter(is_valid).select(*FEED_ORDER, *FIELD_NAMES)

    table = store.telemetry
    staged = table.stage(
        with_health_labels(deduplicate_new_events(repaired_df, FEED_ORDER, table))
    )
    if staged.folders:
        table.commit(staged)
    invalid_df = validated_df.filter(~is_valid).select(*FEED_ORDER, "original.*", "raw")
    store.quarantine.replace(invalid_df, allow_empty=True)

    recovered_df = table.read(snapshot=staged).select(
        *FEED_ORDER, F.lit(True).alias("is_new")
    )
    outcome = (
        F.when(~is_valid, "rejected")
        .when(F.col("is_new"), "recovered")
        .otherwise("duplicate")
    )
    return validated_df.join(recovered_df, FEED_ORDER, "left").select(
        *FEED_ORDER,
        outcome.alias("outcome"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in EVENT_KEYS),
    )
