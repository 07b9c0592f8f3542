"""Incident analysis: anomaly episodes, clusters, rankings and maintenance window matching."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.functions.records import (
    latitude_cell,
    longitude_cell,
    wrap_longitude_cell,
)
from skysieve.functions.thresholds import DEFAULT_THRESHOLDS, Thresholds
from skysieve.functions.times import (
    MAX_GAP_SECONDS,
    period_index,
    period_start,
    utc_day,
)
from skysieve.primitives.components import connected_components_by_time
from skysieve.primitives.joins import join_as_of
from skysieve.primitives.runs import sessionize_spans
from skysieve.primitives.shaping import stack_rows
from skysieve.schema import EVENT_KEYS
from skysieve.session import checkpoint

_CELL_KEY = ["time_cell", "lat_cell", "lon_cell"]

# The 13 of a cell's 26 neighbours that sort after it, so that each edge is generated once.
_FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def anomaly_episodes(
    anomalies: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize anomalies per satellite and metric, allowing gaps up to ``max_gap_seconds``."""
    group_keys = ["satellite_id", "metric"]
    negated_severity = F.when(F.col("direction") == ">", -F.col("value")).otherwise(
        F.col("value")
    )
    bucket_spans = anomalies.groupBy(
        *group_keys, period_index("timestamp", max_gap_seconds)
    ).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("anomalies"),
        F.min(F.struct(negated_severity, "timestamp", "value")).alias("worst"),
    )
    return (
        sessionize_spans(bucket_spans, group_keys, lambda gap: gap <= max_gap_seconds)
        .groupBy(*group_keys, "chain")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("anomalies").alias("anomalies"),
            F.min("worst")["value"].alias("worst_value"),
            F.min("worst")["timestamp"].alias("worst_at"),
        )
        .drop("chain")
    )


def rank_satellites_by_daily_anomaly_rate(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    top_n: int = 5,
    min_records: int = 20,
) -> DataFrame:
    """Return the ``top_n`` satellites per UTC day, ranked by fraction of anomalous records."""
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("share"), F.desc("anomalous_records"), "satellite_id"
    )
    return (
        records.groupBy(utc_day("timestamp").alias("day"), "satellite_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(thresholds.any_violated()).alias("anomalous_records"),
        )
        .filter((F.col("records") >= min_records) & (F.col("anomalous_records") > 0))
        .withColumn("share", F.col("anomalous_records") / F.col("records"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day", "place", "satellite_id", "records", "anomalous_records", "share")
    )


def fleet_wide_events(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    window_seconds: int = 1800,
    record_percent: int = 20,
    fleet_percent: int = 30,
    min_satellites: int = 3,
) -> DataFrame:
    """Find time windows where at least ``fleet_percent`` of reporting satellites violate a rule.

    A satellite counts as affected if at least ``record_percent`` of its records in the window
    violate that rule.
    """
    window_start = period_start("timestamp", window_seconds).alias("window_start")
    per_satellite = records.groupBy(window_start, "satellite_id").agg(
        F.count("*").alias("records"),
        *(F.count_if(rule.violated()).alias(rule.metric) for rule in thresholds.rules),
    )
    metrics = [rule.metric for rule in thresholds.rules]
    is_affected = F.col("violations") * 100 >= F.col("records") * record_percent
    return (
        per_satellite.unpivot(
            ["window_start", "records"], metrics, "metric", "violations"
        )
        .groupBy("window_start", "metric")
        .agg(
            F.count("*").alias("reporting"),
            F.count_if(is_affected).alias("affected"),
            F.sum("violations").alias("anomalies"),
        )
        .filter(F.col("affected") >= min_satellites)
        .filter(F.col("affected") * 100 >= F.col("reporting") * fleet_percent)
    )


def anomaly_clusters(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    cell_seconds: int = 300,
) -> DataFrame:
    """Cluster anomalous records by connected components on a time, latitude and longitude grid.

    A cluster is identified by its minimum cell. Graph nodes are occupied cells rather than
    records, so the node count per time step is bounded by the size of the spatial grid.
    """
    cell_stats = checkpoint(
        records.filter(thresholds.any_violated())
        .groupBy(
            period_index("timestamp", cell_seconds).alias("time_cell"),
            latitude_cell().alias("lat_cell"),
            longitude_cell().alias("lon_cell"),
            "satellite_id",
        )
        .agg(
            F.count("*").alias("records"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
        )
        .withColumn("node", _encode_cell_id(*map(F.col, _CELL_KEY)))
    )
    return (
        cell_stats.join(
            connected_components_by_time(_adjacent_cell_edges(cell_stats)),
            "node",
            "left",
        )
        .groupBy(F.coalesce("component", "node").alias("cluster"))
        .agg(
            *(F.min_by(name, "node").alias(name) for name in _CELL_KEY),
            F.count_distinct("node").alias("cells"),
            F.sum("records").alias("records"),
            F.count_distinct("satellite_id").alias("satellite_count"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .drop("cluster")
    )


def _encode_cell_id(time_cell: Column, lat_cell: Column, lon_cell: Column) -> Column:
    """Encode cell coordinates as a single integer that preserves their sort order."""
    return (time_cell * 1000 + lat_cell) * 1000 + lon_cell


def _adjacent_cell_edges(cell_stats: DataFrame) -> DataFrame:
    """Return the edges between adjacent occupied cells, using a semi join on neighbour ids."""
    offsets = stack_rows(
        dict(zip(("later", "north", "east"), offset))
        for offset in _FORWARD_NEIGHBOUR_OFFSETS
    )
    time_cell, lat_cell, lon_cell = map(F.col, _CELL_KEY)
    time_step = time_cell - cell_stats.agg(F.min(time_cell)).scalar()
    neighbour_id = _encode_cell_id(
        time_cell + F.col("later"),
        lat_cell + F.col("north"),
        wrap_longitude_cell(lon_cell + F.col("east")),
    )
    cells = cell_stats.select("node", *_CELL_KEY).distinct()
    return (
        cells.select("*", offsets)
        .select(
            F.col("node").alias("a"),
            neighbour_id.alias("b"),
            time_step.alias("step_a"),
            (time_step + F.col("later")).alias("step_b"),
        )
        .join(cells.select(F.col("node").alias("b")), "b", "left_semi")
    )


def anomalies_in_maintenance(anomalies: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the maintenance windows covering each anomaly and identify the last one to start."""
    with_coverage = join_as_of(
        anomalies.select(*EVENT_KEYS, "metric", "value"),
        _window_coverage_segments(windows),
    )
    window_count = F.zeroifnull("window_count")
    return with_coverage.select(
        *EVENT_KEYS,
        "metric",
        "value",
        (window_count > 0).alias("planned"),
        window_count.alias("window_count"),
        "window_id",
    )


def _window_coverage_segments(windows: DataFrame) -> DataFrame:
    """Return the window_count and latest window_id in effect from each window boundary.

    The boundaries split a satellite's timeline into numbered segments. A segment tree avoids
    joining every window to every segment: each window is assigned to the few nodes that exactly
    cover it, and each segment joins to its leaf and ancestor nodes. Only the schedule is ranked
    per satellite, never the anomalies.
    """
    valid_windows = windows.filter(
        F.isnull("ends_at") | (F.col("ends_at") > F.col("starts_at"))
    )
    by_satellite = Window.partitionBy("satellite_id")
    boundaries = (
        valid_windows.withColumn(
            "timestamp", F.explode(F.array_compact(F.array("starts_at", "ends_at")))
        )
        .withColumn("segment", F.dense_rank().over(by_satellite.orderBy("timestamp")))
        .withColumn("end", F.max("segment").over(by_satellite) + 1)
    )
    level = F.explode(F.sequence(F.lit(0), F.ceil(F.log2("end")).cast("int")))
    node_width = F.pow(2, "level")
    spans = boundaries.groupBy(
        "satellite_id", "end", "starts_at", "ends_at", "window_id"
    ).agg(
        F.min("segment").alias("first"),
        F.when(F.isnull("ends_at"), F.col("end"))
        .otherwise(F.max("segment"))
        .alias("stop"),
    )
    # At each level, only the first and last node inside a window can have a sibling outside it.
    low = F.ceil(F.col("first") / node_width)
    high = F.floor(F.col("stop") / node_width)
    unpaired_nodes = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    node_keys = ["satellite_id", "level", "node"]
    node_coverage = (
        spans.withColumn("level", level)
        .filter(low < high)
        .withColumn("node", F.explode(F.array_compact(unpaired_nodes)))
        .groupBy(*node_keys)
        .agg(
            F.count("*").alias("windows"),
            F.max(F.struct("starts_at", "window_id")).alias("last"),
        )
    )
    return (
        boundaries.select(*EVENT_KEYS, "segment", "end")
        .distinct()
        .withColumn("level", level)
        .withColumn("node", F.floor(F.col("segment") / node_width))
        .join(node_coverage, node_keys, "left")
        .groupBy(*EVENT_KEYS)
        .agg(
            F.sum("windows").alias("window_count"),
            F.max("last")["window_id"].alias("window_id"),
        )
    )
