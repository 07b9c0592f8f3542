"""Helpers that reshape DataFrames without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def alias_columns(columns: Mapping[str, Column | str | float | None]) -> list[Column]:
    """Alias each expression by its key. Plain Python values, including strings, become literals."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, Column | str | float | None]]) -> Column:
    """Generate one output row per mapping from each input row, for use in ``select``."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def unpivot_metrics(
    records: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per record and metric, with ``id_cols``, ``metric`` and ``value``."""
    return records.unpivot(list(id_cols), list(metrics), "metric", "value")


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from re-evaluating the column expressions of ``df``.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would parse each line once per condition. Filters on a generator's output cannot be pushed
    down, so the columns go through a single-row generator. Codegen also starts a new method
    there, which keeps long projections small enough for the JVM to compile.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
