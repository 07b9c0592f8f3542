"""DataFrame helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.session import scratch_folder, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage, so it survives executor loss.

    The upstream shuffle files are never read again, so Spark is set to clean them up immediately.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that downstream filters do not re-evaluate it.
    """
    new_cols = F.inline(F.array(struct_col))
    new_names = {name.lower() for name in df.select(new_cols).columns}
    other_cols = [
        name.replace("`", "``") for name in df.columns if name.lower() not in new_names
    ]
    return df.select(*(f"`{name}`" for name in other_cols), new_cols)


def with_salted_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable,
    value: Column | str,
    salt_col: str,
) -> DataFrame:
    """Add each group's min, max or sum of ``value`` to its rows, using salting to handle skew.

    Groups are salted by ``salt_col``, so only their partial aggregates are merged in one task.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_share", F.pmod(F.xxhash64(salt_col), F.lit(num_buckets))
    )
    partial_df = salted_df.groupBy(key, "_share").agg(agg_func(value).alias(output_col))
    final_df = partial_df.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(final_df, [key, "_share"]).drop("_share")
