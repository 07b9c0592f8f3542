"""Builders and helpers for small test corpora. All text is synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skysieve.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n",
        "  two  spaces   ",
        "a",
        "a",
        "tab\tand\r\nbreaks\n\n\n x",
        "\0nul\0",
    ],
    *[
        "<s>in</s> <unk> <0x41>",
        "x<|endoftext|>y  <|endoftext|>",
        "▁lead ▁ ▁▁",
        "\ufeffmark\ufffd",
    ],
    *[
        "日本語のテキスト、句読点。",
        "🛰️ \U000e0100 𝔘",
        "it's THEY'RE o'clock'",
        "12345 3.14, -7e3!",
    ],
    *[
        "é\u00a0 \u2003 \x85 \x1c x",
        " " * 777,
        "a" * 5_001,
        "-=" * 900,
        "long words, " * 30_000,
    ],
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("clutter") for name in [*column_names.split(), "a.b"]}
    )


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi ren tu sha vo pel di"
) -> str:
    """Generate sentences of random pseudo-words."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([*[""] * 8, ",", "."]) for word in words)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect rows, or the selected columns, into a Counter for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sql_row_counts(query: str, data_dir: str) -> Counter:
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return a Counter of its rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(conn.sql(query).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
