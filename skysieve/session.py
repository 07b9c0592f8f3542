"""Spark session configuration and shared storage for intermediate results."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Width of the time blocks that partition a satellite's records; 0 derives it from the data.
BLOCK_SECONDS = "spark.skysieve.blockSeconds"

# Maximum row count for broadcasting a lookup table; larger tables use a salted join.
BROADCAST_ROWS = "spark.skysieve.broadcastRows"

_DEFAULTS = {BLOCK_SECONDS: 0, BROADCAST_ROWS: 500_000}

# Per (session, key): the original value, followed by the values of active `setting` contexts.
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], list] = {}
_CONF_LOCK = threading.Lock()


def build_session(
    app_name: str = "skysieve", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with recommended defaults. The library works in any session."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_tuning_setting(spark: SparkSession, key: str) -> int:
    """Read a tuning setting. These affect how work is partitioned, never the results."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with _CONF_LOCK:
        stack = _ACTIVE_CONF_OVERRIDES.setdefault(
            (spark, key), [spark.conf.get(key, None)]
        )
        spark.conf.set(key, value)
        stack.append(value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            del stack[len(stack) - 1 - stack[::-1].index(value)]
            if len(stack) == 1:
                del _ACTIVE_CONF_OVERRIDES[spark, key]
            if stack[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, stack[-1])


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that
    is removed on process exit. On a cluster, other nodes could not read that directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return sc.getCheckpointDir()


def _local_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="skysieve-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch directory on shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
