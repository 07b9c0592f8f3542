"""Command line for the batch jobs. Each command prints its result as JSON."""

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import datetime

from pyspark.sql import SparkSession

from skysieve.jobs import compaction, corrections, generate, publish, replay, retention
from skysieve.jobs.ingest import LineCounts
from skysieve.schema import TABLE_SCHEMAS
from skysieve.session import build_session
from skysieve.sources.store import NotLoadedError, Store
from skysieve.streaming.feed import ingest_new_files

EXIT_BAD_REQUEST = 2
EXIT_NOTHING_PUBLISHED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = options.run(Store(spark, options.data_dir), options)
    except (FileNotFoundError, FileExistsError, NotLoadedError, ValueError) as error:
        print(f"skysieve: {error}", file=sys.stderr)
        return EXIT_BAD_REQUEST
    print(json.dumps(result, indent=2))
    return 0 if result.get("published", True) else EXIT_NOTHING_PUBLISHED


def _generate(store: Store, options: argparse.Namespace) -> dict:
    """Write a reproducible test feed with known faults."""
    path = options.output or f"{store.folder}/raw"
    option_names = ("satellites", "records", "seed", "start", "step_seconds", "as_of")
    feed_options = {name: getattr(options, name) for name in option_names}
    return {
        "lines": generate.generate_feed(store.spark, path, **feed_options),
        "path": path,
    }


def _ingest(store: Store, options: argparse.Namespace) -> dict:
    """Replace the stored table and the Parquet dataset by a feed's valid records."""
    report = publish.ingest_and_publish(
        store.spark, options.path, store.folder, options.as_of
    )
    return asdict(report) | {"anomalies": report.anomalies}


def _ingest_files(store: Store, options: argparse.Namespace) -> dict:
    """Like ingest, but for exactly the named plain files; missing ones are reported."""
    report_df = publish.ingest_listed_files(
        store.spark, options.paths, store.folder, options.as_of
    )
    count_columns = [field.name for field in fields(LineCounts)]
    line_counts = dict(
        zip(count_columns, report_df.groupBy().sum(*count_columns).fillna(0).first())
    )
    missing_paths = sorted(row.path for row in report_df.filter("NOT found").collect())
    return {
        "lines": line_counts,
        "published": line_counts["valid"] > 0,
        "missing": missing_paths,
    }


def _ingest_new(store: Store, options: argparse.Namespace) -> dict:
    """Add the events of files that have not been loaded yet."""
    ingest_new_files(store.spark, options.path, store.folder, options.as_of)
    return _status(store, options)


def _analyze(store: Store, options: argparse.Namespace) -> dict:
    """Summarise the stored records per satellite."""
    summary_df = publish.analyze(store.spark, store.folder, options.satellite)
    return {"fleet": [row.asDict() for row in summary_df.toLocalIterator()]}


def _status(store: Store, options: argparse.Namespace) -> dict:
    """Count the stored records."""
    return {"table": store.telemetry.path, "rows": store.telemetry.read().count()}


def _recover(store: Store, options: argparse.Namespace) -> dict:
    """Finish a load that was stopped."""
    publish.finish_load(store)
    return _status(store, options)


def _correct(store: Store, options: argparse.Namespace) -> dict:
    """Apply a Parquet table of corrections and update the daily summary."""
    corrections_df = store.spark.read.schema(TABLE_SCHEMAS["corrections"]).parquet(
        options.path
    )
    if corrections.get_summary_version_lag(store) != 0:
        corrections.build_daily_summary(store)
    changed_events_df = corrections.apply_corrections(
        store, corrections_df, options.as_of
    )
    corrections.refresh_daily_summary(store, changed_events_df)
    return {"corrected_events": changed_events_df.count()}


def _replay(store: Store, options: argparse.Namespace) -> dict:
    """Repair quarantined lines and admit those that then pass."""
    outcomes_df = replay.replay_quarantine(store, options.as_of)
    return dict(sorted(outcomes_df.groupBy("outcome").count().collect()))


def _archive(store: Store, options: argparse.Namespace) -> dict:
    """Move old records into the hourly archive."""
    return {"archived_days": retention.archive_old_records(store, options.keep_days)}


def _compact(store: Store, options: argparse.Namespace) -> dict:
    """Merge the stored table's small files into few, in order of time."""
    return asdict(compaction.compact_records(store.telemetry)) | _status(store, options)


def _parser() -> argparse.ArgumentParser:
    path_argument = {"path": {"help": "file, folder or glob to read"}}
    commands = {
        "generate": (
            _generate,
            {
                "--satellites": {"type": int, "default": 3},
                "--records": {"type": int, "default": 1_000},
                "--seed": {"type": int, "default": 42},
                "--start": {
                    "type": datetime.fromisoformat,
                    "help": "time of the first records",
                },
                "--step-seconds": {
                    "type": float,
                    "help": "default: 60, or less to end in time",
                },
                "--output": {
                    "help": "folder to write (default: raw in the data folder)"
                },
            },
        ),
        "ingest": (_ingest, path_argument),
        "ingest-files": (
            _ingest_files,
            {"paths": {"nargs": "+", "help": "literal file paths"}},
        ),
        "ingest-new": (_ingest_new, path_argument),
        "analyze": (_analyze, {"--satellite": {"help": "show only this id"}}),
        "status": (_status, {}),
        "recover": (_recover, {}),
        "correct": (_correct, path_argument),
        "replay": (_replay, {}),
        "archive": (_archive, {"--keep-days": {"type": int, "default": 7}}),
        "compact": (_compact, {}),
    }
    parser = argparse.ArgumentParser("skysieve", description=__doc__)
    parser.add_argument(
        "--data-dir", default="data", help="folder or URI of the stored tables"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="latest accepted time (default: now)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in arguments.items():
            subparser.add_argument(flag, **kwargs)
    return parser
