"""A small edge-case dataset for tests. All data, including the corrupt text, is synthetic."""

import math
from datetime import UTC, datetime, timedelta
from random import Random

from skysieve.schema import FIELDS, NUMERIC_COLUMNS
from tests.builders import HEALTHY, START, at, line, make_raw_line_rows, record

# Non-ASCII digits form a distinct but equally valid satellite ID.
FULLWIDTH_SATELLITE_ID = "SAT-\uff10\uff14\uff12"

# Readings at and around the validation bounds and the health label and anomaly thresholds.
BOUNDARY_READINGS = {
    "battery_voltage": [0.0, 6.999, 7.0, 7.099, 7.1, 7.399, 7.4, 8.4, 20.0],
    "battery_temperature": [-80.0, -10.01, -10.0, -0.0, 0.0, 45.0, 55.0, 55.01, 120.0],
    "cpu_temperature": [-80.0, 56.0, 74.99, 75.0, 80.0, 85.0, 85.01, 90.0, 90.0, 150.0],
    "attitude_error_deg": [0.0, 4.999, 5.0, 5.001, 180.0],
    "signal_strength_db": [-180.0, -125.01, -125.0, -120.0, -105.01, -105.0, 0.0],
    "latitude": [-90.0, -5.0, -0.0, 85.0, 90.0],
    "longitude": [-180.0, -175.0, 179.9, 180.0],
}

# Seconds between records, at and around the gap thresholds.
BOUNDARY_INTERVALS_SECONDS = [
    1e-6,
    29.999999,
    120,
    120.000001,
    299.999999,
    300,
    300.000001,
    600,
    900,
    1800,
]

INVALID_FIELD_OVERRIDES = [
    {"satellite_id": None},
    {"satellite_id": "sat-001"},
    {"satellite_id": "SAT-001\n"},
    {"timestamp": None},
    {"timestamp": datetime(2026, 1, 1, 0, 0, 0, 1, UTC)},
    {"battery_voltage": None},
    {"latitude": math.nan},
    {"cpu_temperature": math.inf, "longitude": -180.5},
    {"signal_strength_db": 0.1},
    {"operating_mode": ""},
    {"operating_mode": None},
]

TIMESTAMP_CASES = [
    *"2025-03-01T09:00:00+09:00 2025-03-01t00:01z 2025-03-01T00:02-0330".split(),
    *"2025-03-01T00:00:03.1234569999Z 2025-03-01T00:00:00+18:00 2025-03-01T00:00:00+18:01".split(),
    *"2025-03-01T00:00:00+05:60 2025-03-01T00:00:00+09 2025-03-01T24:00:00Z 2025-3-1T0:0Z".split(),
    *"2025-03-01T00:00:60Z 2025-02-29T00:00:00Z 2024-02-29T00:00:00Z 2025-02-30 2025-03-01".split(),
    *"2025-03-01T00:04 2025-03-01T00:05:00.5 2999-01-01T00:00:00 2025-03-01T00:00:00.Z".split(),
    *"2026-01-01T00:00:00Z 2026-01-01T00:00:00.000001Z 2026-01-01T00:00:00.0000009Z".split(),
    *"0000-12-31T00:00:00Z 0001-01-02T00:00:00Z 1582-10-10T00:00:00Z 9999-12-31T23:59:59Z".split(),
    *"1740787206 1740787207.0000019 1740787208000 1.74e9 -86400.5 2025 NaN".split(),
    *[
        "2025-03-01 00:06:00Z",
        " 2025-03-01T00:00:00Z",
        "2025-03-01T00:00:00 Asia/Tokyo",
        "",
    ],
    *["2025-03-01T00:00:00Z\n", "\uff12025-03-01T00:00:00Z"],
    *[
        1740787209,
        1740787210.25,
        1740787211500,
        0,
        -1,
        20_000_000_000,
        20_000_000_001,
        1e300,
    ],
    *[True, None, [], {}],
]

NUMERIC_LITERAL_CASES = [
    *'7 7.80 78e-1 0.78E+1 -0 -0.0 1e999 true false null [7.8] {"v":7.8} 20 20.000001'.split(),
    *'"7.8" "+7.8" "7." ".5" "78E-1" "1e999" "" "7,8" "7.8f" "7d" "0x1p3" "1_0" "NaN"'.split(),
    *'"Infinity" "true" "\\uff17" "\\u00a07.8\\t" NaN Infinity 07 +7 .5 7. 0x7'.split(),
    "7.123456789012345678901234567890123456789012",
]


def make_edge_case_lines() -> list[str]:
    """Return raw lines that each exercise a different record validation edge case."""
    valid_line = line(1)
    lines = [
        "",
        " \t",
        "\u00a0\u3000\x1c\r",
        f"\u2003{valid_line}\x1f\r",
        f"\u200b{valid_line}",
    ]
    lines += [
        valid_line[:-1],
        valid_line[:40],
        valid_line * 2,
        f"{valid_line},{valid_line}",
        f"{valid_line} x",
        f"{valid_line}}}",
    ]
    lines += [
        f"{valid_line}]}}",
        f'{valid_line},{{"seal":"0"}}]}}',
        f"{valid_line[:-1]},}}",
        f"/**/{valid_line}",
    ]
    lines += [
        valid_line.replace('"', "'"),
        valid_line.replace("NOMINAL", "NOM\tINAL"),
        '{"a":"\\x"}',
    ]
    lines += [
        "null",
        "7",
        "true",
        '"{}"',
        "[]",
        f"[{valid_line}]",
        "[1,]",
        "1,2",
        "nul",
        "{}",
        "{",
    ]
    lines += [line(2).replace(",", " ,\t").replace('":', '" : ')]
    lines += [
        line(3).replace("latitude", "l\\u0061titude"),
        line(4).replace("lat", "Lat"),
    ]
    lines += [f'{{"latitude":999,{line(5)[1:]}', f'{line(6)[:-1]},"latitude":999}}']
    lines += [
        f'{{"latitude":{{"a":1,"a":2}},{line(7)[1:]}',
        f'{line(8)[:-1]},"z":1,"z":"s"}}',
    ]
    lines += [
        line(9, zeta=1, alpha=None),
        line(10, **{"": [{"a": 1}]}),
        line(11, é="x" * 40_000),
    ]
    lines += [
        line(12, satellite_id=invalid_id, latitude=91)
        for invalid_id in (42, None, "SAT-1", "SAT-0011")
    ]
    lines += [
        line(13, satellite_id=id_variant)
        for id_variant in ("SAT-001\n", " sat-002", "ſAT-001", FULLWIDTH_SATELLITE_ID)
    ]
    lines += [
        line(14, operating_mode=invalid_mode)
        for invalid_mode in (None, 1, "safe ", "Safe", "ſafe", "IDLE")
    ]
    lines += [line(timestamp=timestamp) for timestamp in TIMESTAMP_CASES]
    lines += [
        line(100 + index, battery_voltage="@").replace('"@"', literal)
        for index, literal in enumerate(NUMERIC_LITERAL_CASES)
    ]
    for index, field in enumerate(FIELDS):
        lines.append(line(200 + index, without=[field.name]))
        if field.bounds:
            low, high = field.bounds
            for value in (low - 1e-9, low, high, high + 1e-9):
                lines.append(line(300 + index, **{field.name: value}))
    return lines


def make_edge_case_records(rng: Random) -> list[dict]:
    """Return valid records skewed by satellite, with runs spanning midnight and the Unix epoch."""
    day = 86_400
    pre_epoch_offset = -START.timestamp() - 900
    runs = [("SAT-042", start * day - 2_400, 260) for start in (1, 7, 10)]
    runs += [
        (name, start * day - 1_500, 60)
        for name in ("SAT-001", FULLWIDTH_SATELLITE_ID)
        for start in (1, 10)
    ]
    runs += [
        ("SAT-003", day - 600, 40),
        ("SAT-004", pre_epoch_offset, 40),
        ("SAT-005", 12 * day, 1),
    ]
    records = [
        record(11 * day + 1e-6 * i, "SAT-006", battery_voltage=8 - i / 8)
        for i in range(3)
    ]
    records += [record(3 * day + 280 * i, "SAT-007") for i in range(60)]
    for satellite_id, seconds, count in runs:
        overrides, mode = {}, "NOMINAL"
        for _ in range(count):
            noisy_readings = {
                name: HEALTHY[name] + rng.randint(-20, 20) / 200
                for name in NUMERIC_COLUMNS
            }
            if rng.random() < 0.2:
                metrics = rng.sample(list(BOUNDARY_READINGS), rng.randint(0, 4))
                overrides = {
                    name: rng.choice(BOUNDARY_READINGS[name]) for name in metrics
                }
            if rng.random() < 0.15:
                mode = rng.choice(["NOMINAL", "NOMINAL", "SAFE", "MANEUVER"])
            records.append(
                record(
                    seconds,
                    satellite_id,
                    operating_mode=mode,
                    **noisy_readings | overrides,
                )
            )
            seconds += rng.choice(
                BOUNDARY_INTERVALS_SECONDS if rng.random() < 0.15 else [30, 60, 60]
            )
    return records


def make_edge_case_packets(rng: Random, records: list[dict]) -> list[dict]:
    """Return late, early, retransmitted, duplicate and invalid packets, with one hot event key."""
    packets = []
    payloads = records + rng.sample(records, 150) + [records[5]] * 400
    for packet_id, payload in zip(
        rng.sample(range(-50, 5_000), len(payloads)), payloads
    ):
        delay = rng.choice(
            [-30, 0, 60, 60, 61.5, 900, 4_000, 7_200, 7_200.000001, 300_000]
        )
        overrides = rng.choice(
            [{}] * 60 + INVALID_FIELD_OVERRIDES + [{"cpu_temperature": 99.0}] * 4
        )
        envelope = {
            "packet_id": packet_id,
            "station_id": rng.choice(["north", "south", "", None]),
            "received_at": payload["timestamp"] + timedelta(seconds=delay),
        }
        packets.append(envelope | payload | overrides)
    return packets + rng.sample(packets, 60)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = Random(7)
    records = make_edge_case_records(rng)
    events = rng.sample(records, 60) + [record(-86_400 * 3), records[2], records[2]]
    timestamps = sorted(row["timestamp"] for row in rng.sample(records, 40))
    satellite_ids = ["SAT-042"] * 4 + ["SAT-001", "SAT-900"]
    raw_lines = make_edge_case_lines()
    return {
        "telemetry": rng.sample(records, len(records)),
        "packets": make_edge_case_packets(rng, records),
        "raw_lines": [
            *make_raw_line_rows(raw_lines, "b feed+1%20é.jsonl"),
            *make_raw_line_rows(
                [line(**row) for row in records[:70]] + raw_lines[::3], "B.jsonl"
            ),
            *make_raw_line_rows(
                [line(**row | {"latitude": 1.5}) for row in records[60:80]], "c.jsonl"
            ),
            *make_raw_line_rows(["", " "], "blank.jsonl"),
            *make_raw_line_rows(["oops", "oops"], "unlogged.jsonl"),
        ],
        "feed_files": [
            dict(
                source_file=name,
                station_id=station,
                received_at=at(-1),
                declared_lines=line_count,
            )
            for name, station, line_count in [
                ("b feed+1%20é.jsonl", "north", 1),
                ("B.jsonl", None, None),
                ("B.jsonl", None, None),
                ("c.jsonl", "north", 21),
                ("blank.jsonl", "south", 2),
                ("never.jsonl", "south", None),
            ]
        ],
        "corrections": [
            {
                "correction_id": correction_id,
                "issued_at": at(rng.randint(0, 2)),
                "change_type": rng.choice(
                    ["UPSERT"] * 4 + ["DELETE"] * 3 + ["upsert", None]
                ),
                **rng.choice(events),
                "cpu_temperature": rng.choice([20.0, 95.0]),
                **rng.choice([{}] * 20 + INVALID_FIELD_OVERRIDES),
            }
            for correction_id in rng.sample(range(1_000), 150)
        ],
        "reviews": [
            {
                "review_id": review_id,
                **rng.choice(events),
                "reviewed_at": at(rng.randint(0, 2)),
                "is_fault": rng.choice([True, False, None]),
            }
            for review_id in rng.sample(range(1_000), 150)
        ],
        "satellites": [
            dict(
                satellite_id=name,
                bus_model=model,
                orbit_plane=1,
                launched_on=START.date(),
            )
            for name, model in [("SAT-042", "A"), ("SAT-001", None), ("SAT-900", "A")]
        ],
        "threshold_profiles": [
            {
                "profile_id": profile_id,
                "satellite_id": rng.choice(satellite_ids),
                "effective_from": rng.choice(timestamps[::3]),
                "max_cpu_temperature": rng.choice([None, 41.0, 90.0]),
                "min_signal_strength_db": rng.choice([None, -105.0]),
            }
            for profile_id in rng.sample(range(100), 30)
        ],
        "maintenance_windows": [
            {
                "window_id": window_id,
                "satellite_id": rng.choice(satellite_ids),
                "starts_at": rng.choice(timestamps),
                "ends_at": rng.choice(
                    [*timestamps, None, datetime(9999, 12, 31, tzinfo=UTC)]
                ),
            }
            for window_id in rng.sample(range(200), 90)
        ],
    }
