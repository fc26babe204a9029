"""Builders for small fleet test datasets. All readings and text are synthetic."""

import math
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.blocks import BLOCK_CYCLES, REGION_CYCLES
from fleetlife.schema import CHANNELS, DELIVERIES_SCHEMA, FLAT_SENSORS
from fleetlife.sources.scratch import create_literal_table

START = datetime(2025, 1, 1, 23, tzinfo=UTC)

_MODEL_TABLES = ("saved_scaler", "saved_forest")
_DATA_TABLES = (
    "failure_cycles",
    "failure_events",
    "service_cycles",
    "service_truth",
    "forecast_log",
    "telemetry_lines",
    "rul_texts",
)

# Histories that are short, cross a block boundary, or leave whole blocks and regions empty.
_EDGE_CASE_TIMES = [
    [3],
    [1, 2, 3, 4],
    [1, 2, 3, 4, 5],
    list(range(BLOCK_CYCLES - 20, BLOCK_CYCLES + 20)),
    [step * BLOCK_CYCLES * 3 for step in range(1, 25)],
    [
        region * REGION_CYCLES + offset
        for region in range(1, 12)
        for offset in (-1, 0, 5 * BLOCK_CYCLES)
    ],
]

# Synthetic lines that are deliberately malformed.
_MALFORMED_LINES = [
    "",
    " \t\r",
    "unit time op1",
    "7",
    "-3 1 0.5",
    "7.5 1",
    "1234567890123456789 1",
    "1 2 ERR",
    "1 2 inf",
    "1 2 47,25",
    "1 2 12.5d",
    "1 2 \uff14\uff12",
    "1 2 -nan",
    "1 2 .",
    "1 2 1e",
    "1 2 3\u2028",
    "1 2 3\x0b4",
    "1 2" + " 0" * 25,
]
_EDGE_CASE_LINES = [
    "90 1",
    "\t0090  2 nAn 1e999 -1e999 .5 5. +1E-3\r4 ",
    "123456789012345678 1 0",
]


def make_log(spark: SparkSession, **series: list) -> DataFrame:
    """Build a delivery log for unit 1 from per-channel readings. Other channels default to 1.0."""
    cycles = [
        dict(zip(series, values, strict=True))
        for values in zip(*series.values(), strict=True)
    ]
    rows = [
        (time, 1, time, *[readings.get(channel, 1.0) for channel in CHANNELS], START)
        for time, readings in enumerate(cycles, 1)
    ]
    return create_literal_table(spark, rows, DELIVERIES_SCHEMA)


def write_text_files(folder: Path, data_dir: str) -> str:
    """Export a fleet's `telemetry_lines` and `rul_texts` tables as raw text files."""
    folder.mkdir(exist_ok=True)
    lines = (
        pq.read_table(f"{data_dir}/telemetry_lines.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    for (kind, source), file_lines in lines.groupby(["kind", "source"]):
        (folder / f"{kind}_{source}.txt").write_bytes(
            "".join(file_lines["line"] + "\n").encode()
        )
    for file_lines in pq.read_table(f"{data_dir}/rul_texts.parquet").to_pylist():
        (folder / f"RUL_{file_lines['source']}.txt").write_bytes(
            file_lines["content"].encode()
        )
    return str(folder)


def write_empty_fleet(folder: Path, template_dir: str) -> str:
    """Write a fleet with empty data tables and the deployed model from `template_dir`."""
    return _write_fleet(folder, template_dir, dict.fromkeys(_DATA_TABLES, []))


def write_edge_case_fleet(folder: Path, template_dir: str) -> str:
    """Write a fleet with every kind of data quality issue.

    The data is also skewed: one unit holds over a third of the service rows.
    """
    builder = _FleetBuilder(template_dir)
    histories = [list(range(1, builder.random.randint(25, 60))) for _ in range(16)]
    skewed_history = [run * 7000 + cycle for run in range(12) for cycle in range(1, 41)]
    failures = builder.deliveries(dict(enumerate(histories + _EDGE_CASE_TIMES[:4], 1)))
    service = builder.deliveries(
        dict(enumerate([*histories[:8], *_EDGE_CASE_TIMES, skewed_history], 15))
    )
    tables = {
        "failure_cycles": failures,
        "failure_events": [
            {
                "unit": unit,
                "failed_at": START + timedelta(days=3 * (unit - 3)),
                "closed_at": START + timedelta(days=3 * unit) if unit % 4 else None,
            }
            for unit in (*range(2, 21), 5, 999)
        ],
        "service_cycles": service,
        "service_truth": [
            {"unit": unit, "final_rul": None if unit == 16 else unit % 7}
            for unit in (*range(15, 27), 999)
        ],
        "forecast_log": builder.forecasts(failures),
        "telemetry_lines": [
            line
            for source in ("A", "a", "B 1+%/x", "007", "", "_\u00e9:* ")
            for kind in ("train", "test")
            for line in builder.lines(
                source, kind, dict(enumerate(histories[:3] + _EDGE_CASE_TIMES[:5], 1))
            )
        ]
        + [{"source": "junk", "kind": "test", "line_no": 1, "line": "?"}],
        "rul_texts": [
            {"source": "A", "content": "12 \r\n\n 007\t\n?\n12.5\n-1\n3\n4\n5\n6"},
            {"source": "007", "content": "1\n2\n"},
            {"source": "b 1+%/x", "content": "9\n"},
            {"source": "void", "content": ""},
        ],
    }
    return _write_fleet(folder, template_dir, tables)


class _FleetBuilder:
    def __init__(self, template_dir: str):
        self.random = random.Random(7)
        scaler_rows = pq.read_table(f"{template_dir}/saved_scaler.parquet").to_pylist()
        self._scaler = {row["channel"]: row for row in scaler_rows}

    def cycles(self, histories: dict[int, list[int]]) -> list[dict]:
        rows = []
        for unit, times in histories.items():
            for index, time in enumerate(times):
                wear = 3 * (index / len(times)) ** 2 - 1
                row = {"unit": unit, "time": time} | {
                    c: self._reading(c, wear) for c in CHANNELS
                }
                if unit % 3 == 2 and 12 <= index < 20 + unit * 6:
                    row["s7"] = self._scaler["s7"]["mean"]
                rows.append(row)
        return rows

    def deliveries(self, histories: dict[int, list[int]]) -> list[dict]:
        rows = self.cycles(histories)
        self.random.shuffle(rows)
        for bad_value in (None, math.nan, math.inf, -math.inf, 9999.0) * 4:
            rows.append(
                self.random.choice(rows)
                | {self.random.choice(("op1", "s2", "s7", "s21")): bad_value}
            )
        rows += [
            rows[0] | {"s1": None},
            rows[1] | {"unit": None},
            rows[2] | {"time": None},
        ]
        rows = [
            row
            | {
                "reading_id": index,
                "received_at": START + timedelta(hours=index // 2 * 3),
            }
            for index, row in enumerate(rows)
        ]
        return rows + self.random.choices(rows, k=30) + [rows[5]] * 200

    def forecasts(self, failures: list[dict]) -> list[dict]:
        keys = list(dict.fromkeys((row["unit"], row["time"]) for row in failures))
        rows = [
            (model, unit, time, self.random.uniform(-5, 70))
            for model in ("m", "M", "x/1=2", "", "\u00e9:* ")
            for unit, time in self.random.sample(keys, 400)
            + [(5000, 1), (1, 5000), (None, 1)]
        ]
        rows += [
            (*self.random.choice(rows)[:3], value)
            for value in (None, math.nan, -math.inf, 30.0) * 5
        ]
        rows += [("single", 17, 3, 2.0), ("exact", 17, 3, 0.0), ("exact", 18, 4, 0.0)]
        rows += [
            ("offset", 18, 4, 1.0),
            ("offset", 19, 5, 1.0),
            ("unusable", 1, 1, None),
        ]
        columns = ("model", "unit", "time", "predicted_rul")
        records = [
            dict(
                zip(columns, row),
                forecast_id=index,
                scored_at=START + timedelta(hours=index),
            )
            for index, row in enumerate(rows)
        ]
        return records + self.random.choices(records, k=30)

    def lines(
        self, source: str, kind: str, histories: dict[int, list[int]]
    ) -> list[dict]:
        rows = self.cycles(histories)
        rows += [rows[10] | {"s2": "NaN"}, rows[30] | {"s3": rows[31]["s3"]}, rows[40]]
        texts = [" ".join(map(str, row.values())) for row in rows]
        for text in _MALFORMED_LINES + _EDGE_CASE_LINES[: 3 if kind == "test" else 1]:
            texts.insert(self.random.randrange(len(texts)), text)
        lines = [
            {"source": source, "kind": kind, "line_no": line_no, "line": text}
            for line_no, text in enumerate(texts, 1)
        ]
        return self.random.sample(lines, len(lines))

    def _reading(self, channel: str, wear: float) -> float:
        z_score = (
            0 if channel in (*FLAT_SENSORS, "op3") else wear + self.random.gauss(0, 0.4)
        )
        return self._scaler[channel]["mean"] + z_score * self._scaler[channel]["scale"]


def _write_fleet(folder: Path, template_dir: str, tables: dict[str, list[dict]]) -> str:
    for name in _MODEL_TABLES:
        shutil.copyfile(f"{template_dir}/{name}.parquet", folder / f"{name}.parquet")
    for name, rows in tables.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
