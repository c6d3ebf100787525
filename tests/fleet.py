"""Synthetic test data for a small device fleet. Some payloads, files and models are intentionally malformed."""

import json
import math
import os
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gaugeworks import schemas
from tests.stored_models import (
    FLOAT32,
    FLOAT64,
    INT64,
    make_linear_model_bytes,
    make_onnx_sum_graph,
)

MAIN_DEVICE = "urn:OpcPlc:mainline-1"
OTHER_HOSTS = [
    "kühler-2",
    "kuhler-2",
    "pump-3",
    "press-4",
    "kiln-5",
    "lathe-6",
    "mixer-7",
]
DEVICES = (
    [MAIN_DEVICE] * 8
    + [f"urn:OpcPlc:{host}" for host in OTHER_HOSTS]
    + [f" {MAIN_DEVICE}", "", None]
)
TAGS = (
    ["DipData"] * 4
    + ["SpikeData"] * 4
    + ["RandomSignedInt32"] * 3
    + ["AlternatingBoolean", " DipData", "", None]
)
NON_FINITE_VALUES = [None, None, math.nan, math.inf, -math.inf]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "link down",
    "42",
    "null",
    "[]",
    "{}",
    "[1, null]",
    '{"Value": {"Va',
    '{"a": 1} x',
]
EDGE_CASE_NUMBERS = [
    None,
    True,
    "12.5",
    "12,5",
    "NaN",
    "Infinity",
    "",
    [1],
    {"a": 1},
    "-3e2",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2024-02-30T10:00:00Z",
    "2024-03-10 02:30:00",
    "2024-03-10",
    17,
]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, in arrival order."""
    rng = random.Random(7)
    wide_rows = _make_wide_rows(rng)
    return {
        "tag_messages": _messages(rng, 700, _make_tag_record, "tagPublisher"),
        "sensor_messages": _messages(rng, 700, _make_sensor_record, "temp_probe"),
        "hub_routes": [
            ("tags", "/messages/modules/tagPublisher/*", "store"),
            ("probes", "/messages/modules/temp_probe/outputs/*", "store"),
            ("backlog", "/messages/modules/tagPublisher/outputs/backlog", "store"),
            (
                "archive",
                "/messages/modules/tagPublisher/outputs/backlog*",
                "cold/ärchive",
            ),
            ("star inside", "/messages/*/tagPublisher/outputs/live", "nowhere"),
            ("too short", "/messages/modules", "nowhere"),
            ("empty", "", ""),
        ],
        "tag_readings": _make_readings(rng),
        "tag_features": wide_rows,
        "tag_labels": _make_labels(rng, wide_rows),
        "housing_tracts": _make_housing_tracts(rng),
        "device_models": _make_device_models(),
        "housing_models": [
            (1, make_linear_model_bytes({"rm": 3, "tax": -1}), "linear", "linear"),
            (
                2,
                make_onnx_sum_graph(
                    {"rm": FLOAT32, "nox": INT64, "crim": FLOAT64}, batched=True
                ),
                "mixed types",
                "onnx",
            ),
            (
                3,
                make_onnx_sum_graph({"lstat": FLOAT64, "age": FLOAT64}, batched=False),
                "one row at a time",
                "onnx",
            ),
            (
                4,
                make_onnx_sum_graph({"medv": FLOAT64}, batched=True),
                "reads the label",
                "onnx",
            ),
            (5, None, None, "onnx"),
        ],
        "publisher_configs": _make_publisher_configs(rng),
        "version_log": [
            _make_installation(rng, ["1.9", "1.10", "2.0-RC1", "2.0-rc1 "])
            for _ in range(14)
        ]
        * 2,
        "setup_runs": [
            _make_installation(rng, ["1.9 ", "2.0-Rc1", "3.0-b", "3.0-B ", None], 6)
            for _ in range(40)
        ]
        * 2,
    }


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in schemas.TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Atomically write one Parquet file with the schema of ``table``."""
    schema = _arrow_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
    )
    os.replace(temp_path, path)


@cache
def _arrow_schema(table: str) -> pa.Schema:
    columns_ddl = (
        schemas.TABLE_SCHEMAS[table]
        .replace("`", '"')
        .replace("timestamp_ntz", "timestamp")
    )
    return pa.table(
        duckdb.connect().execute(f"CREATE TABLE t ({columns_ddl})").table("t")
    ).schema


def _make_timestamps(
    rng: random.Random, start: datetime, count: int, stretch: int = 1
) -> Iterator[datetime]:
    """Yield ascending timestamps with ties, fractional seconds, and gaps of exactly and just over three minutes."""
    gaps = [0] * 12 + [0.25, 0.75, 1, 5, 5, 30] * 3 + [180, 180.000001, 420]
    for _ in range(count):
        start += timedelta(seconds=stretch * rng.choice(gaps))
        yield start


def _spelled(rng: random.Random, name: str | None) -> str | None:
    return name and rng.choice([name] * 5 + [name.upper(), name.lower(), name + "  "])


def _value(
    rng: random.Random, mean: float, stddev: float, non_finite_rate: float = 0.08
) -> float | None:
    return (
        rng.choice(NON_FINITE_VALUES)
        if rng.random() < non_finite_rate
        else float(f"{rng.gauss(mean, stddev):.4g}")
    )


def _make_signal(rng: random.Random) -> tuple[str | None, str | None, str | None]:
    tag = rng.choice(TAGS)
    node_id = rng.choice([f"ns=2;s={tag}"] * 8 + [f"ns=3;s=Line.{tag}", None])
    return (
        _spelled(rng, node_id),
        _spelled(rng, rng.choice(DEVICES)),
        _spelled(rng, tag),
    )


def _make_readings(rng: random.Random) -> list[tuple]:
    midnights = [datetime(2024, 3, 5), datetime(2024, 3, 6)]
    timestamps = [
        ts
        for midnight in midnights
        for ts in _make_timestamps(rng, midnight - timedelta(hours=2), 500)
    ]
    timestamps = sorted(
        timestamps
        + [
            midnight + timedelta(seconds=s)
            for midnight in midnights
            for s in (-180, -1, 0)
        ]
        * 12
    )
    rows = []
    for ts in timestamps:
        ts = rng.choice(
            [ts] * 40 + [None, ts - timedelta(seconds=90), ts - timedelta(days=1)]
        )
        rows += [
            (ts, *_make_signal(rng), _value(rng, 50, rng.choice([5] * 20 + [300])))
        ] * rng.choice([1] * 15 + [2])
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]


def _make_wide_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            5 * index - 20,
            rng.choice([ts] * 30 + [None, ts - timedelta(days=1)]),
            *_make_signal(rng)[:2],
        )
        + (_value(rng, 120, 30), _value(rng, -5, 20), _value(rng, 0, 1.2e9))
        for index, ts in enumerate(
            _make_timestamps(rng, datetime(2024, 3, 1, 6), 1200, stretch=6)
        )
    ]


def _make_labels(rng: random.Random, wide_rows: Sequence[tuple]) -> list[tuple]:
    labels = [(999_999, 1.0)]
    for row in rng.sample(wide_rows, 1050):
        dip, spike, noise = (
            value if value is not None and math.isfinite(value) else 0
            for value in row[4:]
        )
        labels.append(
            (
                row[0],
                _value(
                    rng,
                    30 + 0.15 * dip - 0.1 * spike + 4e-9 * noise,
                    rng.choice([2] * 30 + [90]),
                ),
            )
        )
    return labels


def _make_housing_tracts(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(400):
        features = {
            name: _value(rng, 3 * i - 12, i + 1, 0.01)
            for i, name in enumerate(schemas.HOUSING_FEATURES)
        }
        features["chas"] = float(rng.random() < 0.1)
        signal = sum(
            v * (i % 5 - 2) / (i + 1)
            for i, v in enumerate(features.values())
            if v and math.isfinite(v)
        )
        rows.append((7 * index - 100, *features.values(), _value(rng, 20 + signal, 1)))
    return rows


def _make_device_models() -> list[tuple]:
    weights = {"random_signed_int32": 8e-9, "dip_data": 0.3, "spike_data": -0.2}
    fleet_model = make_linear_model_bytes(weights, intercept=30.5)
    models = [
        (MAIN_DEVICE, make_onnx_sum_graph({"dip_data": FLOAT64}, batched=True), "onnx"),
        (MAIN_DEVICE, fleet_model, "linear"),
        (
            MAIN_DEVICE.upper() + " ",
            make_linear_model_bytes({"spike_data": -0.2, "dip_data": 0.6}),
            "linear",
        ),
        ("urn:OpcPlc:kühler-2", fleet_model, "linear"),
        ("urn:OpcPlc:kühler-2", fleet_model, "linear"),
        (
            "URN:OPCPLC:KÜHLER-2",
            make_onnx_sum_graph(
                {"spike_data": INT64, "dip_data": FLOAT32}, batched=False
            ),
            "onnx",
        ),
        ("urn:OpcPlc:pump-3", fleet_model, "linear"),
        (
            "urn:OpcPlc:pump-3",
            make_linear_model_bytes(weights, scales=[1, 0, 1]),
            "linear",
        ),
        (
            "urn:OpcPlc:press-4",
            make_onnx_sum_graph({"dip_data": FLOAT64}, batched=True, offset=0.5),
            "onnx",
        ),
        ("urn:OpcPlc:kiln-5", fleet_model, "onnx"),
        ("urn:OpcPlc:lathe-6", make_linear_model_bytes({"dip_data": 9}), "linear"),
        ("urn:OpcPlc:lathe-6", fleet_model, "linear"),
        ("", fleet_model, "linear"),
        (None, fleet_model, "linear"),
        ("urn:OpcPlc:gone", fleet_model[:40], "linear"),
        ("urn:OpcPlc:gone", b"\xff\xfe", "linear"),
        ("urn:OpcPlc:gone", None, "linear"),
        ("urn:OpcPlc:gone", fleet_model, None),
        (
            "urn:OpcPlc:gone",
            make_onnx_sum_graph({"motor_current": FLOAT64}, batched=True),
            "onnx",
        ),
    ]
    return [
        (2 * index + 1, data, f"Model {index}", uri, model_format)
        for index, (uri, data, model_format) in enumerate(models)
    ]


def _make_iso_timestamp(rng: random.Random, arrival: datetime) -> object:
    ts = arrival - timedelta(
        seconds=rng.choice([0.5] * 12 + [0, -20, 181, 600, -600, 600.001, 9000])
    )
    with_utc_offsets = [
        (ts + timedelta(hours=2)).isoformat() + "+02:00",
        (ts - timedelta(hours=3.5)).isoformat() + "-03:30",
    ]
    high_precision = ts.isoformat(timespec="microseconds") + "9Z"
    return rng.choice(
        [ts.isoformat() + "Z", ts.isoformat(), high_precision, *with_utc_offsets] * 14
        + EDGE_CASE_TIMESTAMPS
    )


def _make_number(rng: random.Random, mean: float) -> object:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.08
        else _value(rng, mean, 4, 0)
    )


def _make_tag_record(rng: random.Random, arrival: datetime) -> dict:
    node_id, device, tag = _make_signal(rng)
    value = {
        "Value": _make_number(rng, 50),
        "SourceTimestamp": _make_iso_timestamp(rng, arrival),
    }
    value |= rng.choice([{}] * 8 + [{"Status": 'Go"od'}, {"Status": {"Code": 64}}])
    record = {
        "NodeId": rng.choice([node_id] * 20 + [2258, True, ["x"]]),
        "ApplicationUri": device,
        "DisplayName": tag,
    }
    return (
        record
        | {"Value": rng.choice([value] * 30 + [17.5, None])}
        | rng.choice([{}] * 9 + [{"displayName": "x"}])
    )


def _make_sensor_record(rng: random.Random, arrival: datetime) -> dict:
    machine = rng.choice(
        [{"temperature": _make_number(rng, 60), "pressure": _make_number(rng, 5)}] * 30
        + ["offline", {}]
    )
    ambient = {"temperature": _make_number(rng, 21), "humidity": _make_number(rng, 30)}
    extra_fields = rng.choice([{}] * 9 + [{"note": 'door "B"\t温度\\'}])
    return {
        "machine": machine,
        "ambient": ambient,
        "timeCreated": _make_iso_timestamp(rng, arrival),
    } | extra_fields


def _messages(rng: random.Random, count: int, make_record, module: str) -> list[tuple]:
    """Generate message deliveries spanning New York's spring-forward DST gap."""
    rows = []
    origins = [
        f"/messages/modules/{module}/outputs/{output}"
        for output in ("live", "live", "backlog", "backlog2")
    ]
    for index, arrival in enumerate(
        _make_timestamps(rng, datetime(2024, 3, 9, 23), count)
    ):
        record_1, record_2, record_3 = (make_record(rng, arrival) for _ in range(3))
        content = rng.choice(
            [record_1] * 6
            + [
                [record_1, record_2, record_3],
                [7, record_1, None, [record_2], record_3],
            ]
        )
        payload = json.dumps(
            content,
            indent=rng.choice([None] * 5 + [2]),
            ensure_ascii=rng.random() < 0.5,
        )
        payload = rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.07 else payload
        origin = rng.choice(
            origins * 3
            + [
                None,
                "",
                origins[0].upper(),
                "/messages/modules/tempXprobe/outputs/live",
            ]
        )
        rows += [
            (index + 1, arrival, rng.choice([1, 1, 1, 2, 3, 4]), origin, payload)
        ] * rng.choice([1] * 8 + [2, 3])
    return rows


def _make_publisher_configs(rng: random.Random) -> list[tuple]:
    def make_node() -> object:
        entry = {"Id": _make_signal(rng)[0], "DisplayName": rng.choice([*TAGS, 5])}
        interval = rng.choice(
            [5000, 60000, "30000", 0, -5, "fast", "-5", 2.5, True, None]
        )
        return rng.choice(
            [entry | {"OpcPublishingInterval": interval}] * 8 + [entry, {"Id": 5}, 7]
        )

    def make_endpoint(host: str) -> dict:
        url = rng.choice(
            [f"opc.tcp://{host.title()}:4840/"] * 4
            + [f"opc.tcp://{host}/a:b", f"http://{host}", None]
        )
        return {
            "EndpointUrl": url,
            "UseSecurity": rng.choice([True, False, "true"]),
            "OpcNodes": [make_node() for _ in range(6)],
        }

    hosts = ["mainline-1", "mainline-1", "silent-9", *OTHER_HOSTS[:5]]
    configs = [
        json.dumps(
            [make_endpoint(host), None, {"OpcNodes": {}}, make_endpoint(host)], indent=2
        )
        for host in hosts
    ]
    configs += [
        configs[0],
        configs[1].replace("\n", "\r\n"),
        configs[2][:90],
        json.dumps(make_endpoint("x")),
        "",
        None,
    ]
    return [
        (f"gateway-{index}/nodes.json", index, config)
        for index, config in enumerate(configs)
    ]


def _make_installation(
    rng: random.Random, versions: Sequence[str | None], num_gateways: int = 3
) -> tuple:
    return (
        rng.randint(1, num_gateways),
        rng.choice(versions),
        datetime(2024, 3, 10, rng.randint(0, 3)),
    )
