"""Tests for parsing semi-structured JSON. All payloads are synthetic, and many are intentionally malformed."""

import json
from datetime import datetime

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from gaugeworks.operators.documents import explode_members, with_path_values
from gaugeworks.operators.records import (
    SENSOR_FIELDS,
    TAG_FIELDS,
    explode_record_members,
    explode_records,
)
from gaugeworks.operators.subscriptions import explode_subscriptions, unreadable_files
from gaugeworks.operators.validation import validate_tag_messages
from gaugeworks.sources.dataset import create_local_df
from gaugeworks.sources.files import list_empty_documents, read_documents
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows

INVALID_JSON_PAYLOADS = [
    '{"NodeId": "a"} x',
    '{"NodeId": "a"}{}',
    '{"NodeId": "a"}, {}',
    '{"NodeId": "a"}]',
    '[{"NodeId": "a"},]',
    "{'NodeId': 'a'}",
    '{"NodeId": NaN}',
    '{"NodeId": 01}',
    '{"NodeId": "a\tb"}',
    '{"NodeId": "a"} // note',
    "\x0c{}",
]
JSON_LITERALS = [
    "1.50",
    "1e3",
    "-0",
    "0",
    "12345678901234567890123",
    "1e999",
    "true",
    "null",
    "{}",
    "[1]",
    '"{}"',
    '"7"',
    '"-x"',
    '"Infinity"',
    '""',
    r'"a\"1\\"',
    r'"\u00e9\ud83d\ude00"',
    '" 1"',
    '"1\\n"',
    '"+1"',
    '"1."',
    '"0x10"',
    '"1d"',
    '"1E-2"',
]
TIMESTAMPS = [
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.9999999Z",
    "2024-01-01T00:10:00+23:59",
    "2024-12-31T23:00:00.5-03:30",
    "1969-12-31T23:59:59.5Z",
    "2024-02-29T00:00:00Z",
    "2023-02-29T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:00:60Z",
    "2024-01-01T00:00Z",
    "2024-01-01 00:00:00",
    "2024-01-01T00:00:00+0200",
    "2024-01-01T00:00:00+24:00",
    "2024-01-01T00:00:00.Z",
    "2024-01-01T00:00:00Z\n",
    "0000-01-01T00:00:00Z",
    "2024-01-01",
]


def make_messages_df(spark, payloads):
    return create_local_df(
        spark, enumerate(payloads), "message_id bigint, payload string"
    )


def assert_matches_python_parser(spark, payloads, fields):
    expected = [
        (message_id, *record.values())
        for message_id, payload in enumerate(payloads)
        for record in brute_force.parse_records(payload, fields)
    ]
    assert_same_rows(
        explode_records(make_messages_df(spark, payloads), fields),
        expected,
        tolerance=0,
    )


def test_sensor_record_is_flattened(spark):
    payload = """{"timeCreated": "2024-01-01T00:00:00.1234567Z", "unknown": [1],
        "machine": {"temperature": 61.5, "pressure": "4.2"}, "ambient": {"humidity": 25}}"""
    records_df = explode_records(make_messages_df(spark, [payload]), SENSOR_FIELDS)
    assert collect_rows(records_df) == [
        (0, 0, datetime(2024, 1, 1, 0, 0, 0, 123456), 61.5, 4.2, None, 25.0)
    ]


def test_handles_edge_case_literals_duplicate_keys_and_trailing_text(spark):
    literal_payloads = [
        f'{{"NodeId": {literal}, "DisplayName": "d", "Value": {{"Value": {literal}}}}}'
        for literal in JSON_LITERALS
    ]
    timestamp_payloads = [
        json.dumps({"Value": {"SourceTimestamp": timestamp}})
        for timestamp in TIMESTAMPS
    ]
    duplicate_key_payload = """{"NodeId": "a", "NodeId": 2.50,
        "Value": {"Value": 1}, "Value": {"SourceTimestamp": "2024-01-01T00:00:00"}}"""
    large_payload = json.dumps({"Note": 'x"1 ' * 30_000, "NodeId": 1.5})
    payloads = [
        *INVALID_JSON_PAYLOADS,
        *literal_payloads,
        *timestamp_payloads,
        duplicate_key_payload,
        large_payload,
        f" \n[7, {', '.join(literal_payloads)}]\r\n",
    ]
    assert_matches_python_parser(spark, payloads, TAG_FIELDS)


MEMBER_NAMES = st.sampled_from(
    ["NodeId", "nodeId", "ApplicationUri", "Value", "Value", "SourceTimestamp"]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text(max_size=5)
    | st.sampled_from(TIMESTAMPS)
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(MEMBER_NAMES, children),
    max_leaves=12,
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(VALUES, min_size=60, max_size=60))
def test_arbitrary_json_matches_python_parser(spark, values):
    payloads = [json.dumps(value) for value in values]
    assert_matches_python_parser(
        spark, payloads + [payload[:-1] for payload in payloads], TAG_FIELDS
    )


def test_json_paths_extract_scalars_verbatim(spark):
    payloads = [
        '{"a": {"b": 1.50}}',
        '{"a": " x\\n"}',
        '[{"a": true}, 5]',
        '{"a": null}',
        '{"0": 1, "a": [1]}',
        '{"a": 1} x',
    ]
    values_df = with_path_values(
        make_messages_df(spark, payloads),
        "payload",
        {"a": "$.a", "ab": "$.a.b", "first": "$[0].a"},
    )
    null_row = None, None, None
    expected = [
        (None, "1.50", None),
        (" x\n", None, None),
        (None, None, "true"),
        null_row,
        null_row,
        null_row,
    ]
    assert (
        collect_rows(values_df.orderBy("message_id").drop("message_id", "payload"))
        == expected
    )


def test_explode_members_handles_objects_and_arrays(spark):
    payloads = [
        '{"a": 1, "A": "x", "a": {"k": 1, "k": 2}, "": null}',
        "[true, [1, 2]]",
        "7",
        "{}",
        None,
    ]
    assert_same_rows(
        explode_members(make_messages_df(spark, payloads), "payload"),
        [
            (0, "a", "object", None, 1, '{"k":2}'),
            (0, "A", "string", "x", None, '"x"'),
            (0, "", "null", None, None, "null"),
            (1, "0", "boolean", None, None, "true"),
            (1, "1", "array", None, 2, "[1,2]"),
        ],
    )


def test_explode_members_preserves_numbers_not_representable_as_double(spark):
    digits = "1" + "23" * 21
    payloads = [
        '{"a": 1e999, "b": {"c": [-1E-999]}, "d": "1e5"}',
        f"[{digits}, 0.{digits}]",
    ]
    members_df = explode_members(make_messages_df(spark, payloads), "payload").select(
        "member_type", "member_json"
    )
    expected_numbers = [
        ("number", literal) for literal in ("1e999", digits, f"0.{digits}")
    ]
    assert_same_rows(
        members_df,
        [*expected_numbers, ("object", '{"c":[-1E-999]}'), ("string", '"1e5"')],
    )


def test_explode_record_members_flattens_one_level(spark):
    members_df = explode_record_members(
        make_messages_df(
            spark, ['[3, {"a": {"b": {"c": 1}}, "d": [{"e": 1}], "d": 1e3}]']
        )
    )
    assert_same_rows(
        members_df,
        [
            (0, 1, "a", None, "object"),
            (0, 1, "a", "b", "object"),
            (0, 1, "d", None, "number"),
        ],
    )


def test_validation_reports_highest_priority_rejection_reason(spark):
    def make_record(device="d", value=1, timestamp="2024-01-01T00:00:00Z"):
        return {
            "ApplicationUri": device,
            "DisplayName": "t",
            "Value": {"Value": value, "SourceTimestamp": timestamp},
        }

    cases = [
        (make_record(value=False), None),
        ([5, make_record(device=7), make_record(value=True)], None),
        (make_record(value="true"), "bad_value"),
        ([make_record(value=None), make_record(device="  ")], "bad_key"),
        (make_record(device={}), "bad_key"),
        ([make_record(device=None), make_record(timestamp="soon")], "bad_time"),
        ([[make_record()]], "no_record"),
    ]
    expected = [(json.dumps(content), reason) for content, reason in cases]
    expected += [
        (" \t\r\n", "empty"),
        (None, "empty"),
        *((payload, "invalid_json") for payload in INVALID_JSON_PAYLOADS),
    ]
    validated_df = validate_tag_messages(
        make_messages_df(spark, [payload for payload, _ in expected])
    )
    assert_same_rows(validated_df.select("payload", "reason"), expected)


@pytest.fixture
def subscription_folder(tmp_path):
    endpoint = {
        "EndpointUrl": "opc.tcp://a:1/",
        "OpcNodes": [{"Id": "n", "OpcPublishingInterval": "0500"}],
    }
    file_contents = {
        "one/nodes + copy.json": json.dumps([endpoint], indent=2),
        "two/marked.json": "\ufeff"
        + json.dumps([endpoint | {"OpcNodes": [{"OpcPublishingInterval": 500.0}]}]),
        "empty.json": "",
        "cut.json": "[{",
        "object.json": json.dumps(endpoint),
        "notes.txt": "not a subscription file",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    return tmp_path


def test_parses_subscriptions_and_reports_unreadable_files(spark, subscription_folder):
    files_df = read_documents(spark, subscription_folder)
    assert "Join" not in files_df._jdf.queryExecution().executedPlan().toString()
    files_df = files_df.union(list_empty_documents(spark, subscription_folder))
    files_df = files_df.selectExpr(
        "substring_index(file_path, '/', -1) AS name", "file_text"
    )
    nodes_df = explode_subscriptions(files_df).select("name", "node_id", "interval_ms")
    assert_same_rows(
        nodes_df, [("nodes + copy.json", "n", 500), ("marked.json", None, None)]
    )
    expected_problems = [
        ("empty.json", "empty"),
        ("cut.json", "invalid_json"),
        ("object.json", "not_an_array"),
    ]
    assert_same_rows(
        unreadable_files(files_df).select("name", "problem"), expected_problems
    )
