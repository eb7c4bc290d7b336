"""Tests for message validation, parsing and reassembly. The malformed messages are synthetic."""

from unittest.mock import Mock

from flowscope.operators import reassembly
from flowscope.operators.messages import (
    encode_messages,
    validate_messages,
    parse_valid_flows,
)
from flowscope.operators.reassembly import reassemble_messages
from flowscope.schema import FIELDS
from tests.builders import make_dataframe, make_message, make_edge_case_flows
from tests.checks import assert_rows

EXPECTED_REJECT_REASONS = {
    "#1,2,A,B,6,p,q,3,4,5,6": None,
    "###1,2,A,B,6,p,q,3,4,5,6": None,
    "#1,2,A,B,6,p,q,3,4,5,6,z": None,
    "#1,2,,,6,,, 3 ,+4,005,6\r\n": None,
    "#1,2,A,B,6,p,q,2147483647,-2147483648,5,6": None,
    None: "unframed",
    "": "unframed",
    " #1,2,A,B,6,p,q,3,4,5,6": "unframed",
    "#": "malformed",
    "#1,2,A,B": "malformed",
    "#1,2,A,B,6,p,q,1.0,4,5,6": "malformed",
    "#1,2,A,B,6,p,q,,4,5,2147483648": "malformed",
    "#1,2,A,B,6,p,q,3,4,5,9223372036854775808": "malformed",
    "#1,2,A,B,6,p,q,3,4,5,6#1,2,A,B,6,p,q,3,4,5,6": "malformed",
    "#1,2,A,B,6,p,q,3,4,2147483648,6": "out_of_range",
    "#-2147483649,2,A,B,6,p,q,3,4,5,6": "out_of_range",
}


def test_validation_assigns_first_matching_reject_reason(spark):
    messages = make_dataframe(
        spark,
        "flow_messages",
        [make_message(*item) for item in enumerate(EXPECTED_REJECT_REASONS)],
    )
    assert_rows(
        validate_messages(messages).select("payload", "reason"),
        EXPECTED_REJECT_REASONS.items(),
    )


def test_encode_parse_round_trip(spark):
    encodable_flows = [
        flow
        for flow in make_edge_case_flows(300)
        if all(flow[name] is not None and "," not in str(flow[name]) for name in FIELDS)
    ]
    flows = make_dataframe(spark, "flows", encodable_flows)
    parsed = parse_valid_flows(encode_messages(flows)).drop("payload")
    assert parsed.dtypes == flows.dtypes
    assert_rows(parsed, flows.collect())


def test_records_are_reassembled_per_connection(spark, as_on_a_cluster):
    fragments = [
        (1, "lost,start#1,2,A,B,6,p,q,3,4,5,6#bad##2,2,C"),
        (2, "9,D,6,p,q,3,4,5,6"),
        (1, None),
        *((1, char) for char in "CC,D,6,p,q,3,4,5,"),
        (2, "#3,2,E,F,6,p,q,3,4,5,6,"),
        (1, "78#"),
        *[(2, "extra,")] * 40,
        (1, "#4,2,G,H,6,p,q,3,4,5,9"),
    ]
    messages = [
        make_message(n, payload, connection_id)
        for n, (connection_id, payload) in enumerate(fragments)
    ]
    records = reassemble_messages(make_dataframe(spark, "flow_messages", messages))
    assert_rows(
        records.select("msg_id", "record_no", "src_device", "dst_bytes"),
        [(0, 1, "A", 6), (0, 3, "CCC", 78), (20, 1, "E", 6), (62, 1, "G", 9)],
    )


def test_reassembly_skips_fragments_that_cannot_complete_a_record(spark, monkeypatch):
    noise = ["log text"] * 300
    connections = [
        ["#1,2,never ends", *noise],
        ["#1,2,A,B,6,p,q,3,", *noise, "4,5,6"],
        ["#1,2,", *["x"] * 20, ",B,6,p,q,3,4,5,", " ", "6,extra", *noise],
    ]
    messages = [
        make_message(1_000 * connection_id + n, payload, connection_id)
        for connection_id, payloads in enumerate(connections)
        for n, payload in enumerate(payloads)
    ]
    parser_spy = Mock(wraps=reassembly.parse_records)
    monkeypatch.setattr(reassembly, "parse_records", parser_spy)
    records = reassemble_messages(make_dataframe(spark, "flow_messages", messages))
    assert_rows(
        records.select("msg_id", "src_device", "dst_bytes"), [(2_000, "x" * 20, 6)]
    )
    assert max(len(row.record) for row in parser_spy.call_args.args[0].collect()) < 60
