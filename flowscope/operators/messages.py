"""The live feed's message format: ``#`` followed by eleven unquoted, comma-separated fields.

A message is rejected with the first reason that applies:

* ``unframed``: its payload is null or does not start with ``#``;
* ``malformed``: a field is missing, or an integer field cannot be parsed as a 64-bit integer;
* ``out_of_range``: an integer does not fit in 32 bits.

All other messages are valid. Repeated leading ``#`` markers and extra fields are ignored.
"""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.functions.parsing import all_fit_int32, parse_padded_bigint
from flowscope.operators.ordering import with_running_match_count
from flowscope.schema import FIELDS, INTEGER_FIELDS
from flowscope.sources.scratch import checkpoint

IS_VALID = "reason IS NULL"
IS_REJECTED = "reason IS NOT NULL"

_HAS_START_MARKER = "startswith(payload, '#')"
_RECORD_TEXT = "trim(LEADING '#' FROM payload)"
_IS_WELL_FORMED = not_null(*INTEGER_FIELDS)
_IS_IN_RANGE = all_fit_int32(*INTEGER_FIELDS)


def encode_messages(flows: DataFrame) -> DataFrame:
    """Serialize flows to ``flow_id`` and ``payload``, encoding nulls as empty fields."""
    field_exprs = ", ".join(f"coalesce(string({name}), '')" for name in FIELDS)
    return flows.selectExpr(
        "flow_id", f"concat('#', concat_ws(',', {field_exprs})) AS payload"
    )


def strip_message_markers(messages: DataFrame) -> DataFrame:
    """Keep messages that start with ``#`` and add the text after the markers as ``record``."""
    return messages.filter(_HAS_START_MARKER).selectExpr(
        "*", f"{_RECORD_TEXT} AS record"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Replace ``record`` with its eleven fields. Integers are 64-bit, or null if unparseable.

    The fields are emitted by a generator. This stops Catalyst from pushing later filters below the
    parsing step, where each predicate would split the text again.
    """
    raw_fields = {name: f"get(_parts, {index})" for index, name in enumerate(FIELDS)}
    field_exprs = ", ".join(
        f"{parse_padded_bigint(expr) if name in INTEGER_FIELDS else expr} AS {name}"
        for name, expr in raw_fields.items()
    )
    tokenized = records.selectExpr(
        "*", f"split(record, ',', {len(FIELDS) + 1}) AS _parts"
    )
    return tokenized.selectExpr("*", f"inline(array(struct({field_exprs})))").drop(
        "record", "_parts"
    )


def parse_flows(messages: DataFrame) -> DataFrame:
    """Parse every framed message without validating its fields."""
    return parse_records(strip_message_markers(messages))


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Drop records in which any of the seven integer fields is missing or unparseable."""
    return parsed.filter(_IS_WELL_FORMED)


def filter_counter_range(parsed: DataFrame) -> DataFrame:
    """Keep records whose seven integer fields all fit in 32 bits, and cast those fields to int."""
    columns = [f"int({c}) AS {c}" if c in INTEGER_FIELDS else c for c in parsed.columns]
    return parsed.filter(_IS_IN_RANGE).selectExpr(*columns)


def parse_valid_flows(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their typed fields."""
    return filter_counter_range(parse_flows(messages))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse every message and add a rejection ``reason``, which is null for valid messages."""
    records = messages.selectExpr(
        "*", f"if({_HAS_START_MARKER}, {_RECORD_TEXT}, NULL) AS record"
    )
    reason_expr = f"""CASE WHEN {_HAS_START_MARKER} IS NOT TRUE THEN 'unframed'
                      WHEN NOT ({_IS_WELL_FORMED}) THEN 'malformed'
                      WHEN NOT ({_IS_IN_RANGE}) THEN 'out_of_range' END"""
    return parse_records(records).selectExpr("*", f"{reason_expr} AS reason")


def validate_in_arrival_order(messages: DataFrame, *extra_exprs: str) -> DataFrame:
    """Validate in arrival order and checkpoint ``reason`` and ``extra_exprs`` for row numbering.

    Parsing runs after the sort so that Spark does not also parse while sampling the IDs.
    """
    return checkpoint(
        validate_messages(messages.orderBy("msg_id")).selectExpr("reason", *extra_exprs)
    )


def count_rejections(validated: DataFrame) -> DataFrame:
    """Count rejected messages by reason."""
    return (
        validated.filter(IS_REJECTED)
        .groupBy("reason")
        .agg(*aliased_exprs(message_count="count(*)"))
    )


def number_messages(messages: DataFrame) -> DataFrame:
    """Number each ``msg_id`` among all messages (``seq``) and among valid messages (``ord``)."""
    valid, rejected = with_running_match_count(
        validate_in_arrival_order(messages, "msg_id"), IS_VALID, "seq", "ord"
    )
    return valid.drop("reason").unionByName(
        rejected.selectExpr("msg_id", "seq", "NULL AS ord")
    )
