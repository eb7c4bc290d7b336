"""Reassemble records that were split across reads or concatenated into one read.

This is equivalent to concatenating a connection's payloads and splitting on every run of ``#``,
but the full string is never materialized. Each message is split independently, and only the
fragment before its first ``#`` is moved. It is appended to the *opener*: the most recent earlier
message on the same connection that contains a ``#`` delimiter.
"""

from pyspark.sql import DataFrame

from flowscope.functions.columns import aliased_exprs
from flowscope.operators.joins import SkewJoiner
from flowscope.operators.messages import filter_counter_range, parse_records
from flowscope.operators.ordering import with_running_match_count, with_running_sums
from flowscope.schema import FIELDS, INTEGER_FIELDS
from flowscope.sources.scratch import checkpoint

_OPENS = "contains(payload, '#')"
_OPENER = ("connection_id", "opener_no")
_MESSAGES_PER_BLOCK = 100_000


def reassemble_messages(messages: DataFrame) -> DataFrame:
    """Return each valid record with its starting ``msg_id`` and ``record_no`` in that message."""
    non_empty = messages.filter("payload <> ''").selectExpr(
        "connection_id", "msg_id", "payload"
    )
    ordered = checkpoint(non_empty.orderBy("connection_id", "msg_id"))
    openers, non_openers = with_running_match_count(
        ordered, _OPENS, "position", "opener_no"
    )

    # Fragment 0 precedes the first delimiter; only the last fragment can have a continuation.
    record_expr = (
        "if(record_no = size(pieces) - 1, concat_ws('', piece, continuation), piece)"
    )
    records = (
        SkewJoiner(openers, *_OPENER)
        .join(_collect_continuations(openers, non_openers), "left")
        .selectExpr("msg_id", "continuation", "split(payload, '#+') AS pieces")
        .selectExpr("*", "posexplode(pieces) AS (record_no, piece)")
        .filter("record_no > 0")
        .selectExpr("msg_id", "record_no", f"{record_expr} AS record")
    )
    return filter_counter_range(parse_records(records))


def _collect_continuations(openers: DataFrame, non_openers: DataFrame) -> DataFrame:
    """Concatenate the fragments from later messages that continue each opener's last record.

    Any number of messages without a delimiter may follow an opener, so only fragments that can form
    a valid record are collected. This skips records with fewer than eleven fields, fragments after
    the eleventh field, and fragments after one that puts non-numeric text in an integer field.
    """
    fragments = checkpoint(_index_leading_fragments(openers, non_openers))
    is_integer_field = (
        f"field_no IN {tuple(FIELDS.index(name) for name in INTEGER_FIELDS)}"
    )
    is_malformed = (
        rf"{is_integer_field} AND substring_index(head, ',', 1) RLIKE r'[^\s0-9+-]'"
    )
    record_bounds = (
        fragments.groupBy(*_OPENER)
        .agg(
            *aliased_exprs(
                last_field="max(field_no + commas)",
                spoilt_at=f"min(position) FILTER (WHERE {is_malformed})",
            )
        )
        .filter(f"last_field >= {len(FIELDS) - 1}")
    )
    sorted_fragments_expr = "sort_array(collect_list(struct(position, head))).head"
    return (
        SkewJoiner(fragments, *_OPENER)
        .join(record_bounds)
        .filter(
            f"field_no < {len(FIELDS)} AND position <= coalesce(spoilt_at, position)"
        )
        .groupBy(*_OPENER)
        .agg(*aliased_exprs(continuation=f"array_join({sorted_fragments_expr}, '')"))
    )


def _index_leading_fragments(openers: DataFrame, non_openers: DataFrame) -> DataFrame:
    """Return the text before each message's first ``#`` and its 0-based starting ``field_no``."""
    continuation_messages = openers.unionByName(non_openers).filter(
        "NOT startswith(payload, '#')"
    )
    fragments = checkpoint(
        continuation_messages.selectExpr(
            "connection_id",
            f"opener_no - if({_OPENS}, 1, 0) AS opener_no",
            "position",
            "substring_index(payload, '#', 1) AS head",
        ).selectExpr("*", "regexp_count(head, ',') AS commas")
    )
    matched_openers = SkewJoiner(openers, *_OPENER).join(
        fragments.select(*_OPENER).distinct(), "left_semi"
    )
    opener_commas_expr = (
        "regexp_count(substring_index(payload, '#', -1), ',') AS opener_commas"
    )
    block_expr = f"position div {_MESSAGES_PER_BLOCK}"
    running_counts = with_running_sums(
        fragments, _OPENER, "position", {"commas_so_far": "commas"}, block_expr
    )
    joined = SkewJoiner(running_counts, *_OPENER).join(
        matched_openers.selectExpr(*_OPENER, opener_commas_expr)
    )
    return joined.selectExpr(
        *fragments.columns, "opener_commas + commas_so_far - commas AS field_no"
    )
