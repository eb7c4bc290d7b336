"""Data quality metrics for packets rejected by validation and fields nulled by lenient loading."""

from pyspark.sql import DataFrame

from flowscope.functions.clock import RECEIVED_HOUR, RECEIVED_SECOND
from flowscope.functions.columns import aliased_exprs
from flowscope.functions.parsing import parse_strict_int, all_fit_int32
from flowscope.operators.messages import (
    IS_VALID,
    drop_malformed,
    validate_messages,
    parse_flows,
)
from flowscope.schema import FIELDS, INTEGER_FIELDS


def range_check_loss(messages: DataFrame) -> DataFrame:
    """Sum each device's packets kept, and those lost because a non-packet field overflows int32."""
    parsed_flows = drop_malformed(parse_flows(messages)).filter(
        all_fit_int32("src_packets", "dst_packets")
    )
    flagged_flows = parsed_flows.selectExpr(
        "src_device",
        "src_packets + dst_packets AS packets",
        f"{all_fit_int32(*INTEGER_FIELDS)} AS kept",
    )
    return flagged_flows.groupBy("src_device").agg(
        *aliased_exprs(
            kept_packets="sum(if(kept, packets, 0))",
            lost_packets="sum(if(kept, 0, packets))",
            lost_messages="count_if(NOT kept)",
        )
    )


def feed_health(messages: DataFrame, late_after: int = 600) -> DataFrame:
    """Compute total, valid and late message counts and the maximum delay per connection and hour.

    Delay is measured from the end of the flow. ``messages`` may be a batch or streaming DataFrame.
    """
    delay_expr = (
        f"if({IS_VALID}, {RECEIVED_SECOND} - flow_time - duration, NULL) AS delay"
    )
    return (
        validate_messages(messages)
        .selectExpr("connection_id", f"{RECEIVED_HOUR} AS hour_start", delay_expr)
        .groupBy("connection_id", "hour_start")
        .agg(
            *aliased_exprs(
                message_count="count(*)",
                valid_count="count(delay)",
                late_count=f"count_if(delay > {late_after})",
                max_delay="max(delay)",
            )
        )
    )


def csv_field_quality(text_fields: DataFrame) -> DataFrame:
    """Count missing and unparseable values per archive file and field."""
    count_exprs = []
    for field_no, name in enumerate(FIELDS, start=1):
        parsed_value = parse_strict_int(name) if name in INTEGER_FIELDS else name
        count_exprs.append(
            f"""struct({field_no} AS field_no, count(*) AS line_count,
                       count_if(coalesce({name}, '') = '') AS missing_count,
                       count_if({name} <> '' AND {parsed_value} IS NULL) AS invalid_count)"""
        )
    file_stats = text_fields.groupBy("file_name").agg(
        *aliased_exprs(fields=f"array({', '.join(count_exprs)})")
    )
    return file_stats.selectExpr("file_name", "inline(fields)")
