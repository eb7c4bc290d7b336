"""Queries that encode, parse, validate, number and reassemble stored feed messages."""

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import messages, quality, reassembly
from flowscope.queries import plain_sql as sql
from flowscope.schema import FIELDS
from flowscope.sources.tables import read_table


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_messages").select("msg_id", "payload")


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Encode stored flows in the live feed's message format."""
    return messages.encode_messages(read_table(spark, folder, "flows"))


_COMMA_SEPARATED = ", ',', ".join(FIELDS)
ENCODE_MESSAGES_SQL = (
    f"SELECT flow_id, concat('#', {_COMMA_SEPARATED}) AS payload FROM flows"
)


def unframe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the record text from each message that starts with the ``#`` marker."""
    return messages.strip_message_markers(_read_payloads(spark, folder)).drop("payload")


UNFRAME_MESSAGES_SQL = (
    f"SELECT msg_id, record FROM {sql.PARSED_MESSAGES} WHERE record IS NOT NULL"
)


def parse_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse framed messages without validation, so malformed records can be inspected."""
    return messages.parse_flows(_read_payloads(spark, folder)).drop("payload")


PARSE_FLOWS_SQL = f"""
    SELECT msg_id, {sql.ALL_FIELDS} FROM {sql.PARSED_MESSAGES} WHERE record IS NOT NULL"""


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Keep messages whose integer fields all parse, including values beyond 32 bits."""
    return messages.drop_malformed(parse_flows(spark, folder))


DROP_MALFORMED_SQL = f"SELECT * FROM ({PARSE_FLOWS_SQL}) WHERE {sql.WELL_FORMED}"


def filter_counter_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-formed messages that pass the 32-bit range check as typed flows."""
    return messages.filter_counter_range(parse_flows(spark, folder))


FILTER_COUNTER_RANGE_SQL = f"SELECT msg_id, {sql.ALL_FIELDS} FROM {sql.VALID_MESSAGES}"


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected messages by the first validation check they fail."""
    return messages.count_rejections(
        messages.validate_messages(_read_payloads(spark, folder))
    )


REJECT_COUNTS_SQL = f"""
    SELECT CASE WHEN record IS NULL THEN 'unframed'
                WHEN {sql.WELL_FORMED} THEN 'out_of_range'
                ELSE 'malformed' END AS reason,
           count(*) AS message_count
    FROM {sql.PARSED_MESSAGES} WHERE NOT ({sql.IN_RANGE}) GROUP BY reason"""


def with_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive row numbers in arrival order, over all messages and over valid ones."""
    return messages.number_messages(_read_payloads(spark, folder))


WITH_ORDINAL_SQL = f"""
    SELECT msg_id, m.seq, ord
    FROM {sql.PARSED_MESSAGES} m LEFT JOIN {sql.VALID_MESSAGES} USING (msg_id)"""


def reassemble_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recover flows from messages that were split across reads or concatenated in one read."""
    return reassembly.reassemble_messages(read_table(spark, folder, "flow_messages"))


_REJOINED_RECORDS = """(
    WITH openings AS (
        SELECT *, row_number() OVER (PARTITION BY connection_id ORDER BY msg_id, record_no) AS n
        FROM (SELECT connection_id, msg_id,
                     unnest(range(1, len(regexp_extract_all(payload, '#+')) + 1)) AS record_no
              FROM flow_messages)),
    texts AS (
        SELECT connection_id, unnest(pieces) AS record, unnest(range(len(pieces))) AS n
        FROM (SELECT connection_id,
                     string_split(string_agg(regexp_replace(payload, '#+', '#', 'g'), ''
                                             ORDER BY msg_id), '#') AS pieces
              FROM flow_messages GROUP BY connection_id))
    SELECT * FROM openings JOIN texts USING (connection_id, n))"""

REASSEMBLE_MESSAGES_SQL = f"""
    SELECT msg_id, record_no::INT AS record_no, {sql.NARROWED_FIELDS}
    FROM {sql.parse_records_sql(_REJOINED_RECORDS)} WHERE {sql.IN_RANGE}"""


def range_check_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count the packets per device that the live monitor loses to the 32-bit range check."""
    return quality.range_check_loss(_read_payloads(spark, folder))


RANGE_CHECK_LOSS_SQL = f"""
    SELECT src_device,
           sum(if(kept, src_packets + dst_packets, 0))::BIGINT AS kept_packets,
           sum(if(kept, 0, src_packets + dst_packets))::BIGINT AS lost_packets,
           count(*) FILTER (NOT kept) AS lost_messages
    FROM (SELECT *, {sql.IN_RANGE} AS kept FROM {sql.PARSED_MESSAGES} WHERE {sql.WELL_FORMED})
    WHERE try_cast(src_packets AS INT) IS NOT NULL AND try_cast(dst_packets AS INT) IS NOT NULL
    GROUP BY src_device"""
