"""Shared fragments of the analyses' DuckDB reference queries, kept deliberately simple."""

from collections.abc import Sequence

from flowscope.schema import FIELDS, INTEGER_FIELDS

ALL_FIELDS = ", ".join(FIELDS)
PACKETS = "(coalesce(src_packets, 0)::BIGINT + coalesce(dst_packets, 0))"
TOTAL = "(sum(src_packets) + sum(dst_packets))::BIGINT"

NUMBERED_FLOWS = "(SELECT *, row_number() OVER (ORDER BY flow_id) AS ord FROM flows)"

TIMED_FLOWS = f"""(
    SELECT *, {PACKETS} AS packets,
           floor(flow_time / 3600)::BIGINT * 3600 AS hour_start,
           DATE '1970-01-01' + floor(flow_time / 86400)::INT AS flow_date
    FROM flows WHERE flow_time IS NOT NULL AND src_device IS NOT NULL)"""

WELL_FORMED = " AND ".join(f"{name} IS NOT NULL" for name in INTEGER_FIELDS)
IN_RANGE = " AND ".join(
    f"try_cast({name} AS INT) IS NOT NULL" for name in INTEGER_FIELDS
)
NARROWED_FIELDS = ", ".join(
    f"{n}::INT AS {n}" if n in INTEGER_FIELDS else n for n in FIELDS
)


def parse_records_sql(records: str) -> str:
    """Build a subquery that adds the typed fields parsed from the ``record`` column."""
    field_exprs = ", ".join(
        (
            rf"""try_cast(regexp_extract(parts[{index}], '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS BIGINT)
             AS {name}"""
            if name in INTEGER_FIELDS
            else f"parts[{index}] AS {name}"
        )
        for index, name in enumerate(FIELDS, start=1)
    )
    split_records = f"(SELECT *, string_split(record, ',') AS parts FROM {records})"
    return f"(SELECT *, {field_exprs} FROM {split_records})"


PARSED_MESSAGES = parse_records_sql("""(
    SELECT *, row_number() OVER (ORDER BY msg_id) AS seq,
           CASE WHEN payload LIKE '#%' THEN ltrim(payload, '#') END AS record
    FROM flow_messages)""")

VALID_MESSAGES = f"""(
    SELECT msg_id, seq, row_number() OVER (ORDER BY msg_id) AS ord, {NARROWED_FIELDS}
    FROM {PARSED_MESSAGES} WHERE {IN_RANGE})"""

EVERY_SECOND_MESSAGE = f"(SELECT * FROM {VALID_MESSAGES} WHERE seq % 2 = 0)"


def totals_sql(
    flows: str = "flows", by: Sequence[str] = (), key: str = "src_device"
) -> str:
    """Build a subquery that computes ``total_packets`` grouped by ``by`` and ``key``."""
    group_keys = ", ".join([*by, key])
    return f"""(
        SELECT {group_keys}, {TOTAL} AS total_packets
        FROM {flows} WHERE {key} IS NOT NULL GROUP BY {group_keys})"""


def totals_with_stats_sql(
    device_totals: str, by: Sequence[str] = (), key: str = "src_device"
) -> str:
    """Build a subquery that adds per-partition statistics to device totals.

    These include the rank (``place``), sum (``s``), scaled deviation from the mean (``excess``)
    and scaled variance (``spread``).
    """
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"""(
        SELECT *, n * total_packets::HUGEINT - s AS excess, n * q - s * s AS spread
        FROM (
            SELECT *, count(total_packets) OVER ({partition}) AS n,
                   sum(total_packets) OVER ({partition}) AS s,
                   sum(total_packets::HUGEINT * total_packets) OVER ({partition}) AS q,
                   row_number() OVER ({partition} ORDER BY total_packets DESC NULLS LAST, {key})::INT
                       AS place
            FROM {device_totals}))"""


def report_sql(
    device_totals: str,
    share: float,
    k: int,
    deviations: int,
    inclusive: bool = False,
    by: Sequence[str] = (),
    key: str = "src_device",
) -> str:
    """Build a query that runs the heavy-hitter, top-k and outlier monitors on ``device_totals``."""
    outlier_condition = (
        f"excess * abs(excess) {'>=' if inclusive else '>'} {deviations**2} * spread"
    )
    return f"""
        SELECT {", ".join([*by, "monitor", key])}, total_packets
        FROM (
            SELECT *, unnest([if(total_packets >= {share}::DOUBLE * s, 'heavy_hitter', NULL),
                              if(place <= {k}, 'top_k', NULL),
                              if({outlier_condition}, 'outlier', NULL)]) AS monitor
            FROM {totals_with_stats_sql(device_totals, by, key)})
        WHERE monitor IS NOT NULL"""


def filter_monitor_sql(report_query: str, monitor: str) -> str:
    """Build a query that filters a report to a single monitor's rows."""
    return (
        f"SELECT * EXCLUDE (monitor) FROM ({report_query}) WHERE monitor = '{monitor}'"
    )


def window_totals_sql(numbered_flows: str, scope: str) -> str:
    """Build a subquery that computes device totals by joining each window to its flows.

    Windows end at every 10th flow from the 100th on. Sliding windows cover the last 100 flows;
    cumulative windows cover all flows so far.
    """
    lower_bound = "ord > 10 * window_id" if scope == "sliding" else "true"
    window_flows = f"""(
        SELECT window_id, src_device, src_packets, dst_packets
        FROM (SELECT (ord - 100) // 10 AS window_id
              FROM {numbered_flows} WHERE ord >= 100 AND ord % 10 = 0)
        JOIN {numbered_flows} ON ord <= 10 * window_id + 100 AND {lower_bound})"""
    return totals_sql(window_flows, ["window_id"])


def window_report_sql(numbered_flows: str, scope: str) -> str:
    """Build a query that runs the dashboard monitors for one window scope."""
    return report_sql(
        window_totals_sql(numbered_flows, scope),
        0.1,
        3,
        2,
        inclusive=True,
        by=["window_id"],
    )


def dashboard_sql(numbered_flows: str) -> str:
    """Build a query that runs the dashboard monitors for the sliding and cumulative scopes."""
    return " UNION ALL ".join(
        f"SELECT '{scope}' AS scope, * FROM ({window_report_sql(numbered_flows, scope)})"
        for scope in ("sliding", "cumulative")
    )
