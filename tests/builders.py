"""Builders for small test inputs. All names, addresses and malformed records are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowscope.schema import FIELDS, TABLE_SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " hub",
    "HUB",
    "hub,old",
    "büro",
    "o'clock\\",
    "x" * 250,
    "～",
    "\U0001f310",
]
PLAIN_NAMES = [f"pc{number:02}" for number in range(24)]
EDGE_CASE_INTEGERS = [
    *("", " ", "+", "-", "7.0", "3e2", "0x1f", "1_0", "٧", "\x017", "7L", "--7", "7 7"),
    *(" 7 ", "\t7", "+7", "-0", "0" * 25 + "7"),
    *map(str, (INT_MAX, INT_MAX + 1, INT_MIN, INT_MIN - 1, 2**63 - 1, 2**63, -(2**63))),
]


def make_flow(
    flow_id: int, src_device: str | None, src_packets=1, dst_packets=0, **overrides
) -> dict:
    """Build a flow record with plausible defaults for unspecified fields."""
    defaults = dict(
        zip(FIELDS, (0, 1, src_device, "peer", 6, "p1", "443", 0, 0, 100, 100))
    )
    counters = {"src_packets": src_packets, "dst_packets": dst_packets}
    return {"flow_id": flow_id, **defaults, **counters, **overrides}


def text_fields(record: Mapping) -> list[str]:
    return ["" if record[name] is None else str(record[name]) for name in FIELDS]


def make_payload(record: Mapping) -> str:
    return "#" + ",".join(text_fields(record))


def make_message(
    msg_id: int, payload: str | None, connection_id: int = 1, epoch_seconds: float = 0
) -> dict:
    return {
        "msg_id": msg_id,
        "connection_id": connection_id,
        "received_at": datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds),
        "payload": payload,
    }


def device(
    name: str, role: str | None = None, site: str | None = "north", subnet="a"
) -> dict:
    return {"device": name, "site": site, "subnet": subnet, "device_role": role}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables with rows in random order; unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        rows = list(tables.get(name, []))
        random.Random(0).shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_flows(count: int, seed: int = 1) -> list[dict]:
    """Build flows near the epoch with a hot key, bursts, duplicates, nulls, ties and extreme counters."""
    rng = random.Random(seed)

    def random_device_name() -> str:
        return rng.choice(
            rng.choices([["hub"], PLAIN_NAMES, EDGE_CASE_NAMES], [3, 5, 1])[0]
        )

    def random_counter() -> int:
        pools = [
            [0, 1, 1, 2],
            range(3, 3_000),
            range(-500, 0),
            [INT_MIN, INT_MAX, INT_MAX],
        ]
        return rng.choice(rng.choices(pools, [100, 90, 9, 1])[0])

    flows = []
    id_gaps = rng.choices([1, 2, 1_000, 10**12], k=count)
    for index, flow_id in enumerate(accumulate(id_gaps, initial=-(10**12))):
        lateness = rng.choices(
            [0, rng.randrange(9_000), rng.randrange(200_000)], [10, 8, 1]
        )[0]
        record = make_flow(
            flow_id,
            "burst" if 200 <= index < 320 else random_device_name(),
            random_counter(),
            random_counter(),
            flow_time=300 * index - 100_000 - lateness,
            duration=rng.choice([-1, 0, 1, 300, 3_600, 20_000]),
            dst_device=random_device_name(),
            protocol=rng.choice([6, 6, 17]),
            dst_port=rng.choice(["443", "53", "", "p22"]),
            src_bytes=random_counter(),
            dst_bytes=random_counter(),
        )
        record.update({field: None for field in FIELDS if rng.random() < 0.02})
        if record["src_device"] == "pc00":
            record["dst_packets"] = None
        if 400 <= index < 520:
            record["src_device"] = None
        elif flows and record["src_device"] != "burst" and rng.random() < 0.05:
            record = {**rng.choice(flows), "flow_id": flow_id}
        flows.append(record)
    return flows[:count]


def make_edge_case_messages(count: int, seed: int = 2) -> list[dict]:
    """Build messages, some with null, unprefixed, padded, unparseable, split or concatenated payloads."""
    rng = random.Random(seed)
    messages = []
    for index, record in enumerate(make_edge_case_flows(count, seed)):
        fields = text_fields(record)
        if rng.random() < 0.15:
            fields[rng.choice([0, 1, 4, 7, 8, 9, 10])] = EDGE_CASE_INTEGERS[
                index % len(EDGE_CASE_INTEGERS)
            ]
        text = "#" + ",".join(fields)
        split_at = rng.randrange(len(text))
        malformed = [
            [None],
            [""],
            ["#", "#", text[1:]],
            [" " + text],
            ["##" + text + ",extra"],
            [text + "\r\n"],
            [text[:split_at], None, text[split_at:]],
            [
                text[:split_at],
                text[split_at : split_at + 2],
                text[split_at + 2 :] + text,
            ],
            [text + text + "#"],
            ["collector restarted"],
        ]
        connection_id = rng.choice([1, 1, 2, 30])
        for payload in rng.choice(malformed) if rng.random() < 0.2 else [text]:
            epoch_seconds = 300 * index - 99_500 + rng.random()
            messages.append(
                make_message(
                    7 * len(messages) - 50, payload, connection_id, epoch_seconds
                )
            )
    return messages


def make_edge_case_lines(count: int, seed: int = 3) -> list[dict]:
    """Build archive lines, including blank, short, long, quoted, padded and unparseable ones."""
    rng = random.Random(seed)
    lines = []
    for index, record in enumerate(make_edge_case_flows(count, seed)):
        fields = text_fields(record)
        if rng.random() < 0.2:
            fields[rng.choice([0, 1, 4, 7, 8, 9, 10])] = EDGE_CASE_INTEGERS[
                index % len(EDGE_CASE_INTEGERS)
            ]
        fields = [
            f'"{text}"' if "," in text or rng.random() < 0.03 else text
            for text in fields
        ]
        malformed = [
            [""],
            [" \t "],
            [""] * 11,
            FIELDS,
            fields[:8],
            [*fields, "extra"],
            ["# note"],
        ]
        line_text = ",".join(rng.choice(malformed) if rng.random() < 0.15 else fields)
        file_name = rng.choice(["day 1+%.csv", "007", "it's/für.csv"])
        lines.append({"line_id": index, "file_name": file_name, "line_text": line_text})
    return lines


def make_extreme_outlier_flows(first_id: int) -> list[dict]:
    """Build a separate day of flows with enough devices for one total's z-score to exceed 20."""
    counters = [("giant", INT_MAX, INT_MAX)] * 20 + [
        (f"crowd{n}", 1, 0) for n in range(450)
    ]
    return [
        make_flow(first_id + n, *entry, flow_time=400_000 + n)
        for n, entry in enumerate(counters)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables with edge cases, a port scan, beaconing and an extreme outlier."""
    rng = random.Random(4)
    flows = make_edge_case_flows(800)
    last_id = flows[-1]["flow_id"]
    flows += [
        make_flow(last_id + n, "pc01", flow_time=7_200 + n, dst_port=str(n))
        for n in range(1, 26)
    ]
    flows += [
        make_flow(last_id + 40 + n, "pc02", flow_time=20_000 * n + n % 3)
        for n in range(-5, 7)
    ]
    devices = [
        device(
            name,
            rng.choice(
                ["workstation", "workstation", "workstation", "printer", "core", None]
            ),
            rng.choice(["north", "south", None]),
            rng.choice(["a", "b", None]),
        )
        for name in ["hub", "silent", *PLAIN_NAMES[:18], *EDGE_CASE_NAMES[::2]]
    ]
    labels = [
        {
            "flow_id": flow_id,
            "is_hostile": rng.choice([True, False, False, False, None]),
        }
        for flow_id in [
            *(f["flow_id"] for f in rng.choices(flows[500:], k=60)),
            last_id + 999,
        ]
    ]
    outlier_flows = make_extreme_outlier_flows(last_id + 100)
    lines = make_edge_case_lines(400) + [
        {
            "line_id": line_id,
            "file_name": "007",
            "line_text": ",".join(text_fields(record)),
        }
        for line_id, record in enumerate(outlier_flows, start=1_000)
    ]
    columns = ("setting_id", "window_size", "min_share", "top_k", "deviations")
    settings = [
        (1, 100, 0.07, 3, 2),
        (2, 100, 0.07, 20, 0),
        (3, 7, 0.0, 0, -1),
        (4, 0, 0.1, 3, 2),
    ]
    return {
        "flows": flows + outlier_flows,
        "flow_messages": make_edge_case_messages(600),
        "flow_lines": lines,
        "devices": devices,
        "flow_labels": labels,
        "monitor_settings": [dict(zip(columns, setting)) for setting in settings],
    }
