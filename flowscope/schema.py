"""Schemas for the flow record and related tables."""

# The eleven fields of a flow record, in the order used by the CSV archive and the live feed.
FIELD_TYPES = {
    "flow_time": "INT",
    "duration": "INT",
    "src_device": "STRING",
    "dst_device": "STRING",
    "protocol": "INT",
    "src_port": "STRING",
    "dst_port": "STRING",
    "src_packets": "INT",
    "dst_packets": "INT",
    "src_bytes": "INT",
    "dst_bytes": "INT",
}
FIELDS = tuple(FIELD_TYPES)
INTEGER_FIELDS = tuple(
    name for name, data_type in FIELD_TYPES.items() if data_type == "INT"
)

# The subset of flow fields that the monitors require.
TRAFFIC_FIELDS = ("src_device", "src_packets", "dst_packets")
TRAFFIC_SCHEMA = "src_device STRING, src_packets BIGINT, dst_packets BIGINT"

RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
FLOW_SCHEMA = f"flow_id BIGINT, {RECORD_SCHEMA}"
MESSAGE_SCHEMA = (
    "msg_id BIGINT, connection_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
)
REPORT_SCHEMA = "monitor STRING, src_device STRING, total_packets BIGINT"
WINDOW_REPORT_SCHEMA = f"scope STRING, window_id BIGINT, {REPORT_SCHEMA}"

TABLE_SCHEMAS = {
    "flows": FLOW_SCHEMA,
    "flow_messages": MESSAGE_SCHEMA,
    "flow_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "devices": "device STRING, site STRING, subnet STRING, device_role STRING",
    "flow_labels": "flow_id BIGINT, is_hostile BOOLEAN",
    "monitor_settings": (
        "setting_id BIGINT, window_size INT, min_share DOUBLE, top_k INT, deviations INT"
    ),
}
