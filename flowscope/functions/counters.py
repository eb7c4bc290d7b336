"""SQL expressions for per-flow and aggregate packet counts."""

# Packet count of one flow in both directions. A null counter is treated as zero.
FLOW_PACKETS = "(coalesce(bigint(src_packets), 0) + coalesce(bigint(dst_packets), 0))"

# The total that the monitors evaluate. Each direction is summed separately, so a flow with one null
# counter still contributes the other, while a device that never reports a direction has a null total.
TOTAL_PACKETS = "(sum(src_packets) + sum(dst_packets))"
