"""Track top-k and heavy-hitter devices over an unbounded stream without storing flows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flowscope.functions.clock import HOUR
from flowscope.functions.columns import double_literal, aliased_exprs, not_null
from flowscope.operators.ordering import top_k_per_group
from flowscope.operators.sketches import frequent_devices
from flowscope.operators.totals import with_packets
from flowscope.schema import TRAFFIC_FIELDS
from flowscope.sources.job_store import Step, Table
from flowscope.streaming.job import FLOWS, StreamJob, require_positive


class DecayedTopK(StreamJob):
    """Rank devices by exponentially decayed packet counts, with ``half_life`` in seconds.

    Scores are stored as of the latest flow time. A stored score therefore decays like a single flow
    of that size at that time, and the decay factor never exceeds 1.
    """

    feed = FLOWS.only("flow_time", *TRAFFIC_FIELDS)
    SCORES = Table("scores", "src_device STRING, score DOUBLE, as_of BIGINT")
    RANKING = Table("ranking", "place INT, src_device STRING, score DOUBLE")

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        half_life: int = 6 * HOUR,
        k: int = 5,
    ):
        require_positive(half_life=half_life, k=k)
        self._half_life = half_life
        self._k = k
        super().__init__(spark, input_path, output_path, half_life=half_life)

    def process(self, batch: DataFrame, step: Step) -> None:
        flows = _filter_countable_flows(batch).filter(not_null("flow_time"))
        max_flow_time = flows.selectExpr("max(flow_time)").first()[0]
        if max_flow_time is None:
            return
        as_of = step.counters["now"] = max(
            max_flow_time, step.counters.get("now", max_flow_time)
        )
        incoming = flows.selectExpr(
            "src_device", "double(packets) AS score", "flow_time AS as_of"
        )
        decayed_score = f"score * pow(0.5D, ({as_of} - as_of) / {self._half_life})"
        grouped = (
            step.before.read(self.SCORES).unionByName(incoming).groupBy("src_device")
        )
        agg_exprs = aliased_exprs(score=f"sum({decayed_score})", as_of=str(as_of))
        scores = step.replace(self.SCORES, grouped.agg(*agg_exprs))
        order_by = [desc("score"), "src_device"]
        step.replace(self.RANKING, top_k_per_group(scores, [], order_by, self._k))

    def result(self) -> DataFrame:
        return self.read(self.RANKING)


class ApproxHeavyHitters(StreamJob):
    """Track devices with at least ``share`` of all packets using a fixed-size sketch.

    Regardless of arrival order, every such device is reported, none below ``share - error`` is
    reported, and each estimate is accurate to within ``error`` times the total packet count.
    """

    feed = FLOWS.only(*TRAFFIC_FIELDS)
    SUMMARY = Table("summary", "src_device STRING, packets BIGINT")
    REPORT = Table("report", "src_device STRING, estimated_packets BIGINT")

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        share: float = 0.01,
        error: float = 0.0005,
    ):
        if not 0 < error < share:
            raise ValueError(
                f"error must lie between 0 and the share, {share}, not {error}"
            )
        self._share = share
        self._capacity = math.ceil(1 / error)
        super().__init__(spark, input_path, output_path, capacity=self._capacity)

    def process(self, batch: DataFrame, step: Step) -> None:
        incoming = _filter_countable_flows(batch).selectExpr("src_device", "packets")
        combined = step.before.read(self.SUMMARY).unionByName(incoming)
        summary = step.replace(self.SUMMARY, frequent_devices(combined, self._capacity))

        total = step.counters["packets"] = step.counters.get(
            "packets", 0
        ) + _sum_packets(incoming)
        # Each decrement of a device's counter was also applied to `capacity` other counters.
        max_undercount = (total - _sum_packets(summary)) // (self._capacity + 1)
        heavy_hitters = summary.filter(
            f"packets + {max_undercount} >= {double_literal(self._share * total)}"
        )
        estimate = f"packets + {max_undercount // 2} AS estimated_packets"
        step.replace(self.REPORT, heavy_hitters.selectExpr("src_device", estimate))

    def result(self) -> DataFrame:
        return self.read(self.REPORT)


def _filter_countable_flows(flows: DataFrame) -> DataFrame:
    return with_packets(flows.filter(not_null("src_device"))).filter("packets > 0")


def _sum_packets(df: DataFrame) -> int:
    return df.selectExpr("coalesce(sum(packets), 0)").first()[0]
