"""Streaming jobs for feed validation, deduplication and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from flowscope.functions.clock import HOUR, epoch_day, epoch_hour, build_time_ranges
from flowscope.functions.columns import aliased_exprs, not_null
from flowscope.operators.joins import join_lookup
from flowscope.operators.messages import (
    IS_REJECTED,
    IS_VALID,
    validate_in_arrival_order,
)
from flowscope.operators.ordering import number_rows
from flowscope.operators.quality import feed_health
from flowscope.schema import FIELDS, FLOW_SCHEMA, RECORD_SCHEMA
from flowscope.session import run_concurrently
from flowscope.sources.job_store import Commit, AppendOnlyTable, Step, Table
from flowscope.sources.scratch import checkpoint
from flowscope.streaming.job import FLOWS, MESSAGES, StreamJob

# Flows with a null flow_time go to the partition for the first hour of the Unix epoch.
_PARTITION_TIME = "coalesce(flow_time, 0)"


class FlowIngest(StreamJob):
    """Parse messages into typed flows numbered in arrival order, and quarantine invalid ones."""

    feed = MESSAGES.only("payload")
    in_order = True
    VALID = AppendOnlyTable("flows", f"msg_id BIGINT, ord BIGINT, {RECORD_SCHEMA}")
    REJECTS = AppendOnlyTable("rejects", "msg_id BIGINT, payload STRING, reason STRING")

    def process(self, batch: DataFrame, step: Step) -> None:
        prev_count = step.counters.get("flows", 0)
        rejected_payload = f"if({IS_REJECTED}, payload, NULL) AS payload"
        validated = validate_in_arrival_order(
            batch, "msg_id", rejected_payload, *FIELDS
        )
        valid = number_rows(validated.filter(IS_VALID), start=prev_count + 1)
        run_concurrently(
            self.spark,
            lambda: step.append(self.VALID, valid.rows),
            lambda: step.append(self.REJECTS, validated.filter(IS_REJECTED)),
        )
        step.counters["flows"] = prev_count + valid.row_count

    def result(self) -> DataFrame:
        return self.read(self.VALID)


class FlowDeduplicator(StreamJob):
    """Deduplicate flow records across all history, keeping the first occurrence.

    The output table also serves as the deduplication state. Duplicates share a ``flow_time``, so a
    batch reads stored fingerprints only for the minutes it covers, and full rows only for minutes
    with a match. ``dropDuplicates`` would hold all history in the state store and keep an arbitrary
    duplicate within a batch rather than the first.

    Files must arrive in id order. The job validates this in the pass that builds the lookup keys,
    because ``in_order`` would add another scan of the batch.
    """

    feed = FLOWS
    UNIQUE = AppendOnlyTable(
        "flows",
        f"{FLOW_SCHEMA}, fingerprint BIGINT",
        epoch_hour(_PARTITION_TIME),
        "hour",
    )

    def process(self, batch: DataFrame, step: Step) -> None:
        incoming = batch.withColumn("fingerprint", xxhash64(*FIELDS))
        stored_hours = step.before.logged_periods(self.UNIQUE)
        if stored_hours:
            summary = checkpoint(self._outline(incoming, stored_hours))
            self._check_order(
                summary.selectExpr("stack(2, first_id, last_id) AS flow_id"), step
            )
            existing = self._stored_matches(
                summary.filter(not_null("fingerprint")), step.before
            )
            records = incoming.unionByName(existing, allowMissingColumns=True)
        else:
            self._check_order(batch, step)
            records = incoming

        grouped = records.groupBy("fingerprint", *FIELDS)
        deduped = grouped.agg(
            *aliased_exprs(flow_id="min(flow_id)", stored="bool_or(flow_id IS NULL)")
        )
        step.append(self.UNIQUE, deduped.filter("NOT stored"), sort_by=["flow_time"])

    @staticmethod
    def _outline(incoming: DataFrame, stored_hours: set[int]) -> DataFrame:
        """Return the min and max id for each fingerprint and time that may already be stored.

        Flows in new hours (usually nearly all) cannot match a stored row, so they are aggregated
        into one row with a null fingerprint.
        """
        ranges = build_time_ranges(stored_hours, HOUR)
        in_stored_hour = " OR ".join(
            f"{_PARTITION_TIME} BETWEEN {low} AND {high}" for low, high in ranges
        )
        keys = {
            name: f"if({in_stored_hour}, {name}, NULL)"
            for name in ("fingerprint", "flow_time")
        }
        id_bounds = aliased_exprs(first_id="min(flow_id)", last_id="max(flow_id)")
        return incoming.groupBy(*aliased_exprs(**keys)).agg(*id_bounds)

    def _stored_matches(self, lookup_keys: DataFrame, commit: Commit) -> DataFrame:
        """Return stored records matching a fingerprint in ``lookup_keys``, without their ids."""
        stored_keys = self._stored_near(lookup_keys, commit).select(
            "fingerprint", "flow_time"
        )
        fingerprints = lookup_keys.select("fingerprint")
        matches = checkpoint(
            join_lookup(stored_keys, fingerprints, "fingerprint", "left_semi")
        )
        candidates = self._stored_near(matches, commit).drop("flow_id")
        return join_lookup(
            candidates, matches.select("fingerprint"), "fingerprint", "left_semi"
        )

    def _stored_near(self, flows: DataFrame, commit: Commit) -> DataFrame:
        """Read stored rows for the minutes covered by ``flows``; may include a few extra rows."""
        distinct_minutes = flows.selectExpr(f"floor({_PARTITION_TIME} / 60)").distinct()
        minutes = [minute for (minute,) in distinct_minutes.collect()]
        predicates = [
            f"flow_time BETWEEN {low} AND {high}"
            for low, high in build_time_ranges(minutes, 60)
        ]
        stored = commit.read(self.UNIQUE, {minute // 60 for minute in minutes})
        return stored.filter(" OR ".join(["flow_time IS NULL", *predicates]))

    def result(self) -> DataFrame:
        return self.read(self.UNIQUE).drop("fingerprint")


class FeedHealth(StreamJob):
    """Maintain hourly volume, rejection and reporting delay metrics for each connection.

    There are few (connection, hour) keys, so the job uses a streaming aggregation without a
    watermark. Each batch upserts the rows it changed.
    """

    feed = MESSAGES
    output_mode = "update"
    HEALTH = Table(
        "health",
        "connection_id BIGINT, hour_start BIGINT, message_count BIGINT, valid_count BIGINT, "
        "late_count BIGINT, max_delay BIGINT",
        period=epoch_day("hour_start"),
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        *,
        late_after: int = 600,
    ):
        super().__init__(spark, input_path, output_path, late_after=late_after)
        self._late_after = late_after

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feed_health(stream, self._late_after)

    def process(self, batch: DataFrame, step: Step) -> None:
        updates = checkpoint(batch)
        days = self.HEALTH.periods_in(updates)
        stored = step.before.read(self.HEALTH, days)
        unchanged = stored.join(updates, ["connection_id", "hour_start"], "left_anti")
        step.replace_periods(self.HEALTH, days, unchanged.unionByName(updates))

    def result(self) -> DataFrame:
        return self.read(self.HEALTH)
