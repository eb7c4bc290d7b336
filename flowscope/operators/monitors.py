"""Heavy-hitter, top-k and outlier monitors.

Each compares device totals within the same scope. Null totals rank last, never meet a threshold
and are excluded from statistics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from flowscope.functions.columns import aliased_exprs, not_null, string_literal
from flowscope.functions.moments import outlier_cutoff, share_cutoff
from flowscope.operators.joins import attach_summary
from flowscope.operators.ordering import Ordering, top_k_per_group
from flowscope.operators.totals import total_statistics
from flowscope.sources.scratch import checkpoint


@dataclass(frozen=True)
class HeavyHitters:
    """Selects totals of at least ``share`` of the sum of all totals."""

    share: float | Fraction
    name: str = "heavy_hitter"

    @property
    def cutoff(self) -> str:
        """The minimum total that triggers an alert, as SQL over the scope's statistics."""
        return share_cutoff(self.share)


@dataclass(frozen=True)
class Outliers:
    """Selects totals above ``mean + deviations * stddev``, or also equal to it if ``inclusive``."""

    deviations: float
    inclusive: bool = False
    name: str = "outlier"

    @property
    def cutoff(self) -> str:
        """The minimum total that triggers an alert, as SQL over the scope's statistics."""
        return outlier_cutoff(self.deviations, self.inclusive)


@dataclass(frozen=True)
class TopK:
    """Selects the ``k`` largest totals, breaking ties by name in ascending order."""

    k: int
    name: str = "top_k"


Monitor = HeavyHitters | Outliers | TopK


class Monitors:
    """A collection of monitors evaluated together using shared statistics and a single ranking.

    ``cutoffs`` maps column names to expressions over a scope's statistics. ``threshold_tests`` and
    ``rank_tests`` map monitor names to predicates on those columns and on ``place``, respectively.
    ``depth`` is the number of top rows that must be ranked.
    """

    def __init__(self, *monitors: Monitor):
        self.names = [monitor.name for monitor in monitors]
        if not monitors or len(set(self.names)) < len(monitors):
            raise ValueError("give at least one monitor, and each a name of its own")
        rank_monitors = [monitor for monitor in monitors if isinstance(monitor, TopK)]
        threshold_monitors = [
            monitor for monitor in monitors if not isinstance(monitor, TopK)
        ]
        self.cutoffs = {
            f"cutoff_{i}": monitor.cutoff
            for i, monitor in enumerate(threshold_monitors)
        }
        self.threshold_tests = {
            monitor.name: f"total_packets >= {column}"
            for monitor, column in zip(threshold_monitors, self.cutoffs)
        }
        self.rank_tests = {
            monitor.name: f"place <= {int(monitor.k)}" for monitor in rank_monitors
        }
        self.depth = (
            max([1, *(monitor.k for monitor in rank_monitors)]) if rank_monitors else 0
        )

    @property
    def lowest_cutoff(self) -> str:
        """SQL for the minimum total that meets any threshold, or null if no total can."""
        return f"least({', '.join([*self.cutoffs, 'bigint(NULL)', 'NULL'])})"


def build_monitors(
    share: float, k: int, deviations: float, inclusive: bool = False
) -> Monitors:
    """Validate the settings and build one monitor of each type."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not deviations >= 0:
        raise ValueError(f"deviations must not be negative, not {deviations}")
    return Monitors(HeavyHitters(share), TopK(k), Outliers(deviations, inclusive))


def order_by_total(key: str = "src_device") -> Ordering:
    """Return the top-k sort order: total descending with nulls last, then ``key`` ascending."""
    return [desc_nulls_last("total_packets"), key]


def explode_alert_labels(
    df: DataFrame,
    predicates: Mapping[str, str],
    group_cols: Sequence[str],
    key: str = "src_device",
) -> DataFrame:
    """Emit one alert row for each named predicate that an input row satisfies."""
    label_exprs = ", ".join(
        f"if({predicate}, {string_literal(name)}, NULL)"
        for name, predicate in predicates.items()
    )
    matched = df.filter(" OR ".join(predicates.values()))
    labeled = matched.selectExpr(
        *group_cols, f"explode(array({label_exprs})) AS monitor", key, "total_packets"
    )
    return labeled.filter(not_null("monitor"))


def evaluate_monitors(
    totals: DataFrame,
    monitors: Monitors,
    group_cols: Sequence[str] = (),
    key: str = "src_device",
) -> DataFrame:
    """Return each scope's alerts as ``group_cols``, ``monitor``, ``key`` and ``total_packets``.

    A scope may contain any number of devices, because its moments and top-k rows are both reduced
    map-side first. Rows with a null grouping column are excluded.
    """
    totals = totals.filter(not_null(*group_cols))
    if group_cols:
        totals = checkpoint(totals)
    alert_dfs = []
    if monitors.cutoffs:
        cutoffs = total_statistics(totals, group_cols).select(
            *group_cols, *aliased_exprs(**monitors.cutoffs)
        )
        with_cutoffs = attach_summary(totals, cutoffs, group_cols)
        alert_dfs.append(
            explode_alert_labels(
                with_cutoffs, monitors.threshold_tests, group_cols, key
            )
        )
    if monitors.depth:
        ranked = top_k_per_group(
            totals, group_cols, order_by_total(key), monitors.depth
        )
        alert_dfs.append(
            explode_alert_labels(ranked, monitors.rank_tests, group_cols, key)
        )
    return reduce(DataFrame.unionByName, alert_dfs)
