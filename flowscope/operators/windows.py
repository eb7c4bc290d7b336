"""Count-based windows, sized in flows rather than in time.

Window ``w`` (zero-based) ends at flow number ``w * slide + size`` and exists only if that flow does.
Its *sliding* scope is its last ``size`` flows, and its *cumulative* scope all flows up to its end.

A device's total changes only when one of its flows enters or leaves, so both scopes are run-length
encoded as *spans*: rows of ``src_device``, ``first_window_id``, ``last_window_id`` and
``total_packets``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowscope.operators.ordering import NumberedRows, with_ordinal
from flowscope.operators.ranks import compute_partition_boundaries
from flowscope.operators.totals import project_traffic
from flowscope.session import task_count

EXPLODE_WINDOW_IDS = "explode(sequence(first_window_id, last_window_id)) AS window_id"

# The sliding monitors sort two delta rows per flow on each side of a join.
_SORTED_ROWS_PER_FLOW = 4
# With larger windows, too many blocks would cross a range boundary and be shuffled anyway.
_MAX_WINDOW_SIZE_FOR_RANGES = 2_000


@dataclass(frozen=True)
class WindowShape:
    """Window size and slide. A slide above the size skips flows and requires ``allow_gaps``."""

    size: int = 100
    slide: int = 10
    allow_gaps: bool = False

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"the window size must be at least 1, not {self.size}")
        if self.slide < 1 or (self.slide > self.size and not self.allow_gaps):
            raise ValueError(
                f"the slide must lie between 1 and {self.size}, not {self.slide}"
            )

    def window_count(self, flow_count: int) -> int:
        """Return the number of complete windows over ``flow_count`` flows."""
        return max(0, (flow_count - self.size) // self.slide + 1)


@dataclass(frozen=True)
class WindowedFlows:
    """Flows numbered by ``ord``, and the complete windows to report over them.

    ``idle_totals`` holds the totals of devices that have history but no rows in ``flows``. The
    cumulative monitors include them without aggregating or sorting them again.

    If the flows were range-partitioned on the boundaries in ``cuts``, most work is partition-local.
    """

    flows: DataFrame
    shape: WindowShape
    window_ids: range
    idle_totals: DataFrame | None = None
    cuts: Sequence[float] = ()

    @classmethod
    def of(
        cls,
        numbered: NumberedRows,
        shape: WindowShape,
        boundaries: Sequence[float] = (),
    ) -> "WindowedFlows":
        """Create an instance covering all complete windows over flows numbered from 1."""
        return cls(
            numbered.rows,
            shape,
            range(shape.window_count(numbered.row_count)),
            cuts=boundaries,
        )

    @property
    def entry_window(self) -> str:
        """SQL expression for the first reported window that ends at or after a flow."""
        size, slide = self.shape.size, self.shape.slide
        return f"greatest((ord - {size} + {slide - 1}) div {slide}, {self.window_ids.start})"

    @property
    def exit_window(self) -> str:
        """SQL expression for the first window that starts after a flow or is no longer reported."""
        return f"least((ord - 1) div {self.shape.slide} + 1, {self.window_ids.stop})"

    @property
    def flow_count(self) -> int:
        """Upper bound on the number of flows in the sliding scopes of the reported windows."""
        return len(self.window_ids) * self.shape.slide + self.shape.size

    @property
    def range_count(self) -> int:
        """Number of range partitions used to number the flows; zero without a ``range_id``."""
        return len(self.cuts) + 1 if self.cuts else 0

    @property
    def window_block(self) -> str:
        """SQL expression for a ``window_id``'s zero-based block index, with one block per task."""
        block_length = len(self.window_ids) // task_count(self.flows.sparkSession) + 1
        return f"(window_id - {self.window_ids.start}) div {block_length}"


def number_traffic(flows: DataFrame, boundaries: Sequence[float] = ()) -> NumberedRows:
    """Select the traffic fields of stored flows and add row number ``ord`` in ``flow_id`` order."""
    return with_ordinal(project_traffic(flows, "flow_id"), ["flow_id"], cuts=boundaries)


def assign_windows(flows: DataFrame, shape: WindowShape) -> WindowedFlows:
    """Assign stored flows to windows. Every flow gets a position regardless of its field values."""
    use_ranges = shape.size <= _MAX_WINDOW_SIZE_FOR_RANGES
    boundaries = (
        compute_partition_boundaries(flows, "flow_id", _SORTED_ROWS_PER_FLOW)
        if use_ranges
        else ()
    )
    return WindowedFlows.of(number_traffic(flows, boundaries), shape, boundaries)
