"""UTC calendar arithmetic on Unix seconds, independent of the session time zone."""

from collections.abc import Iterable
from itertools import pairwise

HOUR = 3_600
DAY = 86_400


def floor_to_period(seconds: str, period_seconds: int) -> str:
    """Return SQL that floors ``seconds`` to a multiple of ``period_seconds``, even before 1970."""
    return f"(bigint({seconds}) - pmod({seconds}, {period_seconds}))"


def epoch_day(seconds: str) -> str:
    """Return SQL for the number of whole days since 1970-01-01."""
    return f"int({floor_to_period(seconds, DAY)} div {DAY})"


def epoch_hour(seconds: str) -> str:
    """Return SQL for the number of whole hours since 1970-01-01."""
    return f"int({floor_to_period(seconds, HOUR)} div {HOUR})"


def build_time_ranges(
    periods: Iterable[int], period_seconds: int, limit: int = 32
) -> list[tuple[int, int]]:
    """Cover the period indices with up to ``limit`` inclusive (start, end) ranges of Unix seconds.

    The limit keeps the filter small enough for predicate pushdown. Only the widest gaps are excluded.
    """
    sorted_periods = sorted(periods)
    gaps = [
        (after - before, before, after) for before, after in pairwise(sorted_periods)
    ]
    widest_gaps = [gap for gap in sorted(gaps, reverse=True)[: limit - 1] if gap[0] > 1]
    starts = sorted_periods[:1] + sorted(after for _, _, after in widest_gaps)
    ends = sorted(before for _, before, _ in widest_gaps) + sorted_periods[-1:]
    return [
        (start * period_seconds, (end + 1) * period_seconds - 1)
        for start, end in zip(starts, ends)
    ]


def unix_seconds(timestamp_ntz: str) -> str:
    """Return SQL that converts a ``TIMESTAMP_NTZ`` in UTC to whole Unix seconds."""
    return (
        f"(bigint(unix_date(date({timestamp_ntz}))) * {DAY} + hour({timestamp_ntz}) * {HOUR}"
        f" + minute({timestamp_ntz}) * 60 + second({timestamp_ntz}))"
    )


FLOW_HOUR = floor_to_period("flow_time", HOUR)
FLOW_DAY = epoch_day("flow_time")
FLOW_DATE = f"date_from_unix_date({FLOW_DAY})"
RECEIVED_SECOND = unix_seconds("received_at")
RECEIVED_HOUR = floor_to_period(RECEIVED_SECOND, HOUR)
