"""Brute-force reference implementations of the monitors, using exact arithmetic."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction


def packets(flow: Mapping) -> int:
    return (flow["src_packets"] or 0) + (flow["dst_packets"] or 0)


def totals(flows: Iterable[Mapping]) -> dict[str, int | None]:
    packets_by_device = defaultdict(lambda: ([], []))
    for flow in flows:
        if flow["src_device"] is not None:
            for values, column in zip(
                packets_by_device[flow["src_device"]], ("src_packets", "dst_packets")
            ):
                values.extend([] if flow[column] is None else [flow[column]])
    return {
        name: sum(sent) + sum(received) if sent and received else None
        for name, (sent, received) in packets_by_device.items()
    }


def mean_and_variance(values: Sequence[int]) -> tuple[Fraction, Fraction]:
    mean = Fraction(sum(values), len(values))
    return mean, Fraction(sum(value * value for value in values), len(values)) - mean**2


def report(
    device_totals: Mapping, share: float, k: int, deviations: float, inclusive: bool
) -> Iterator[tuple]:
    non_null_totals = {
        name: total for name, total in device_totals.items() if total is not None
    }
    ranking = sorted(
        device_totals,
        key=lambda name: (
            name not in non_null_totals,
            -non_null_totals.get(name, 0),
            name,
        ),
    )
    for name in ranking[:k]:
        yield "top_k", name, device_totals[name]
    if not non_null_totals:
        return
    mean, variance = mean_and_variance(list(non_null_totals.values()))
    outlier_threshold = Fraction(deviations) ** 2 * variance
    heavy_hitter_threshold = share * sum(non_null_totals.values())
    for name, total in non_null_totals.items():
        if total >= heavy_hitter_threshold:
            yield "heavy_hitter", name, total
        signed_sq_deviation = (total - mean) * abs(total - mean)
        if signed_sq_deviation > outlier_threshold or (
            inclusive and signed_sq_deviation == outlier_threshold
        ):
            yield "outlier", name, total


def dashboard(
    flows: Sequence[Mapping],
    window_size: int,
    slide: int,
    share: float,
    k: int,
    deviations: float,
) -> Iterator[tuple]:
    for window_id, end in enumerate(range(window_size, len(flows) + 1, slide)):
        for scope, start in (("sliding", end - window_size), ("cumulative", 0)):
            for row in report(
                totals(flows[start:end]), share, k, deviations, inclusive=True
            ):
                yield scope, window_id, *row
