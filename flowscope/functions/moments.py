"""Exact integer statistics and the thresholds derived from them.

Packet totals often fall exactly on a threshold: equal totals all equal their mean, and a total that
differs from four equal ones is exactly two standard deviations from the mean. In floating point the
result would depend on summation order, so the moments are kept as integers and every threshold is
converted to a *cutoff*: the smallest integer that passes it.

The moments are the columns ``value_count``, ``value_sum`` and ``square_sum``. The threshold
expressions read those and the columns that :func:`with_statistics` adds. Their parameters are
numbers or column names: a double column for a share, or an integer column for standard deviations.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame

from flowscope.functions.columns import double_literal

_HALF_BITS = 21


def square(value: str) -> str:
    """Return SQL that squares a 64-bit integer as a decimal wide enough to avoid overflow."""
    return f"({_cast_to_decimal(value)} * {value})"


def moment_aggregates(value: str, max_flows: int | None = None) -> dict[str, str]:
    """Return the aggregate expressions for the moments. Nulls are skipped.

    If the values are totals over a known ``max_flows`` of under a million, they are split into high
    and low bits and their squares are summed in 64-bit integers, which cannot overflow at that size
    and are much faster than decimals.
    """
    square_sum = f"sum({square(value)})"
    if _can_split_squares(max_flows):
        square_sum = _split_sum_of_squares(value, lambda term: f"sum({term})")
    return {
        "value_count": f"count({value})",
        "value_sum": f"sum({value})",
        "square_sum": square_sum,
    }


def array_moments(values: str, max_flows: int | None = None) -> dict[str, str]:
    """Like :func:`moment_aggregates`, but over an array without nulls. Empty arrays sum to zero."""

    def array_sum(term: str, zero: str = "0L") -> str:
        return f"aggregate({values}, {zero}, (so_far, value) -> so_far + {term})"

    square_sum = array_sum(square("value"), "cast(0 AS DECIMAL(38, 0))")
    if _can_split_squares(max_flows):
        square_sum = _split_sum_of_squares("value", array_sum)
    return {
        "value_count": f"size({values})",
        "value_sum": array_sum("value"),
        "square_sum": square_sum,
    }


def _can_split_squares(max_flows: int | None) -> bool:
    return max_flows is not None and max_flows < 2 ** (_HALF_BITS - 1)


def _split_sum_of_squares(value: str, sum_fn: Callable[[str], str]) -> str:
    high = f"shiftright({value}, {_HALF_BITS})"
    low = f"({value} & {2**_HALF_BITS - 1})"
    return (
        f"{_cast_to_decimal(sum_fn(f'{high} * {high}'))} * {4**_HALF_BITS}"
        f" + {_cast_to_decimal(sum_fn(f'{high} * {low}'))} * {2 * 2**_HALF_BITS} + {sum_fn(f'{low} * {low}')}"
    )


def with_statistics(moments: DataFrame) -> DataFrame:
    """Add ``mean``, the population ``stddev`` and ``spread``.

    ``spread`` is the variance times the squared count: an exact integer, or null beyond 38 digits.
    """
    spread = f"try_multiply(square_sum, value_count) - {square('value_sum')} AS spread"
    approx_spread = "greatest(double(square_sum) * value_count - pow(value_sum, 2), 0D)"
    return moments.selectExpr("*", spread).selectExpr(
        "*",
        "try_divide(value_sum, value_count) AS mean",
        f"try_divide(sqrt(coalesce(double(spread), {approx_spread})), value_count) AS stddev",
    )


def outlier_threshold(num_stddevs: float | str) -> str:
    """Return SQL for the mean plus ``num_stddevs`` standard deviations, as a double."""
    return f"(mean + {_setting_to_sql(num_stddevs)} * stddev)"


def is_outlier(value: str, num_stddevs: float | str, inclusive: bool = False) -> str:
    """Build a predicate for integer ``value`` above (or at, if ``inclusive``) the outlier threshold.

    Both sides are squared with their signs preserved, which eliminates the square root.
    The comparison falls back to doubles only when that needs more than 38 digits.
    """
    operator = ">=" if inclusive else ">"
    if isinstance(num_stddevs, str):
        numerator = f"bigint({num_stddevs}) * abs(bigint({num_stddevs}))"
        denominator = 1
    else:
        ratio = Fraction(num_stddevs).limit_denominator(10**6)
        numerator, denominator = (ratio * abs(ratio)).as_integer_ratio()
    scaled_deviation = f"({_cast_to_decimal(value)} * value_count - value_sum)"
    left = f"try_multiply(try_multiply({scaled_deviation}, abs({scaled_deviation})), {denominator})"
    right = f"try_multiply(spread, {numerator})"
    return f"coalesce({left} {operator} {right}, {value} {operator} {outlier_threshold(num_stddevs)})"


def outlier_cutoff(num_stddevs: float | str, inclusive: bool = False) -> str:
    """Return SQL for the smallest outlier: the integer nearest the threshold, or the next one."""
    nearest = f"try_cast(rint({outlier_threshold(num_stddevs)}) AS BIGINT)"
    return f"({nearest} + if({is_outlier(nearest, num_stddevs, inclusive)}, 0, 1))"


def share_cutoff(share: float | Fraction | str) -> str:
    """Return SQL for the smallest integer that is at least ``share`` of the sum.

    A float is multiplied in double precision; a ``Fraction`` uses exact arithmetic.
    """
    if isinstance(share, Fraction):
        product = f"({_cast_to_decimal('value_sum')} * {share.numerator})"
        return f"(({product} + pmod(-{product}, {share.denominator})) div {share.denominator})"
    return f"ceil({_setting_to_sql(share)} * value_sum)"


def _setting_to_sql(value: float | str) -> str:
    return value if isinstance(value, str) else double_literal(value)


def _cast_to_decimal(int_expr: str) -> str:
    return f"cast({int_expr} AS DECIMAL(19, 0))"
