"""Exact fixed-point arithmetic on four-decimal prices, without decimal types.

A price is stored as the double nearest to its decimal value. Scaled to *ticks* of 0.0001 it is an
integer below 1e14. Sums and rounded quotients of ticks are computed in 64-bit integers, so
rounding ties are exact at any price and results do not depend on partitioning.
"""

from __future__ import annotations

TICKS_PER_UNIT = "1e4"

# The next double after 1. Multiplying by it makes rint round ties up at any magnitude.
_ONE_PLUS_EPSILON = "1.0000000000000002D"

# Floating-point error allowed below a rounding tie, in units of the last retained decimal place.
_ROUNDING_TOLERANCE = "1e-9"


def to_ticks(price: str) -> str:
    """Convert a four-decimal value to a whole number of ticks."""
    return f"rint(({price}) * {TICKS_PER_UNIT})"


def price_difference(price: str, base: str) -> str:
    """Compute ``price - base`` using tick arithmetic."""
    return f"(({to_ticks(price)} - {to_ticks(base)}) / {TICKS_PER_UNIT})"


def checked_sum(integer_expr: str) -> str:
    """Aggregate: sum the non-null values, raising on overflow regardless of ANSI mode."""
    value = f"CAST({integer_expr} AS BIGINT)"
    overflow = (
        f"if(count({value}) > 0, raise_error('a total does not fit in 64 bits'), NULL)"
    )
    return f"coalesce(try_sum({value}), {overflow})"


def mean_price(price: str) -> str:
    """Aggregate: compute the mean of the non-null prices."""
    return (
        f"try_divide({checked_sum(to_ticks(price))}, count({price}) * {TICKS_PER_UNIT})"
    )


def return_pct(price: str, base: str) -> str:
    """Compute the percentage change from ``base`` to ``price``; null for a zero base."""
    return f"(try_divide(100 * ({to_ticks(price)} - {to_ticks(base)}), {to_ticks(base)}) + 0D)"


def quote_return_pct(quote: str, base: str) -> str:
    """Compute ``return_pct`` for positive quotes, to 1e-12 if either has over four decimals."""
    is_tick_aligned = " AND ".join(
        f"{to_ticks(x)} / {TICKS_PER_UNIT} = {x}" for x in (quote, base)
    )
    fallback = f"rint(({quote} - {base}) / {base} * 1e14) / 1e12 + 0D"
    return f"if({is_tick_aligned}, {return_pct(quote, base)}, {fallback})"


def round_ratio(
    numerator: str, denominator: str, digits: int, half_even: bool = False
) -> str:
    """Divide two integers and round the result, with ties away from zero or to even.

    Uses long division, scaling only the remainder to avoid overflow. Adding zero at the end
    normalises negative zero.
    """
    dividend = f"abs(CAST({numerator} AS BIGINT))"
    divisor = f"abs(CAST({denominator} AS BIGINT))"
    quotient = f"{dividend} DIV {divisor} * 1e{digits}"
    remainder = f"{dividend} % {divisor} * {10**digits}"
    tie_adjustment = (
        f" - CAST(({quotient} + {remainder} DIV {divisor}) % 2 = 0 AS INT)"
        if half_even
        else ""
    )
    magnitude = f"{quotient} + ({remainder} * 2 + {divisor}{tie_adjustment}) DIV ({divisor} * 2)"
    signed = f"signum({numerator}) * signum({denominator}) * ({magnitude})"
    return f"if({divisor} = 0, NULL, {signed} / 1e{digits} + 0D)"


def round_price(price: str, digits: int) -> str:
    """Round a price to ``digits`` decimal places."""
    return round_ratio(to_ticks(price), TICKS_PER_UNIT, digits)


def round_mean_price(price: str, digits: int) -> str:
    """Aggregate: compute the rounded mean of the non-null prices."""
    return round_ratio(
        checked_sum(to_ticks(price)), f"count({price}) * {TICKS_PER_UNIT}", digits
    )


def round_return_pct(
    price: str, base: str, digits: int, half_even: bool = False
) -> str:
    """Compute the rounded percentage change from ``base`` to ``price``; null for a zero base."""
    change = f"100 * ({to_ticks(price)} - {to_ticks(base)})"
    return round_ratio(change, to_ticks(base), digits, half_even)


def round_mean_volume(volume: str) -> str:
    """Aggregate: round the mean volume to an integer. Volumes can exceed a double's 53 bits."""
    total = f"sum(CAST({volume} AS DECIMAL(18, 0)))"
    return f"CAST(round(try_divide({total}, count({volume}))) AS BIGINT)"


def round_statistic(value: str, digits: int) -> str:
    """Round a computed double with ties away from zero, tolerating small floating-point error."""
    magnitude = f"rint(abs({value}) * 1e{digits} * {_ONE_PLUS_EPSILON} + {_ROUNDING_TOLERANCE}) / 1e{digits}"
    return f"(signum({value}) * {magnitude} + 0D)"
