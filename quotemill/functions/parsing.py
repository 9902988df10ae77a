"""Strict parsers for raw feed strings. Invalid input yields null instead of raising.

Spark's built-in casts are too lenient for feed data: they accept ``NaN``, ``1e5``, ``12.5d``,
non-ASCII digits and a bare year. Each cast is therefore guarded by a regex, which also avoids
the exception that a failed cast throws and catches. Parsing dominates the cost of cleaning, so
common formats that need no rounding take a fast path without decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from quotemill.functions.expressions import is_one_of, literal

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "[0-9]{1,2}+"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

ISO_DATE = "year-month-day"

# Format name -> (regex, 1-based positions of year, month and day in a slash-separated date).
DATE_FORMATS = {
    ISO_DATE: (f"{_YEAR}-{_MONTH}-{_DAY}", None),
    "day/month/year": (f"{_DAY}/{_MONTH}/{_YEAR}", (3, 2, 1)),
    "month/day/year": (f"{_MONTH}/{_DAY}/{_YEAR}", (3, 1, 2)),
}

# Multiplier for each suffix of an abbreviated volume.
VOLUME_SUFFIXES = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"^{pattern}\z")


def strip_commas(text: str) -> str:
    """Remove thousands separators."""
    return f"replace({text}, ',', '')"


def parse_date(text: str, styles: Sequence[str] = tuple(DATE_FORMATS)) -> str:
    """Parse a date with the first matching format in ``styles``; 03/04/2020 defaults to 3 April."""
    trimmed, branches = f"trim({text})", []
    for style in styles:
        pattern, positions = DATE_FORMATS[style]
        if positions:
            parts = (
                f"substring_index(substring_index({trimmed}, '/', {n}), '/', -1)"
                for n in positions
            )
            is_match = _matches(trimmed, pattern)
            iso = f"concat_ws('-', {', '.join(parts)})"
        else:
            is_match = f"contains({text}, '-') AND {_matches(trimmed, pattern)}"
            iso = trimmed
        branches.append(f"WHEN {is_match} THEN {iso}")
    return f"try_cast(CASE {' '.join(branches)} END AS DATE)"


def parse_number(text: str) -> str:
    """Parse a plain decimal number below 1e10 as a double, rounded to four decimal places."""
    is_common_format = _matches(text, r"[0-9]{1,10}+\.[0-9]{0,4}+")
    return f"""CASE
        WHEN {is_common_format} THEN CAST({text} AS DOUBLE)
        WHEN {_matches(f"trim({text})", _NUMBER_PATTERN)} THEN double(try_cast({text} AS DECIMAL(14, 4)))
    END"""


def parse_volume(text: str) -> str:
    """Parse a volume such as ``48200``, ``48,200`` or ``48.20K`` as an integer below 1e18.

    The number before a suffix is rounded to two decimal places. Suffixes are case-insensitive.
    """
    # Both cases are listed, because the first call of upper() spends seconds loading ICU tables.
    multipliers = {
        **VOLUME_SUFFIXES,
        **{letter.lower(): n for letter, n in VOLUME_SUFFIXES.items()},
    }
    cleaned = strip_commas(f"trim({text})")
    suffix = f"[{''.join(multipliers)}]"
    factor = f"array({', '.join(map(str, multipliers.values()))})"
    factor += f"[instr('{''.join(multipliers)}', substring({cleaned}, -1)) - 1]"
    mantissa = f"substring({cleaned}, 1, length({cleaned}) - 1)"
    has_two_decimals = _matches(cleaned, r"[0-9]{1,9}+\.[0-9]{2}" + suffix)
    expanded = f"try_cast({mantissa} AS DECIMAL(17, 2)) * {factor}"
    return f"""CASE
        WHEN {_matches(cleaned, "[0-9]{1,18}+")} THEN bigint({cleaned})
        WHEN {has_two_decimals} THEN bigint(replace({mantissa}, '.', '')) * ({factor} DIV 100)
        WHEN {_matches(cleaned, _NUMBER_PATTERN)} THEN bigint(try_cast({cleaned} AS DECIMAL(18, 0)))
        WHEN {_matches(cleaned, _NUMBER_PATTERN + suffix)} THEN bigint(try_cast({expanded} AS DECIMAL(18, 0)))
    END"""


def null_if_token(text: str, null_tokens: Iterable[str]) -> str:
    """Replace a vendor's missing-value markers with null."""
    return f"if({is_one_of(text, null_tokens)}, NULL, {text})"


def null_if_not_finite(number: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"
