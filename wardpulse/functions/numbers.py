"""Strict number parsing, and the two rounding rules for heart rates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Cell values that indicate a missing measurement.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

_VELTKAMP_FACTOR = 2.0**27 + 1
_LARGEST_FRACTIONAL = 2.0**52


def is_number(value: Column) -> Column:
    """Return true if ``value`` is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return true if ``value`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return ``value > threshold``, but false for null and for NaN, which Spark orders above all other numbers."""
    return is_number(value) & (value > threshold)


def is_missing(text: Column) -> Column:
    """Return true if a cell is null, blank or a missing-value marker."""
    return text.isNull() | F.trim(text).isin(*MISSING_MARKERS)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding spaces. Invalid input returns null."""
    return F.when(
        text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number in integer, decimal or scientific notation as a long; null if invalid or out of range."""
    number = parse_decimal(text)
    return F.when(
        number == F.rint(number), text.try_cast("decimal(19,0)").try_cast("long")
    )


def round_scaled(value: Column, decimals: int = 2) -> Column:
    """Round a reading: scale in double arithmetic, round half to even, scale back. 100.115 rounds to 100.12."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def round_exact(value: Column, decimals: int = 2) -> Column:
    """Round an average by its exact binary value, ties to even. 100.115 is stored slightly low and rounds to 100.11.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead. Scaling can only change the
    result when it produces an exact tie, so the sign of the multiplication error (Dekker, 1971) breaks the tie.
    """
    scale = 10.0**decimals
    scaled = value * scale
    high_bits = value * _VELTKAMP_FACTOR - (value * _VELTKAMP_FACTOR - value)
    error = (high_bits * scale - scaled) + (value - high_bits) * scale
    tie_adjusted = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, scaled + F.signum(error) / 4
    ).otherwise(scaled)
    return F.when(
        F.abs(scaled) < _LARGEST_FRACTIONAL, F.rint(tie_adjusted) / scale
    ).otherwise(value)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format ``value`` with exactly ``decimals`` decimal places and no thousands separators; null becomes ``nan``."""
    pattern = f"0.{'0' * decimals}" if decimals else "0"
    return (
        F.when(
            is_finite(value),
            F.call_function(
                "format_number", round_exact(value, decimals), F.lit(pattern)
            ),
        )
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise("nan")
    )
