"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """A column by name, quoted so dots and spaces in names are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """Empty or whitespace-only strings become null."""
    return F.when(c.rlike(r"^\s*$"), F.lit(None)).otherwise(c)


def number_before(
    c: Column,
    unit: str,
    *,
    integer: bool = False,
    ignore_case: bool = False,
    allow_space: bool = False,
) -> Column:
    """The first number written directly before ``unit`` (e.g. ``8`` in ``8GB``), as a double;
    null when there is none.

    ``integer`` accepts digits only; otherwise a decimal point is allowed. ``ignore_case``
    matches the unit in any case and ``allow_space`` accepts blanks between number and unit.
    """
    number = r"(\d+)" if integer else r"(\d+(?:\.\d+)?)"
    pattern = ("(?i)" if ignore_case else "") + number + (r"\s*" if allow_space else "") + re.escape(unit)
    return extract_number(c, pattern, None)


def extract_number(c: Column, pattern: str, default: float | None = 0.0) -> Column:
    """Group 1 of the first case-sensitive match of ``pattern`` as a double; ``default`` when the
    input is null, nothing matches or the group is not a number."""
    raw = F.regexp_extract(c, pattern, 1)
    value = F.when(raw != "", raw).try_cast("double")
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def contains_ci(c: Column, needle: str) -> Column:
    """True when ``needle`` occurs in ``c`` ignoring case (Unicode-aware); false for null."""
    return F.coalesce(c.rlike("(?iu)" + re.escape(needle)), F.lit(False))


def extract_category(c: Column, patterns: list[tuple[str, list[str]]], default: str = "Other") -> Column:
    """The label of the first (label, needles) entry with a needle found in ``c`` ignoring case;
    ``default`` when none matches or the input is null."""
    out = F.lit(default)
    for label, needles in reversed(patterns):
        cond = F.lit(False)
        for needle in needles:
            cond = cond | contains_ci(c, needle)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def extract_flag(c: Column, needles: list[str]) -> Column:
    """1 when any needle occurs in ``c`` ignoring case, else 0 (null gives 0)."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | contains_ci(c, needle)
    return cond.cast("int")


def normal_pdf(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(-0.5 * z * z) / F.lit(math.sqrt(2.0 * math.pi))


# Coefficients of Acklam's rational approximation to the inverse standard normal CDF
# (relative error below 1.2e-9).
_A = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
      -3.066479806614716e01, 2.506628277459239e00]
_B = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
      -1.328068155288572e01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
      4.374664141464968e00, 2.938163982698783e00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]


def _poly(coeffs: list[float], x: Column) -> Column:
    out = F.lit(coeffs[0])
    for k in coeffs[1:]:
        out = out * x + F.lit(k)
    return out


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF of ``p`` in (0, 1) as a column expression."""
    p_low = 0.02425
    q_low = F.sqrt(-2.0 * F.log(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + F.lit(1.0))
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + F.lit(1.0))
    q = p - 0.5
    r = q * q
    central = _poly(_A, r) * q / (_poly(_B, r) * r + F.lit(1.0))
    return F.when(p < p_low, low).when(p > 1 - p_low, high).otherwise(central)


def format_2dp(x: float) -> str:
    """A number with exactly two decimals, rounding half to even on the decimal value."""
    from decimal import ROUND_HALF_EVEN, Decimal

    return str(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
