"""Numeric Column helpers shared by every scoring rule.

Two decimal rounding rules appear in lead scoring and both differ from
Spark's ``round`` (half up on the decimal value) and ``bround``:

* :func:`round_scaled` scales by ``10**d``, rounds the scaled double half to
  even and scales back. This is what array libraries do, so a value such as
  0.15 rounds to 0.2 at one decimal, because ``0.15 * 10`` is exactly 1.5 in
  binary arithmetic.
* :func:`round_exact` rounds the exact binary value of the double, half to
  even only on true ties, the way a correctly rounded decimal formatter does.
  0.15 is stored as 0.1499999..., so it rounds to 0.1.

Both are pure Column expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves of at most 26 significant bits
# each, so that products with a small power of ten are exact (Dekker, 1971).
_SPLITTER = 134217729.0


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: Column | str, lo: float | Column, hi: float | Column) -> Column:
    """``least(greatest(c, lo), hi)``; null input stays null."""
    c = col_or_name(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(c, F.lit(lo) if not isinstance(lo, Column) else lo),
                F.lit(hi) if not isinstance(hi, Column) else hi))


def positive_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so equal values also hash and compare equal."""
    return c + F.lit(0.0)


def round_scaled(c: Column | str, digits: int) -> Column:
    """Half-to-even rounding of ``c * 10**digits`` (array-library rule)."""
    if isinstance(c, str):
        return F.expr(round_scaled_sql(f"`{c}`", digits))
    c = col_or_name(c).cast("double")
    p = float(10 ** digits)
    return positive_zero(F.rint(c * F.lit(p)) / F.lit(p))


def round_exact(c: Column | str, digits: int) -> Column:
    """Correctly rounded decimal rounding of the exact binary value.

    ``y = c * 10**digits`` is rounded by the floating-point multiply. The
    rounding error of that product is recovered exactly with Dekker's split;
    when ``y`` lands exactly on a half but the true product does not, the
    error's sign says which way the true value lies.
    """
    if isinstance(c, str):
        return F.expr(round_exact_sql(f"CAST(`{c}` AS DOUBLE)", digits))
    x = col_or_name(c).cast("double")
    p = float(10 ** digits)
    y = x * F.lit(p)
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    err = (hi * F.lit(p) - y) + (x - hi) * F.lit(p)
    on_half = (y - F.floor(y)) == F.lit(0.5)
    rounded = F.when(on_half & (err != F.lit(0.0)),
                     (y + F.lit(0.5) * F.signum(err)))
    rounded = rounded.otherwise(F.rint(y))
    return positive_zero(rounded / F.lit(p))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_or_name(c), F.lit(0))


# ---------------------------------------------------------------- SQL text forms
# The same rules as Spark SQL expression text over a column expression
# ``x``. Building a whole rule as one ``F.expr`` keeps the Spark driver from
# creating thousands of small JVM objects per query.

def _d(v: float) -> str:
    """A double literal in Spark SQL."""
    return f"{float(v)!r}D"


def clip_sql(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE least(greatest({x}, {_d(lo)}), {_d(hi)}) END)"


def round_scaled_sql(x: str, digits: int) -> str:
    p = _d(10 ** digits)
    return f"(rint(CAST({x} AS DOUBLE) * {p}) / {p} + 0.0D)"


def round_exact_sql(x: str, digits: int) -> str:
    """``x`` must be a column name or a cheap expression: it is repeated."""
    p = _d(10 ** digits)
    s = _d(_SPLITTER)
    y = f"({x} * {p})"
    t = f"({x} * {s})"
    hi = f"({t} - ({t} - {x}))"
    err = f"(({hi} * {p} - {y}) + ({x} - {hi}) * {p})"
    return (f"((CASE WHEN ({y} - floor({y})) = 0.5D AND {err} != 0.0D "
            f"THEN {y} + 0.5D * signum({err}) ELSE rint({y}) END) / {p} + 0.0D)")


def sql_sum(terms) -> str:
    return "(" + " + ".join(terms) + ")"
