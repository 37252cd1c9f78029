"""Forgiving casts and value rules applied to raw booking text.

All of them are plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_int(c: Column | str) -> Column:
    """Text to a 64-bit integer, NULL when unreadable.

    The text is read as a decimal number (an exponent is allowed) and rounded half away from zero,
    so '200.0' gives 200 and '198.5' gives 199. A direct cast to bigint would reject every price
    written with a fraction. 'NaN', 'free', '' and '1,200' give NULL, as do values beyond 64 bits.
    """
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def try_float(c: Column | str) -> Column:
    """Text to a double, NULL when unreadable; 'NaN' gives NaN.

    Spark would also accept a trailing type suffix ('4.5d'); such text is not a number, so it is
    refused explicitly.
    """
    c = _col(c)
    return F.when(~c.rlike(r"[dDfF]\s*$"), c.try_cast("double"))


def fill_default(c: Column | str, default) -> Column:
    """NULL becomes ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def normalize_case(c: Column | str) -> Column:
    """Unicode lower-casing without trimming."""
    return F.lower(_col(c))


def clamp_non_negative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("bigint")).otherwise(c)


def out_of_range(c: Column | str, lo: float = 0.0, hi: float = 5.0) -> Column:
    """True when the value lies below ``lo``, above ``hi`` or is NaN; NULL for NULL."""
    c = _col(c)
    return F.isnan(c) | (c < lo) | (c > hi)


def null_out_of_range(c: Column | str, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Keeps values within [lo, hi] (both bounds included); anything else, NaN too, becomes NULL."""
    c = _col(c)
    return F.when(~out_of_range(c, lo, hi), c)
