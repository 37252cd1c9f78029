"""Column expressions used by the cleaning layers."""

from quayside.functions.casts import (
    clamp_non_negative,
    fill_default,
    normalize_case,
    null_out_of_range,
    out_of_range,
    try_float,
    try_int,
)

__all__ = [
    "clamp_non_negative",
    "fill_default",
    "normalize_case",
    "null_out_of_range",
    "out_of_range",
    "try_float",
    "try_int",
]
