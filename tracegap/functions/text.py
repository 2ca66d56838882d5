"""String expressions for composite keys and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, lpad, when


def _as_string(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("string")


def composite_key(first: Column | str, *others: Column | str) -> Column:
    """Join the parts with ``-``. Any null part makes the key null, so quality checks can detect it."""
    suffix_parts = [expr for part in others for expr in (lit("-"), _as_string(part))]
    return concat(_as_string(first), *suffix_parts)


def zero_padded(number: Column | str, digits: int = 2) -> Column:
    """Left-pad an integer with zeros to ``digits`` digits, without truncating longer numbers."""
    text = _as_string(number)
    return when(length(text) < digits, lpad(text, digits, "0")).otherwise(text)


def fixed_decimals(value: Column, decimals: int) -> Column:
    """Format a number to exactly ``decimals`` places, without an exponent or thousands separators."""
    return value.cast(f"decimal(38,{decimals})").cast("string")


def signed_decimals(value: Column, decimals: int) -> Column:
    """Format like ``fixed_decimals``, prefixed with the sign of the unrounded value (``+`` for zero)."""
    return concat(
        when(value < 0, "-").otherwise("+"), fixed_decimals(F.abs(value), decimals)
    )
