"""Truncate or clamp values to fit column limits instead of rejecting them."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    encode,
    isnan,
    lit,
    octet_length,
    substring,
    when,
)

Number = int | Decimal


def cut_to_bytes(text: Column, limit: int) -> Column:
    """Truncate text to at most ``limit`` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    prefix_length = lit(max(limit - 3, 0))
    # A code point takes at most four bytes, and its continuation bytes are in the range 0x80 to 0xBF.
    for size in range(max(limit - 2, 0), limit + 1):
        splits_code_point = substring(encoded, size + 1, 1).between(b"\x80", b"\xbf")
        prefix_length = when(splits_code_point, prefix_length).otherwise(size)
    return when(
        octet_length(text) > limit, substring(encoded, 1, prefix_length).cast("string")
    ).otherwise(text)


def cut_to_utf16_units(text: Column, limit: int) -> Column:
    """Truncate text to at most ``limit`` UTF-16 code units without splitting a surrogate pair, such as an emoji."""
    encoded = encode(substring(text, 1, limit), "UTF-16BE")
    splits_code_point = substring(encoded, 2 * limit + 1, 1).between(b"\xdc", b"\xdf")
    truncated = decode(
        substring(encoded, 1, 2 * (limit - splits_code_point.cast("int"))), "UTF-16BE"
    )
    return when(octet_length(text) > limit, truncated).otherwise(text)


def clamp(
    value: Column, data_type: str, min_value: Number, max_value: Number
) -> Column:
    """Cast a value to ``data_type`` and clamp it to the given bounds. Non-numeric values become null."""
    low, high = (
        lit(str(limit)).try_cast(data_type) for limit in (min_value, max_value)
    )
    # If the value overflows the target type, compare it as a double to find which bound it exceeds.
    number = value.try_cast(data_type)
    as_double = value.try_cast("double")
    too_low = coalesce(number < low, as_double <= low)
    too_high = coalesce(number > high, as_double >= high)
    return (
        when(isnan(as_double), number)
        .when(too_low, low)
        .when(too_high, high)
        .otherwise(number)
    )


def integer_range(bits: int, unsigned: bool = False) -> tuple[int, int]:
    """Return the minimum and maximum integer for a bit width."""
    return (0, 2**bits - 1) if unsigned else (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def decimal_range(precision: int, scale: int) -> tuple[Decimal, Decimal]:
    """Return the minimum and maximum decimal for a precision and scale."""
    return tuple(Decimal((sign, (9,) * precision, -scale)) for sign in (1, 0))
