"""Decoding of binary decimals produced by change data capture (CDC) connectors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.parsing import is_full_match

# Captures the last 16 hex digits, provided that all preceding digits are sign extension.
_INT64_HEX_PATTERN = r"\A(?:0+(?=[0-7])|F+(?=[89A-F]))(.{16})\z"


def decimal_from_base64(text: Column, precision: int, scale: int) -> Column:
    """Decode a decimal from a base64 big-endian two's-complement unscaled integer of any length.

    Returns null for null, empty or invalid input, and for values that overflow the decimal type.
    """
    if precision > 18:
        raise ValueError("Binary decimals are supported up to a precision of 18.")
    is_base64 = is_full_match(text, "[A-Za-z0-9+/]+={0,2}") & (F.length(text) % 4 == 0)
    hex_digits = F.hex(F.unbase64(text))
    sign_extension = F.when(hex_digits >= "8", "F" * 16).otherwise("0" * 16)
    int64_hex = F.regexp_extract(
        F.concat(sign_extension, hex_digits), _INT64_HEX_PATTERN, 1
    )
    unscaled = F.conv(int64_hex, 16, -10).try_cast("decimal(19,0)")
    value = unscaled * F.lit(Decimal(1).scaleb(-scale))
    return F.when(is_base64, value.try_cast(f"decimal({precision},{scale})"))
