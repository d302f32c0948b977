"""Strict parsers for raw string columns. Malformed values become null, even in ANSI mode.

A plain cast is too lenient for field data: it accepts `12f` and `Infinity` as numbers and
`2019-7` as a date. Every parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"^ *([+-]?\d+)(?:\.\d*)? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_CLOCK_HOURS = ", ".join(f"'{hour:02}:00'" for hour in range(24))


def parse_double(column: str) -> Column:
    """Parse a finite decimal, with optional sign, exponent and padding, as a double."""
    cast_sql = f"try_cast(`{column}` as double)"
    is_number = f"`{column}` rlike r'{_DECIMAL_PATTERN}' and abs({cast_sql}) < double('Infinity')"
    return _parse_plain_decimal(
        column, "double", otherwise=f"if({is_number}, {cast_sql}, null)"
    )


def parse_float32(column: str, *, keep_nan: bool = False) -> Column:
    """Parse a decimal as the nearest 32-bit float. Values beyond 3.4e38 overflow to infinity.

    With `keep_nan`, the string `NaN` is parsed as NaN instead of null.
    """
    pattern = rf"{_DECIMAL_PATTERN}|^ *NaN *\z" if keep_nan else _DECIMAL_PATTERN
    fallback_sql = (
        f"if(`{column}` rlike r'{pattern}', try_cast(`{column}` as float), null)"
    )
    return _parse_plain_decimal(column, "float", otherwise=fallback_sql)


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer, ignoring padding and truncating any fraction, as in `213.0`."""
    return expr(
        f"try_cast(regexp_extract(`{column}`, r'{_INTEGER_PATTERN}', 1) as int)"
    )


def parse_iso_date(column: str) -> Column:
    """Parse a valid calendar date in strict `yyyy-MM-dd` format."""
    return expr(
        f"if(`{column}` rlike r'{_ISO_DATE_PATTERN}', try_cast(`{column}` as date), null)"
    )


def parse_hour(column: str) -> Column:
    """Parse the hour (0 to 23) from a time in strict `HH:00` format."""
    return expr(
        f"if(`{column}` in ({_CLOCK_HOURS}), try_cast(left(`{column}`, 2) as int), null)"
    )


def _parse_plain_decimal(column: str, data_type: str, otherwise: str) -> Column:
    """Parse plain decimals on a fast path, falling back to the SQL expression `otherwise`.

    The fast path avoids a regex, which costs more than the cast. Only a plain decimal still casts
    with an exponent appended, and the length limit guarantees that it is finite.
    """
    quoted = f"`{column}`"
    is_candidate = (
        f"{quoted} >= '-' and {quoted} < ':' and octet_length({quoted}) <= 30"
    )
    fast_path_sql = (
        f"if({is_candidate}, try_cast({quoted} || 'e0' as {data_type}), null)"
    )
    return expr(f"coalesce({fast_path_sql}, {otherwise})")
