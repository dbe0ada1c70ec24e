"""Strict parsing of string columns in trip records, without raising on invalid input.

A valid number is a finite decimal with an optional sign, exponent and surrounding ASCII whitespace.
Anything else parses to null, regardless of the session's ANSI mode. A plain cast is not enough
because it also accepts ``NaN``, ``inf``, ``4d`` and hexadecimal floats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER = rf"\A\s*+[+-]?+{UNSIGNED_DECIMAL}\s*+\z"

# Epoch seconds for the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _parse_decimal_sql(name: str) -> str:
    # Fast path: only a plain decimal still casts with "e0" appended. This handles nearly all values
    # at a third of the regex's cost. The range check skips it for leading whitespace and words.
    column = quoted(name)
    return f"""coalesce(
        if({column} >= '+' AND {column} < ':', try_cast(concat({column}, 'e0') AS DOUBLE), NULL),
        if({column} RLIKE r'{_NUMBER}', try_cast({column} AS DOUBLE), NULL))"""


def number(name: str) -> Column:
    """Parse a string column as a finite double, returning null for invalid values."""
    value = _parse_decimal_sql(name)
    return F.expr(
        f"if({value} > double('-inf') AND {value} < double('inf'), {value}, NULL)"
    )


def epoch_second(name: str) -> Column:
    """Parse a string column as epoch seconds, rounded down; null outside years 1 to 9999."""
    value = _parse_decimal_sql(name)
    in_range = f"{value} >= {MIN_EPOCH_SECONDS} AND {value} < {MAX_EPOCH_SECONDS + 1}"
    return F.expr(f"if({in_range}, floor({value}), NULL)")
