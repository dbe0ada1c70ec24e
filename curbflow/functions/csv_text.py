"""Column expressions for parsing and validating individual CSV lines.

Spark's CSV parser silently repairs stray quotes and cannot distinguish missing fields from empty
ones, so lines that need individual validation are split here. All quantifiers are possessive,
which keeps matching time linear and stack usage constant for lines of any length.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.parsing import UNSIGNED_DECIMAL

_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_LINE = (
    rf'\A(?:(?>{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)
_FIELD_CONTENT = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?+,'
_FLOAT_LITERAL = rf"\s*+[+-]?+(?:{UNSIGNED_DECIMAL}|(?i:nan|infinity|inf))\s*+"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields (null if empty). Return null for malformed quoting."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT))
    unescaped = F.transform(
        raw_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    is_unquoted = ~line.contains('"')
    fields = F.when(is_unquoted, F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), unescaped
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends in an unclosed quoted field, indicating a multiline record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_LINE)


def matches_field_layout(
    line: Column, field_count: int, numeric_fields: Collection[int]
) -> Column:
    """Check that a line has ``field_count`` fields, with floats at the ``numeric_fields`` indices.

    Every comma is a delimiter, even inside quotes. ``nan`` and ``inf`` count as floats.
    """
    if field_count < 1 or any(not 0 <= i < field_count for i in numeric_fields):
        raise ValueError(
            f"numeric fields {numeric_fields} do not lie within {field_count} fields"
        )
    field_patterns = (
        _FLOAT_LITERAL if i in numeric_fields else "[^,]*+" for i in range(field_count)
    )
    return line.rlike(r"\A" + ",".join(field_patterns) + r"\z")
