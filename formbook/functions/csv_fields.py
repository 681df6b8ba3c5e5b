"""Column expressions for parsing CSV lines whose schema is only known at runtime.

``from_csv`` requires a fixed schema and does not expose a line's field count, so it cannot handle
files with header drift.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field. Within a quoted field, it is escaped by doubling.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote consumes the rest of the line."""
    field_pattern = F.lit(rf'(?s)\G({_CLOSED_FIELD}|".*),')
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), field_pattern)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def has_open_quote(line: Column) -> Column:
    """Return whether the line contains an unclosed quoted field."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
