"""Column expressions for strict CSV parsing.

A valid field either has no double quotes or is fully quoted with its inner quotes doubled. Spark's
CSV reader parses anything else on a best-effort basis; these expressions detect such records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_valid_quoting(record: Column) -> Column:
    """Return whether every field in the record has valid quoting."""
    return ~record.contains('"') | record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted values, or return null if its quoting is invalid."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        has_valid_quoting(record), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def value_at(fields: Column, index: Column | int) -> Column:
    """Return the value at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def index_of(header: Column, name: str) -> Column:
    """Return a column's zero-based index in the header, or null if it is missing or duplicated."""
    occurs_once = F.size(header) - F.size(F.array_remove(header, name)) == 1
    return F.when(occurs_once, F.array_position(header, name) - 1).cast("int")


def to_integer(value: Column) -> Column:
    """Parse ASCII digits with an optional minus as a long; return null if invalid or too large."""
    return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long"))
