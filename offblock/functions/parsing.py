"""Column expressions for parsing CSV fields and numbers. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+),'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends; Spark's default ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; ``0.0`` yields null."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity, allowing surrounding spaces.

    A plain cast would also accept Java literals such as ``12f`` or ``0x1p3``.
    """
    return when(
        is_full_match(text, f" *+(?:{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}) *+"),
        text.try_cast("double"),
    )


def to_exact_integer(value: Column) -> Column:
    """Cast a double to a 32-bit integer if lossless: 12.0 gives 12, and 12.5 gives null."""
    return when(value.try_cast("int") == value, value.try_cast("int"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields on unquoted commas, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    content = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project expensive columns while blocking predicate pushdown.

    Spark pushes a filter through a projection by inlining the projected expressions, so a line
    would be split again for every predicate on one of its fields. A single-row generator
    prevents this and still supports whole-stage code generation.
    """
    return inline(array(struct(*columns)))
