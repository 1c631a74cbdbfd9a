"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    least,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

_MAX_ID = (1 << 63) - 1
_SCAN_STRIDE = 256


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name += "_"
    return name


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def id_sort_key(doc_id: Column | str = "doc_id") -> Column:
    """Return a non-null numeric sort key that orders null ids last."""
    return coalesce(doc_id, lit(_MAX_ID))


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` that is safe with duplicate ids."""
    return struct(id_sort_key().alias("id"), xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), body)[0]


def slice_array(values: Column, start: Column, stop: Column) -> Column:
    """Return ``values[start:stop]``. In a lambda, Spark's ``slice`` copies the whole array."""
    return transform(
        array_repeat(start, stop - start), lambda offset, i: values[offset + i]
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an integer array, with a leading 0.

    Appending copies the array, so long arrays are scanned in chunks.
    """

    def scan(chunk: Column, initial: Column) -> Column:
        return aggregate(
            chunk,
            F.array(initial),
            lambda acc, x: concat(acc, F.array(combine(element_at(acc, -1), x))),
        )

    def split_into_chunks(array: Column) -> Column:
        return transform(
            sequence(lit(0), size(array), lit(_SCAN_STRIDE)),
            lambda start: slice_array(
                array, start, least(start + _SCAN_STRIDE, size(array))
            ),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks,
            lambda chunk: aggregate(chunk, lit(0), lambda acc, x: combine(acc, x)),
        )
        scans = let(
            scan(totals, lit(0)),
            lambda prefixes: transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 2, _SCAN_STRIDE),
            ),
        )
        return concat(F.array(lit(0)), flatten(scans))

    return let(let(values, split_into_chunks), scan_chunks)
