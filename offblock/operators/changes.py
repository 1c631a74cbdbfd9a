"""Deduplication and change data capture: resolve the current version of a flight or record.

The latest version is selected with an aggregation rather than a window, so keys with many
versions are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, struct, when, xxhash64

from offblock.operators.cleaning import all_not_null
from offblock.schema import FLIGHT_COLUMNS, FLIGHT_KEY

# Corrections mostly affect recent records, so adjacent ids share a partition.
IDS_PER_RANGE = 1 << 18
_ID_PARTITIONS = 4096

# The version that sorts last by these columns is current. Original records have a null change id,
# so a change with the same timestamp takes precedence.
VERSION_ORDER = ("valid_from", "change_id")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the ``order`` and ``values`` columns of each group's latest row, plus aggregates."""
    latest = F.max(struct(*order, *values)).alias("_last")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Spark uses sort aggregation here. Leading with a hash avoids most key comparisons.
    grouped = df.groupBy(xxhash64(*keys), *keys)
    return grouped.agg(latest, *agg_exprs).select(*keys, "_last.*", *aggregates)


def get_latest_per_flight(
    records: DataFrame, values: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest record per flight. Records with incomplete keys are separate flights."""
    fallback_key = when(~all_not_null(FLIGHT_KEY), col("record_id"))
    keys = [*FLIGHT_KEY, "unmatched"]
    order = ["received_at", "record_id"]
    keyed = records.withColumn("unmatched", fallback_key)
    return get_latest_records(keyed, keys, order, values, **aggregates).drop(
        "unmatched"
    )


def id_range_partition(ids_per_range: int = IDS_PER_RANGE) -> Column:
    """Return the partition expression for tables that are looked up by ``record_id``."""
    return pmod(floor(col("record_id") / ids_per_range), lit(_ID_PARTITIONS))


def records_to_versions(records: DataFrame) -> DataFrame:
    """Convert source records to versions: id, ``VERSION_ORDER``, ``deleted`` and flight columns."""
    return records.select(
        "record_id",
        col("received_at").alias("valid_from"),
        lit(None).cast("long").alias("change_id"),
        lit(False).alias("deleted"),
        *FLIGHT_COLUMNS,
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert upserts and deletes to versions.

    Deletes are kept as tombstones so that an older upsert cannot restore a deleted record.
    """
    return changes.filter(col("change_kind").isin("upsert", "delete")).select(
        "record_id",
        col("changed_at").alias("valid_from"),
        "change_id",
        (col("change_kind") == "delete").alias("deleted"),
        *FLIGHT_COLUMNS,
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each ``record_id``."""
    return get_latest_records(
        versions, ["record_id"], VERSION_ORDER, ["deleted", *FLIGHT_COLUMNS]
    )


def filter_newer_versions(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Keep incoming versions that are newer than the current version or belong to a new record."""
    existing = current.select("record_id", struct(*VERSION_ORDER)).toDF("id", "rival")
    # The semi join avoids shuffling current versions if ``incoming`` is small enough to broadcast.
    same_record = col("id") == col("record_id")
    existing = existing.join(incoming, same_record, "left_semi")
    is_stale = same_record & (col("rival") >= struct(*VERSION_ORDER))
    return incoming.join(existing, is_stale, "left_anti")


def upsert_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of ``filter_newer_versions`` into the current versions by ``record_id``."""
    return current.join(updates, "record_id", "left_anti").unionByName(updates)
