"""SCD Type 2 history of flight records, for point-in-time reporting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_date

from offblock.operators.changes import (
    changes_to_versions,
    get_latest_records,
    records_to_versions,
    filter_newer_versions,
)
from offblock.operators.ordered import with_nearest_non_null, with_running_sums
from offblock.schema import FLIGHT_COLUMNS
from offblock.scratch import IterationCheckpointer, resolve_output_dir
from offblock.sinks.datasets import write_parquet
from offblock.sources.tables import read_table

HISTORY_COLUMNS = ("record_id", "version_no", "valid_from", "valid_to", "change_id")


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Drop no-op versions and add ``version_no`` and ``valid_to``, partitioning by record and day."""
    checkpointer = IterationCheckpointer()
    keys = ["record_id"]
    order_cols = ["valid_from"]
    day = to_date("valid_from")
    payload = struct("deleted", *FLIGHT_COLUMNS)
    events = get_latest_records(
        versions, [*keys, *order_cols], ["change_id"], ["deleted", *FLIGHT_COLUMNS]
    )
    events = with_nearest_non_null(
        checkpointer.advance(events), keys, order_cols, day, before=payload
    )
    changes = checkpointer.advance(
        events.filter(~payload.eqNullSafe(col("before"))).drop("before")
    )
    periods = with_nearest_non_null(
        changes, keys, order_cols, day, ahead=True, valid_to=col("valid_from")
    )
    upserts = checkpointer.advance(periods.filter(~col("deleted")))
    numbered = with_running_sums(upserts, keys, "valid_from", day, version_no=lit(1))
    return numbered.withColumn("version_no", col("version_no").cast("int"))


def flight_record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each record with its validity period.

    ``valid_to`` is exclusive, and null for the current version. Changes that predate a record's
    ``received_at`` are ignored, and no-op changes create no version. Most records have no changes
    and bypass the sorting.
    """
    originals = records_to_versions(read_table(spark, data_dir, "flight_records"))
    changes = changes_to_versions(read_table(spark, data_dir, "flight_changes"))
    changed = originals.join(changes, "record_id", "left_semi")
    unchanged = originals.join(changes, "record_id", "left_anti").withColumn(
        "version_no", lit(1)
    )
    periods = _build_validity_periods(
        changed.unionByName(filter_newer_versions(changes, originals))
    )
    history = periods.unionByName(unchanged, allowMissingColumns=True)
    path = f"{resolve_output_dir(spark, output_dir)}/record_history"
    return write_parquet(history.select(*HISTORY_COLUMNS, *FLIGHT_COLUMNS), path)


def flights_as_of(history: DataFrame, timestamp: dt.datetime) -> DataFrame:
    """Return a point-in-time snapshot of the nine-column flight table from the stored history."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    is_expired = coalesce(col("valid_to") <= as_of, lit(False))
    return history.filter((col("valid_from") <= as_of) & ~is_expired).select(
        *FLIGHT_COLUMNS
    )
