"""Incremental maintenance of stored tables and reports as new records and corrections arrive."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    lit,
    size,
    to_date,
    xxhash64,
)

from offblock import files
from offblock.operators.bands import (
    band_report,
    band_totals,
    merge_band_totals,
    summarize_bands,
)
from offblock.operators.changes import (
    IDS_PER_RANGE,
    changes_to_versions,
    id_range_partition,
    get_latest_versions,
    records_to_versions,
    filter_newer_versions,
    upsert_versions,
)
from offblock.operators.cleaning import all_not_null, clean
from offblock.operators.lateness import (
    SUMMARY_COLUMNS,
    aggregate_lateness_totals,
    lateness_merge_exprs,
    with_lateness_metrics,
)
from offblock.schema import CARRIER_ORIGIN, FLIGHT_COLUMNS, FLIGHT_SCHEMA, ORIGIN_MONTH
from offblock.scratch import resolve_output_dir, staged
from offblock.sinks.versioned import VersionedTable
from offblock.sources.tables import read_table, table_path


class CorrectedRecords:
    """Maintains a ``table`` of each record's current version, partitioned by ID range."""

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = IDS_PER_RANGE
    ):
        self._ids_per_range = VersionedTable(spark, path).note.get(
            "ids_per_range", ids_per_range
        )
        self.partition = id_range_partition(self._ids_per_range)
        self.table = VersionedTable(spark, path, self.partition)

    def create(self, records: DataFrame, changes: DataFrame) -> None:
        """Create the table from the source records with the given changes applied."""
        originals = records_to_versions(records)
        metadata = {
            "ids_per_range": self._ids_per_range,
            "source": self._checksums(records),
        }
        with staged(get_latest_versions(changes_to_versions(changes))) as incoming:
            self.table.replace(
                upsert_versions(originals, filter_newer_versions(incoming, originals)),
                metadata,
            )

    def add(self, records: DataFrame) -> None:
        """Ingest new records. For partitions with no new records, only the IDs are read."""
        stored = self.table.note["source"]
        current = self._checksums(records)
        changed_partitions = [
            int(part)
            for part, checksum in current.items()
            if stored.get(part) != checksum
        ]
        if changed_partitions:
            incoming = records_to_versions(
                records.filter(self.partition.isin(changed_partitions))
            )
            self._offer(incoming, changed_partitions, {"source": stored | current})

    def merge(self, changes: DataFrame) -> None:
        """Apply changes idempotently, regardless of arrival order.

        Only partitions where a change takes effect are rewritten, so a replay writes nothing.
        """
        with staged(get_latest_versions(changes_to_versions(changes))) as incoming:
            self._offer(incoming, self.table.partitions_of(incoming))

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return non-deleted records, each with the ID of its last applied change, if any."""
        active_records = self.table.read(partitions).filter(~col("deleted"))
        last_change_id = col("change_id").alias("last_change_id")
        return active_records.select("record_id", *FLIGHT_COLUMNS, last_change_id)

    def _checksums(self, records: DataFrame) -> dict[str, int]:
        checksums = records.groupBy(self.partition).agg(bit_xor(xxhash64("record_id")))
        return {str(part): checksum for part, checksum in checksums.collect()}

    def _offer(
        self, versions: DataFrame, partitions: list[int], metadata: dict | None = None
    ) -> None:
        with staged(
            filter_newer_versions(versions, self.table.read(partitions))
        ) as newer_versions:
            if (
                affected_partitions := self.table.partitions_of(newer_versions)
            ) or metadata:
                merged = upsert_versions(
                    self.table.read(affected_partitions), newer_versions
                )
                self.table.replace_partitions(affected_partitions, merged, metadata)


def _load_corrected_records(
    spark: SparkSession, data_dir: str, output_dir: str
) -> CorrectedRecords:
    target = CorrectedRecords(spark, f"{output_dir}/corrected_records")
    changes = read_table(spark, data_dir, "flight_changes")
    if not target.table.exists:
        target.create(read_table(spark, data_dir, "flight_records"), changes)
        return target
    if files.exists(spark, table_path(data_dir, "flight_records")):
        target.add(read_table(spark, data_dir, "flight_records"))
    target.merge(changes)
    return target


def merge_flight_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving updates, inserts and deletes into the stored flight table.

    The first run creates the table. Later runs ingest new records and changes, and their
    ``data_dir`` may hold either the full history or only the latest changes.
    """
    return _load_corrected_records(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).read()


def _refresh_band_totals(
    records: CorrectedRecords, totals: VersionedTable
) -> DataFrame:
    """Recompute band totals for rewritten ID ranges only, then merge the totals of all ranges.

    Totals are never updated by subtraction, so deleting an outlier leaves no rounding error.
    """
    if stale_partitions := records.table.written_since(
        totals.note.get("records_version", 0)
    ):
        flights = records.read(stale_partitions).filter(all_not_null(ORIGIN_MONTH))
        new_totals = band_totals(
            flights.withColumn("ids", records.partition), ["ids", *ORIGIN_MONTH]
        )
        totals.replace_partitions(
            stale_partitions, new_totals, {"records_version": records.table.version}
        )
    return merge_band_totals(totals.read(), ORIGIN_MONTH)


def refresh_band_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored band report after corrections, replacing only the affected groups.

    The first run writes a report from the uncorrected records and then refreshes it. The job shares
    its corrected records table with ``merge_flight_changes`` in the same output directory.
    """
    output_root = resolve_output_dir(spark, output_dir)
    report = VersionedTable(spark, f"{output_root}/refreshed_band_report")
    if not report.exists:
        originals = read_table(spark, data_dir, "flight_records").filter(
            all_not_null(ORIGIN_MONTH)
        )
        report.replace(band_report(originals, ORIGIN_MONTH), {"records_version": 0})
    records = _load_corrected_records(spark, data_dir, output_root)
    if records.table.written_since(report.note["records_version"]):
        totals = VersionedTable(spark, f"{output_root}/band_totals", col("ids"))
        with staged(
            summarize_bands(_refresh_band_totals(records, totals), ORIGIN_MONTH)
        ) as current:
            stale_keys = report.read().subtract(current).select(*ORIGIN_MONTH)
            metadata = {"records_version": records.table.version}
            report.replace_groups(stale_keys, current.subtract(report.read()), metadata)
    return report.read()


def _quarter_name(quarter: int) -> str:
    return f"{quarter // 4}Q{quarter % 4 + 1}"


def _quarter_start(day: dt.date) -> dt.date:
    return day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)


class FlightStore:
    """A clean flight table, partitioned by batch and month, with a summary by carrier and origin.

    A batch is one calendar quarter of ``received_at``. Totals are stored per batch so that an
    open batch can be reloaded as more records arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._flights_path = f"{path}/flights"
        self._totals = VersionedTable(spark, f"{path}/totals", col("quarter"))
        self._summary = VersionedTable(spark, f"{path}/summary")

    @property
    def loaded_batches(self) -> list[str]:
        """The names of the loaded batches, such as 2024Q1, oldest first."""
        return [_quarter_name(quarter) for quarter in self._quarters]

    @property
    def open_since(self) -> dt.date | None:
        """The start date of the latest loaded batch, the only one still open to new records."""
        if not self._quarters:
            return None
        year, quarter = divmod(self._quarters[-1], 4)
        return dt.date(year, 3 * quarter + 1, 1)

    def load(self, records: DataFrame) -> None:
        """Add or overwrite batches. ``records`` must include all rows to date for each of its batches.

        A single scan writes each batch to its own partition. Each batch is then marked as loaded
        in the same commit as its totals, so it is safe to retry after a failure at any point.
        """
        received_date = to_date("received_at")
        quarters = records.select(
            F.year(received_date) * 4 + F.quarter(received_date) - 1
        ).distinct()
        batch = concat_ws("Q", F.year(received_date), F.quarter(received_date)).alias(
            "batch"
        )
        writer = (
            clean(records)
            .select(batch, "record_id", *FLIGHT_COLUMNS)
            .write.mode("overwrite")
        )
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch", "month"
        )
        writer.parquet(self._flights_path)
        for (quarter,) in sorted(quarters.collect()):
            metadata = {"quarters": sorted({*self._quarters, quarter})}
            self._totals.replace_partitions(
                [quarter], self._totals_of(quarter), metadata
            )
        totals = self._totals.read() if self._totals.exists else self._totals_of(0)
        batch_count = size(collect_set("quarter")).alias("batches")
        merged = totals.groupBy(*CARRIER_ORIGIN).agg(
            *lateness_merge_exprs(), batch_count
        )
        metrics = with_lateness_metrics(merged).select(
            *CARRIER_ORIGIN, *SUMMARY_COLUMNS, "batches"
        )
        self._summary.replace(metrics)

    def flights(self) -> DataFrame:
        """Return flights from the loaded batches, excluding any partially loaded new batch."""
        return self._read(self.loaded_batches)

    def summary(self) -> DataFrame:
        """Return the stored summary. ``batches`` counts the batches with flights in each group."""
        return self._summary.read()

    @property
    def _quarters(self) -> list[int]:
        return self._totals.note.get("quarters", [])

    def _totals_of(self, quarter: int) -> DataFrame:
        totals = aggregate_lateness_totals(
            self._read([_quarter_name(quarter)]), CARRIER_ORIGIN
        )
        return totals.withColumn("quarter", lit(quarter))

    def _read(self, batches: Sequence[str]) -> DataFrame:
        # A batch with no clean flights has no partition directory.
        paths = [f"{self._flights_path}/batch={batch}" for batch in batches]
        paths = [path for path in paths if files.exists(self._spark, path)]
        reader = self._spark.read.schema(FLIGHT_SCHEMA)
        if paths:
            reader = reader.option("basePath", self._flights_path)
        return reader.parquet(*paths).select(*FLIGHT_COLUMNS)


def incremental_flight_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: dt.date | None = None,
    reload_from: dt.date | None = None,
) -> DataFrame:
    """Incrementally load records by quarter of ``received_at`` and refresh the carrier summary.

    Each run reads the latest loaded quarter, which may have new records, and all later quarters.
    Earlier quarters are closed: to backfill records with an earlier ``received_at``, pass that date
    as ``reload_from``. If ``before`` is set, its quarter and all later ones are excluded.
    """
    store = FlightStore(spark, f"{resolve_output_dir(spark, output_dir)}/flight_store")
    records = read_table(spark, data_dir, "flight_records")
    received_at = col("received_at")
    if store.open_since is not None:
        start_date = _quarter_start(min(store.open_since, reload_from or dt.date.max))
        records = records.filter(received_at >= lit(start_date).cast("timestamp_ntz"))
    if before is not None:
        records = records.filter(
            received_at < lit(_quarter_start(before)).cast("timestamp_ntz")
        )
    store.load(records)
    return store.summary()
