"""Deduplicate lines across documents to remove repeated menus, licences, signatures and the like.

Previously seen lines are stored as runs: tables of line hashes with identical bucketing and sort
order. Each batch finds its new lines with sort-merge anti-joins, which shuffle the batch but never
a run, and writes them as a level-0 run. A full level is compacted into a single run at the next
level, so the number of runs grows logarithmically with the number of batches.
"""

import json
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from offblock import files
from offblock.llm.blocks import read_bucketed, create_scratch_dir, write_bucketed
from offblock.llm.columns import (
    ascii_lower,
    document_key,
    unique_column_name,
    id_sort_key,
    let,
    null_to_empty,
)
from offblock.llm.tasks import get_shuffle_partitions

MIN_KEY_CHARS = 10
RUNS_PER_LEVEL = 3
NUM_BATCHES = 4

_RUN_SCHEMA = "line_hash binary, owner long"
_WHITE_SPACE = " \t\n\v\f\r"


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    """Return ``document``, ``position`` and 128-bit ``line_hash`` per line, skipping short lines."""
    trimmed_lines = transform(
        _split_lines(), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    # Project the document key before exploding, or it would be recomputed for every line.
    return (
        docs.select(document_key().alias("document"), trimmed_lines.alias("lines"))
        .select("document", posexplode_outer("lines").alias("position", "line"))
        .filter(length("line") >= min_key_chars)
        .select("document", "position", unhex(md5(ascii_lower(col("line")))))
        .toDF("document", "position", "line_hash")
    )


def _with_deduplicated_text(
    docs: DataFrame, lines: DataFrame, owners: DataFrame, output: str
) -> DataFrame:
    """Add a struct column with each document's text, excluding lines owned by other documents."""
    key_col = unique_column_name(docs, f"{output}_key")
    dropped_col = unique_column_name(docs, f"{output}_dropped")
    duplicates = (
        lines.withColumn("owner", col("document.id"))
        .join(owners, ["line_hash", "owner"], "left_anti")
        .groupBy(col("document").alias(key_col))
        .agg(collect_set("position").alias(dropped_col))
    )
    dropped_positions = coalesce(sort_array(dropped_col), array().cast("array<int>"))

    def remove_duplicate_lines(text_lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(text_lines) - 1), dropped_positions
        )
        return struct(
            array_join(
                transform(retained_positions, lambda i: text_lines[i]), "\n"
            ).alias("text"),
            size(text_lines).cast("long").alias("n_lines"),
            dropped_positions.alias("dropped"),
        )

    joined = docs.withColumn(key_col, document_key()).join(duplicates, key_col, "left")
    return joined.withColumn(output, let(_split_lines(), remove_duplicate_lines)).drop(
        key_col, dropped_col
    )


class Run(NamedTuple):
    """Metadata for a stored run. Level-0 runs record the name of the batch that created them."""

    folder: str
    level: int
    buckets: int
    batch: str | None = None


class LineHistory:
    """A persistent index of line hashes for incremental deduplication across batches and jobs.

    A run is committed only once a manifest lists it, so an interrupted job leaves the history
    unchanged, and retrying the latest batch under the same name is idempotent. Runs written by
    this instance are deleted after compaction; runs from earlier jobs are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_key_chars: int = MIN_KEY_CHARS,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._min_key_chars = min_key_chars
        self._runs_per_level = runs_per_level
        self._manifests = f"{self._folder}/manifests"
        self._written: dict[str, files.ManagedDirectory] = {}
        versions = files.list_names(spark, self._manifests)
        self._version = len(versions)
        latest_manifest = (
            files.read_text(spark, f"{self._manifests}/{versions[-1]}")
            if versions
            else "[]"
        )
        self.runs = [Run(*fields) for fields in json.loads(latest_manifest)]
        self._buckets = (
            self.runs[0].buckets if self.runs else get_shuffle_partitions(spark)
        )

    def with_new_lines(
        self, docs: DataFrame, batch: str, output: str = "lines"
    ) -> DataFrame:
        """Record a batch and add its deduplicated text, as described in ``with_unique_lines``.

        Earlier batches take precedence regardless of document id. Write the result before adding
        the next batch.
        """
        lines = _hash_lines(docs, self._min_key_chars)
        self.record(lines, batch)
        return _with_deduplicated_text(docs, lines, self._read(self.runs[-1]), output)

    def record(self, lines: DataFrame, batch: str) -> None:
        """Append a run of unseen line hashes, each with the lowest document id that contains it."""
        if self.runs and self.runs[-1].batch == batch:
            return
        self._compact()
        new_lines = lines.groupBy("line_hash").agg(F.min("document.id").alias("owner"))
        if not self.runs:
            new_lines = new_lines.repartition(self._buckets, "line_hash")
        for run in self.runs:
            new_lines = new_lines.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        self._publish([*self.runs, self._write(new_lines, 0, batch)])

    def owners(self) -> DataFrame:
        """Return every recorded ``line_hash`` with its ``owner``, the document that retains it."""
        empty_df = self._spark.createDataFrame([], _RUN_SCHEMA)
        return self._union(self.runs) if self.runs else empty_df

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs if run.level == level])
            >= self._runs_per_level
        ):
            level += 1
            merged_run = self._write(
                self._union(level_runs).repartition(self._buckets, "line_hash"), level
            )
            self._publish(
                [*(run for run in self.runs if run not in level_runs), merged_run]
            )
            for run in level_runs:
                if run.folder in self._written:
                    self._written.pop(run.folder).remove()

    def _union(self, runs: list[Run]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._read, runs))

    def _read(self, run: Run) -> DataFrame:
        path = f"{self._folder}/{run.folder}"
        return read_bucketed(self._spark, path, _RUN_SCHEMA, "line_hash", run.buckets)

    def _write(self, df: DataFrame, level: int, batch: str | None = None) -> Run:
        run_dir = files.ManagedDirectory(self._spark, self._folder, "run")
        self._written[run_dir.name] = run_dir
        write_bucketed(df, run_dir.path, "line_hash", self._buckets)
        return Run(run_dir.name, level, self._buckets, batch)

    def _publish(self, runs: list[Run]) -> None:
        manifest_name = f"{self._version:010d}.json"
        files.publish_text(
            self._spark, self._manifests, manifest_name, json.dumps(runs)
        )
        self.runs, self._version = runs, self._version + 1


def with_unique_lines(
    docs: DataFrame,
    output: str = "lines",
    min_key_chars: int = MIN_KEY_CHARS,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Add a copy of ``text`` without the lines that appear in a document with a lower ``doc_id``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than ``min_key_chars`` after trimming are always retained, as are repeats within
    the first document containing a line. The output struct holds the deduplicated ``text``, the
    original line count ``n_lines`` and the positions of the ``dropped`` lines.

    Null or empty text counts as one empty line. Rows with the same id are treated as one document,
    and rows with a null id as the last document. The corpus is processed through a new
    ``LineHistory`` in ``batches`` ascending id ranges; the batch count does not affect the result.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark, "lines")
    quantiles = [batch / batches for batch in range(batches)]
    id_bounds = docs.select(id_sort_key().alias("id")).approxQuantile(
        "id", quantiles, 0.01
    )[1:]
    batch_index = sum(
        ((col("document.id") > bound).cast("int") for bound in id_bounds), lit(0)
    )
    lines = _hash_lines(docs, min_key_chars).withColumn("batch", batch_index)
    lines.write.partitionBy("batch").parquet(f"{scratch_dir}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{scratch_dir}/lines")

    history = LineHistory(spark, f"{scratch_dir}/history", min_key_chars)
    for batch in range(len(id_bounds) + 1):
        history.record(lines.filter(col("batch") == batch), str(batch))
    return _with_deduplicated_text(docs, lines, history.owners(), output)
