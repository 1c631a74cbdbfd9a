"""Helpers for checkpointing intermediate results to shared storage to survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offblock.files import ManagedDirectory

_log = logging.getLogger(__name__)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offblock-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new directory under the scratch directory."""
    if output_dir:
        return output_dir
    default_dir = ManagedDirectory(
        spark, get_scratch_dir(spark), "offblock-output"
    ).path
    _log.info("writing to %s", default_dir)
    return default_dir


def _create_step_dir(spark: SparkSession) -> ManagedDirectory:
    return ManagedDirectory(spark, get_scratch_dir(spark), "offblock-step")


def _write_and_reload(rows: DataFrame, step_dir: ManagedDirectory) -> DataFrame:
    rows.write.mode("append").parquet(step_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(step_dir.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as Parquet until the application exits.

    This truncates the lineage and replaces Spark's size estimate with the actual file size. A
    join therefore broadcasts the result only if it is really below
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise uses a shuffle with skew handling.
    """
    step_dir = _create_step_dir(rows.sparkSession)
    step_dir.remove_at_exit()
    return _write_and_reload(rows, step_dir)


class IterationCheckpointer:
    """Checkpoint each iteration's state like ``materialize``, keeping only the latest one."""

    def __init__(self) -> None:
        self._folder: ManagedDirectory | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state``, then delete the previous checkpoint, which it may derive from."""
        previous_dir, self._folder = self._folder, _create_step_dir(state.sparkSession)
        self._folder.remove_at_exit()
        checkpointed_df = _write_and_reload(state, self._folder)
        if previous_dir:
            previous_dir.remove()
        return checkpointed_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files after the ``with`` block, for long-running jobs."""
    step_dir = _create_step_dir(rows.sparkSession)
    try:
        yield _write_and_reload(rows, step_dir)
    finally:
        step_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the ``with`` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
