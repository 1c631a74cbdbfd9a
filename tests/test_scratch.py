"""Intermediate results are written to the checkpoint directory; cleanup deletes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from offblock.scratch import IterationCheckpointer, materialize, get_scratch_dir, staged
from tests.support import SuddenStop, assert_rows


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert get_input_dir(materialized_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_staged_table_is_deleted_on_failure(spark):
    with pytest.raises(SuddenStop), staged(spark.range(3)) as staged_df:
        staging_dir = get_input_dir(staged_df)
        raise SuddenStop
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(2))
    second_df = checkpointer.advance(first_df.withColumn("id", col("id") + 1))
    assert not get_input_dir(first_df).exists()
    assert_rows(second_df, [(1,), (2,)])
