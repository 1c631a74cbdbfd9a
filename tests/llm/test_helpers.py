"""Test shared helpers: tokenization, prefix sums, block tables, top-k and connected components."""

import operator
import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from offblock.llm.blocks import BlockTable
from offblock.llm.columns import prefix_scan
from offblock.llm.components import label_components
from offblock.llm.counting import top_k_by_count
from offblock.llm.tasks import run_starts, rebatch_by_group
from offblock.llm.words import WHITESPACE_TABLE, TokenizedTexts
from tests.llm.support import groups, get_physical_plan, split_on_whitespace
from tests.support import assert_rows


@given(st.lists(st.none() | st.text(" \t\nabé😀")))
def test_tokenization_matches_whitespace_split(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    expected = [split_on_whitespace(text) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.texts(np.ones(len(tokenized), bool)).to_pylist() == [
        " ".join(words) for words in expected
    ]


@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 5), st.integers(1, 8))
def test_rebatching_preserves_rows_and_never_splits_groups(keys, batch_rows, min_rows):
    def find_group_starts(batch):
        return run_starts(batch["key"].to_numpy())[1:]

    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    merged = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, find_group_starts, min_rows)
    ]
    assert sum(merged, []) == sorted(keys)
    assert all(first[-1] != second[0] for first, second in pairwise(merged))


def test_prefix_scan_carries_across_stride_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 256, 257, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    sums = df.select(prefix_scan(col("values"), operator.add))
    assert_rows(sums, [(list(accumulate(values, initial=0)),) for values in arrays])


def test_block_table_joins_annotations_without_shuffling_rows(spark):
    def annotate_block(block_rows, block_annotations):
        sizes = [len(block_rows)] * len(block_annotations)
        return pa.table(
            {
                "id": block_rows["id"].take(block_annotations["row"]),
                "note": block_annotations["note"],
                "size": sizes,
            }
        )

    large_df = spark.range(20, numPartitions=1).withColumn(
        "text", repeat(lit("x"), 1 << 20)
    )
    block_table = BlockTable(large_df, "text")
    annotations = block_table.rows.filter("id % 3 = 0").select(
        "address", (-col("id")).alias("note")
    )
    result = block_table.revisit(
        annotations, annotate_block, "id long, note long, size long"
    )
    assert get_physical_plan(result).count("Exchange") == 1
    assert_rows(result, [(n, -n, 8 if n < 16 else 4) for n in range(0, 20, 3)])


def test_top_k_selects_most_frequent_within_limit(spark):
    counts = spark.range(1, 2001).selectExpr(
        "id % 2 AS side", "id", "1 + 10000 DIV id AS n"
    )
    top_rows = top_k_by_count(counts, "id", 100, ["side"]).collect()
    for side in (0, 1):
        assert 90 <= sum(row.side == side for row in top_rows) <= 100
    assert set(range(1, 150)) <= {row.id for row in top_rows}


def test_labels_components_of_chain_star_and_random_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    chain = rng.sample(range(400), 400)
    edges = [*pairwise(chain), *((599, leaf) for leaf in range(400, 600))]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(140)]
    nodes = spark.range(900).selectExpr("id AS node", "5000 - id AS first_id")
    labels = label_components(
        nodes, spark.createDataFrame(edges * 2, "left long, right long")
    )
    expected = [
        (node, min(members), 5000 - max(members))
        for node, members in enumerate(groups(900, edges))
    ]
    assert_rows(labels.select("node", "root", "component_id"), expected)
