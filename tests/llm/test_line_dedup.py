"""Test line deduplication against a reference implementation, plus run compaction and recovery."""

import random

import pytest

from offblock.llm.line_dedup import LineHistory, with_unique_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    id_order,
    get_physical_plan,
    random_text,
)
from tests.support import SuddenStop, assert_rows


def reference_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_brute_force(spark, batches):
    rng = random.Random(4)
    line_pool = [random_text(rng, 3) for _ in range(60)]
    line_pool += [
        "",
        "123456789",
        "1234567890",
        "😀" * 9,
        "ÄÄÄÄÄÄÄÄÄÄ",
        "ääääääääää",
        "\u00a0123456789",
    ]
    line_pool += [f"\t{line.upper()} \r" for line in line_pool[:20]]
    ids = rng.sample(range(-50, 200), 100)
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))))
        for doc_id in ids
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (1 << 62, "\n".join(line_pool * 1500))]
    result = with_unique_lines(documents(spark, rows), batches=batches)
    actual = result.selectExpr(
        "doc_id", "lines.text", "lines.n_lines", "size(lines.dropped)"
    )
    assert_rows(actual, reference_dedup(rows))


def test_runs_are_compacted_and_survive_crashes_and_replays(
    spark, tmp_path, stop_before_publishing
):
    def add_batch(history, batch_id):
        docs = documents(
            spark, [(-batch_id, f"line of batch 0\nline of batch {batch_id}")]
        )
        return history.with_new_lines(docs, f"batch {batch_id}").first().lines.text

    history = LineHistory(spark, str(tmp_path), runs_per_level=2)
    assert add_batch(history, 0) == "line of batch 0\nline of batch 0"
    for batch_id in range(1, 5):
        assert add_batch(history, batch_id) == f"line of batch {batch_id}"
    assert [run.level for run in history.runs] == [2, 0]
    assert len(list(tmp_path.glob("run-*"))) == 2

    stop_before_publishing(1)
    with pytest.raises(SuddenStop):
        add_batch(history, 5)
    for _ in range(2):
        assert (
            add_batch(LineHistory(spark, str(tmp_path), runs_per_level=2), 5)
            == "line of batch 5"
        )
    assert LineHistory(spark, str(tmp_path)).owners().count() == 6


def test_batch_join_does_not_shuffle_existing_runs(spark, tmp_path, monkeypatch):
    history = LineHistory(spark, str(tmp_path))
    plans = []
    docs = documents(spark, [(1, "a line that is long enough")])
    history.with_new_lines(docs, "first")
    history.with_new_lines(docs, "second")
    monkeypatch.setattr(
        "offblock.llm.line_dedup.write_bucketed",
        lambda df, *_: plans.append(get_physical_plan(df)),
    )
    history.with_new_lines(docs, "third")
    assert (plans[0].count("SortMergeJoin"), plans[0].count("Exchange")) == (2, 1)
