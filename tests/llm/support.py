"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    """address anchor batch block count document fingerprint hits host id ids kept key
    language line lines lines_key n n_words node path personal_data position rank rule spans verdict
    word""".split()
)

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\n"),
    (None, "a document without an id, which is long enough to matter"),
    (None, None),
    (903, "Twice The Same Row\nwith a second line of text"),
    (903, "Twice The Same Row\nwith a second line of text"),
    (903, "the same id with another text\nwith a second line of text"),
    (-5, "ÄÖÜ İ ß 😀 naïve\u00a0café \x00 日本語 a document without an id"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs and add the clashing columns."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return with_clashing_columns(df)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def groups(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
