"""Classify pages by URL rules, falling back to the host link graph when no rule matches.

Trust propagates from trusted hosts along links, using personalised PageRank. Distrust propagates
from blocked hosts along reversed links, because a host controls its outbound links but not its
inbound ones. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from offblock.llm.columns import ascii_lower, null_to_empty
from offblock.operators.iteration import run_iterations
from offblock.scratch import materialize

DAMPING = 0.85
NUM_ITERATIONS = 20
MAX_DISTRUST = 0.5

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, such as ``example.com/de/``."""
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), host)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host edges from links, excluding self-loops."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(
        url_host("url").alias("source"), explode_outer(targets).alias("target")
    )
    links = links.withColumn("target", ascii_lower(col("target")))
    return links.filter("source != '' AND source != target").distinct()


def compute_host_scores(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    steps: int = NUM_ITERATIONS,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` within ``steps`` hops of a seed.

    ``seeds`` has the same three columns. A host's score is its seed weight plus ``damping`` times
    the sum of its neighbours' degree-normalised scores. This is personalised PageRank scaled to
    units of one seed, so thresholds do not depend on the number of hosts. Only host-level data is
    shuffled, never pages.
    """

    def make_arc(kind: str, host_col: str, neighbour_col: str) -> Column:
        return struct(lit(kind), col(host_col), col(neighbour_col)).cast(
            "struct<kind: string, host: string, neighbour: string>"
        )

    arc_pair = array(
        make_arc("trust", "source", "target"), make_arc("distrust", "target", "source")
    )
    arcs = materialize(edges).select(inline(arc_pair))
    weights = arcs.groupBy("kind", "host").agg((damping / count("*")).alias("share"))
    arcs = materialize(arcs.join(materialize(weights), ["kind", "host"]))
    seed_scores = materialize(
        seeds.unpivot("host", ["trust", "distrust"], "kind", "score").filter(
            "score > 0"
        )
    )

    def propagate(scores: DataFrame) -> DataFrame:
        contributions = scores.join(arcs, ["kind", "host"]).selectExpr(
            "neighbour AS host", "kind", "score * share AS score"
        )
        with_seeds = contributions.unionByName(seed_scores)
        return with_seeds.groupBy("kind", "host").agg(F.sum("score").alias("score"))

    by_kind = (
        run_iterations(seed_scores, propagate, steps)
        .groupBy("host")
        .pivot("kind", ["trust", "distrust"])
    )
    return by_kind.sum("score").fillna(0.0)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    listed_hosts: DataFrame | None = None,
    max_distrust: float = MAX_DISTRUST,
    damping: float = DAMPING,
    steps: int = NUM_ITERATIONS,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the name of the matched ``rule`` if any, ``verdict``
    and the host's ``trust`` and ``distrust``. The longest matching rule applies, with ties broken
    by rule order. Unmatched pages are blocked only if their host's distrust is strictly greater
    than both ``max_distrust`` and its trust.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow
    and block, respectively. ``listed_hosts`` (``host``, ``trust``, ``distrust``) adds seeds from a
    list of any size. A URL that is null or lacks ``://`` has an empty host and path, and is
    allowed. A null ``html`` has no links.
    """
    host = col("host")
    path = col("path")
    verdict = col("verdict")
    rule_results = (
        pages.select(
            "page_id", url_host("url").alias("host"), url_path("url").alias("path")
        )
        .withColumn("longest", _match_longest_rule(host, path, rules))
        .select("page_id", "host", "path", "longest.*")
    )
    seeds = rule_results.groupBy("host").agg(
        (count_if(verdict == "allow") / count("*")).alias("trust"),
        (count_if(verdict == "block") / count("*")).alias("distrust"),
    )
    if listed_hosts is not None:
        seeds = seeds.unionByName(listed_hosts.select(*seeds.columns))
    scores = materialize(
        compute_host_scores(extract_host_edges(pages), seeds, damping, steps)
    )
    scored = rule_results.join(scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = col("distrust") > greatest(lit(max_distrust), col("trust"))
    link_verdict = when(is_distrusted, "block").otherwise("allow")
    classified = scored.withColumn("verdict", coalesce(verdict, link_verdict))
    return classified.select(*rule_results.columns, "trust", "distrust")
