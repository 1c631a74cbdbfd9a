"""Shared training utilities: a date-based split and a regularised classifier with feature hashing."""

import datetime as dt
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exp,
    from_json,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from offblock import files
from offblock.scratch import staged

# By default, models train on flights before this date and score flights on or after it.
TRAIN_CUTOFF_DATE = dt.date(2024, 10, 1)

# Default number of hash buckets per categorical feature.
BUCKETS = 1 << 14

_MAX_ITERATIONS = 40
_TOLERANCE = 1e-5


def split_by_date(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split records into those before the cutoff date and those on or after it."""
    return df.filter(col("fl_date") < cutoff), df.filter(col("fl_date") >= cutoff)


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def _numeric_feature(column: str) -> Column:
    return coalesce(column, lit(0.0))


def _bucket_lookup_array(values: Mapping[int, float], num_buckets: int) -> Column:
    """Build a constant array indexed by bucket, with 0 for missing buckets.

    The array is parsed from JSON because ``lit`` would make a JVM call for every element.
    """
    dense = [values.get(bucket, 0) for bucket in range(num_buckets)]
    return from_json(lit(json.dumps(dense)), "array<double>")


@dataclass(frozen=True)
class Classifier:
    """A fitted model of the log odds of each class relative to the reference class, 0.

    Each non-reference class has an entry in ``intercepts`` and a row in ``weights``. A row holds
    one weight per bucket of each categorical feature in ``vocabulary``, followed by one per
    numeric feature in ``measures``.
    """

    vocabulary: Mapping[str, Sequence[int]]
    measures: Sequence[str]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]
    buckets: int = BUCKETS

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a model written by ``save``."""
        return cls(**json.loads(files.read_text(spark, path)))

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, an array of class probabilities.

        Uses plain column expressions, which are much faster than building a feature vector per row.
        """
        log_odds = map(self._log_odds, self.intercepts, self.weights)
        with_odds = df.withColumn("chances", array(lit(1.0), *map(exp, log_odds)))
        odds = [col("chances")[label] for label in range(len(self.intercepts) + 1)]
        return with_odds.withColumn("chances", array(*(x / sum(odds) for x in odds)))

    def _log_odds(self, intercept: float, weights: Sequence[float]) -> Column:
        logit = lit(intercept)
        weight_iter = iter(weights)
        for name, buckets in self.vocabulary.items():
            coefs = dict(zip(buckets, islice(weight_iter, len(buckets)), strict=True))
            logit += _bucket_lookup_array(coefs, self.buckets)[
                _hash_bucket(name, self.buckets)
            ]
        for name, weight in zip(self.measures, weight_iter, strict=True):
            logit += _numeric_feature(name) * weight
        return logit


@dataclass(frozen=True)
class LogisticEstimator:
    """Logistic regression over categorical (``categories``) and numeric (``measures``) features.

    Null is treated as its own category, unseen categories have no effect, and null numeric values
    are imputed as 0. ``effect_size`` is the typical magnitude of a weight in log odds and controls
    how strongly rare categories are shrunk towards zero. Each categorical feature is hashed to
    ``buckets`` weights, which bounds the model size; colliding values share a weight.
    """

    classes: int
    effect_size: float
    categories: Sequence[str]
    measures: Sequence[str] = ()
    buckets: int = BUCKETS

    def fit(self, train_df: DataFrame) -> Classifier:
        """Fit a classifier on the rows with a non-null, zero-based ``label``.

        Identical examples are collapsed into one weighted row, so each optimiser pass reads only
        distinct examples.
        """
        features = {name: _hash_bucket(name, self.buckets) for name in self.categories}
        features |= {name: _numeric_feature(name) for name in self.measures}
        labelled = train_df.filter(col("label").isNotNull()).withColumns(features)
        with staged(labelled.groupBy(*features, "label").count()) as weighted:
            counts = dict(weighted.groupBy("label").sum("count").collect())
            if len(counts) < 2:
                return self._prior(counts)
            return self._regression(weighted, sum(counts.values()))

    def _prior(self, counts: Mapping[int, int]) -> Classifier:
        """Build a smoothed, intercept-only model for data with fewer than two classes."""
        base, *others = (counts.get(label, 0) + 1 for label in range(self.classes))
        return Classifier(
            {}, [], [math.log(count / base) for count in others], [[]] * len(others)
        )

    def _regression(self, weighted: DataFrame, num_examples: int) -> Classifier:
        bucket_sets = (
            sort_array(collect_set(name)).alias(name) for name in self.categories
        )
        vocabulary = weighted.agg(*bucket_sets).first().asDict()
        indexed = weighted
        for name, buckets in vocabulary.items():
            lookup = _bucket_lookup_array(
                {bucket: i for i, bucket in enumerate(buckets)}, self.buckets
            )
            indexed = indexed.withColumn(name, lookup[col(name)])
        encoded_cols = [f"{name}_encoded" for name in vocabulary]
        encoder = OneHotEncoder(
            inputCols=list(vocabulary), outputCols=encoded_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*encoded_cols, *self.measures], outputCol="features"
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=1 / (self.effect_size**2 * num_examples),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(assembler.transform(encoder.fit(indexed).transform(indexed)))
        intercepts = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        if model.numClasses > 2:
            intercepts = intercepts[1:] - intercepts[0]
            weights = weights[1:] - weights[0]
        return Classifier(
            vocabulary,
            list(self.measures),
            intercepts.tolist(),
            weights.tolist(),
            self.buckets,
        )
