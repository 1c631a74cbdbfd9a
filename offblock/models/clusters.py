"""K-means clustering of monthly airport delay and cancellation profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from offblock.functions.flights import flown_delay, is_cancelled
from offblock.operators.bands import DELAY_BANDS, band_name
from offblock.operators.sampling import SEED
from offblock.schema import ORIGIN_MONTH
from offblock.scratch import materialize
from offblock.sources.tables import read_table

_OUTCOMES = (*(band.name for band in DELAY_BANDS), "cancelled")
_SHARES = [f"share_{outcome}" for outcome in _OUTCOMES]


def cluster_airport_months(
    spark: SparkSession, data_dir: str, clusters: int = 5, restarts: int = 3
) -> DataFrame:
    """Cluster airport-months by their distribution of delay bands and cancellations.

    K-means can converge to a poor local optimum, so it is run with several seeds and the model
    with the lowest training cost is used.
    """
    outcome = when(is_cancelled(), "cancelled").otherwise(
        band_name(flown_delay("dep_delay"))
    )
    shares = (count_if(col("outcome") == name) / count("*") for name in _OUTCOMES)
    profiles = materialize(
        read_table(spark, data_dir, "flights")
        .withColumn("outcome", outcome)
        .filter(col("outcome").isNotNull())
        .groupBy(*ORIGIN_MONTH)
        .agg(*shares)
        .toDF(*ORIGIN_MONTH, *_SHARES)
        .sortWithinPartitions(*ORIGIN_MONTH)
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    features_df = VectorAssembler(inputCols=_SHARES, outputCol="features").transform(
        profiles
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=clusters, tol=1e-3, solver="row", predictionCol="cluster_no")
    models = (kmeans.setSeed(SEED + run).fit(features_df) for run in range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
