"""Clustering of driver ZIP codes into risk profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, lit

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import sum_where
from wreckoner.operators.joins import count_join_pairs
from wreckoner.schema import PERSONS, UNIT_KEY, UNITS
from wreckoner.session import map_concurrently
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables, open_tables

SHARES = {
    "alcohol_share": C.involves_alcohol,
    "speed_share": C.involves_speed,
    "hit_and_run_share": C.is_hit_and_run,
    "insured_share": C.is_insured,
}
MIN_PERSONS = 20
SEEDS = (1, 2, 3)


def build_zip_features(
    tables: CrashTables, min_persons: int = MIN_PERSONS
) -> DataFrame:
    """Compute the four shares for each ZIP code with at least ``min_persons`` person-unit pairs."""
    persons = tables.fingerprinted(
        PERSONS, *UNIT_KEY, "drvr_zip", where=isnotnull("drvr_zip")
    )
    units = tables.fingerprinted(
        UNITS,
        *UNIT_KEY,
        *(predicate().alias(name) for name, predicate in SHARES.items()),
    )
    return (
        count_join_pairs(persons, units, UNIT_KEY)
        .groupBy("drvr_zip")
        .agg(
            F.sum("pairs").alias("persons"),
            *(
                (sum_where("pairs", name) / F.sum("pairs")).alias(name)
                for name in SHARES
            ),
        )
        .filter(col("persons") >= min_persons)
    )


def cluster_zips(zips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id`` using k-means on the unscaled shares, ordered by ascending alcohol share.

    K-means can converge to a poor local optimum or leave a cluster empty, so it is run with several
    seeds and the best model is used.
    """
    zips = materialise(zips)
    if zips.isEmpty():
        return zips.withColumn("cluster_id", lit(0))
    features = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        zips
    )

    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(k=n_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-5).fit(
            features
        )
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-n_non_empty, model.summary.trainingCost), model

    _, best_model = min(
        map_concurrently(zips.sparkSession, fit, SEEDS), key=lambda run: run[0]
    )
    centres = [
        (tuple(centre), index)
        for index, centre in enumerate(best_model.clusterCenters())
    ]
    cluster_ids = lit([sorted(centres).index(centre) for centre in centres])
    return best_model.transform(features).select(
        *zips.columns, get(cluster_ids, "prediction").alias("cluster_id")
    )


def zip_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ZIP codes into four profiles by alcohol, speed, hit-and-run and insurance shares."""
    return cluster_zips(build_zip_features(open_tables(spark, data_dir)))
