"""Customer groups found in the data: buyers clustered by recency, frequency and value."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTERS = 5
STARTS = 4
MEASURES = {"log_orders": "ln(1 + orders)", "log_revenue": "ln(1 + greatest(revenue, 0))", "log_recency": "ln(1 + recency_days)"}


def buyer_measures(product_fact: DataFrame) -> DataFrame:
    """orders, revenue and recency_days of every user who ever bought.

    Recency counts from the user's last purchase to the last purchase of anyone.
    """
    checkouts = product_fact.where("action = 'checkout' and user_id is not null")
    buyers = checkouts.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.max("interaction_date").alias("latest"))
    last = checkouts.agg(F.max("interaction_date").alias("last"))
    return (buyers.join(F.broadcast(last))
            .select("user_id", "orders", "revenue", F.datediff("last", "latest").alias("recency_days")))


def _features(buyers: DataFrame) -> DataFrame:
    return buyers.withColumns({name: F.expr(f"cast({formula} as double)") for name, formula in MEASURES.items()})


def fit_segments(buyers: DataFrame, clusters: int = CLUSTERS, starts: int = STARTS) -> PipelineModel:
    """A model that puts buyers into ``clusters`` groups; it can be stored with ``model.save(path)``.

    Measures are scaled to unit deviation, and a constant measure has no weight. K-means may end in a
    poor grouping, so it starts ``starts`` times and the tightest grouping is kept.
    """
    assemble = VectorAssembler(inputCols=list(MEASURES), outputCol="measures")
    scale = StandardScaler(inputCol="measures", outputCol="scaled", withMean=False, withStd=True)
    prepare = Pipeline(stages=[assemble, scale]).fit(_features(buyers))
    scaled = prepare.transform(_features(buyers)).select("scaled").persist()
    try:
        means = [KMeans(k=clusters, featuresCol="scaled", predictionCol="cluster", maxIter=100, tol=1e-3, seed=seed).fit(scaled)
                 for seed in range(1, starts + 1)]
    finally:
        scaled.unpersist()
    return PipelineModel([*prepare.stages, min(means, key=lambda m: m.summary.trainingCost)])


def assign_segments(buyers: DataFrame, model: PipelineModel) -> DataFrame:
    """Buyers with the cluster that a fitted or loaded model gives them; equal measures give equal clusters."""
    return model.transform(_features(buyers)).select("user_id", "orders", "revenue", "recency_days", "cluster")
