"""Groups of persons who buy alike, found without preset rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PERSON = "customer_unique_id"


def behaviour_groups(rfm: DataFrame, k: int = 6, starts: int = 3) -> DataFrame:
    """Split scored persons into up to ``k`` groups of similar recency, frequency and money paid.

    K-means on the standardised Recency and the logarithms of Frequency and Monetary, the best of
    several ``starts``. Groups are numbered from 1 by falling mean Monetary. Persons without a Recency
    have a null group. Pass a stored table: it is read in every round of the search.
    """
    values = {
        "days": F.col("Recency").cast("double"),
        "log_orders": F.log(F.col("Frequency").cast("double")),
        "log_money": F.log1p(F.greatest(F.col("Monetary"), F.lit(0)).cast("double")),
    }
    persons = rfm.select(_PERSON, "Segment", "Recency", "Monetary", *[v.alias(name) for name, v in values.items()])
    known = persons.where("Recency is not null")
    kinds = known.select(*values).distinct().limit(k).count()
    if kinds < 2:
        return persons.select(_PERSON, "Segment", F.when(F.col("Recency").isNotNull(), 1).alias("behaviour_group"))
    spread = known.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in values for f in (F.avg, F.stddev_pop)]).first()
    scaled = [(F.col(name) - spread[f"avg_{name}"]) / (spread[f"stddev_pop_{name}"] or 1.0) for name in values]
    points = known.withColumn("features", array_to_vector(F.array(*scaled)))
    models = [KMeans(k=kinds, seed=seed, maxIter=100, tol=1e-4).fit(points) for seed in range(1, starts + 1)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(points).select(_PERSON, "Segment", "Monetary", "prediction")
    means = placed.groupBy("prediction").agg(F.avg("Monetary").alias("mean"))
    number = F.row_number().over(Window.orderBy(F.col("mean").desc(), "prediction")).alias("behaviour_group")
    grouped = placed.join(F.broadcast(means.select("prediction", number)), "prediction").select(_PERSON, "Segment", "behaviour_group")
    return grouped.unionByName(persons.where("Recency is null").select(_PERSON, "Segment", F.lit(None).cast("int").alias("behaviour_group")))
