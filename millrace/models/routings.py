"""Material clustering and nearest-neighbor matching based on routings."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_set,
    count_if,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from millrace.functions.text import process_family
from millrace.operators.columns import with_columns_evaluated_once
from millrace.operators.filters import filter_assigned, filter_not_null
from millrace.operators.similarity import most_similar_sets
from millrace.operators.skew import salted_join
from millrace.scratch import save, save_and_count
from millrace.session import run_concurrently

NUM_FAMILIES = 8
KMEANS_RUNS = 4
MIN_DONOR_SIMILARITY = 0.3


def similar_routing_donor(
    routing: DataFrame, labor: DataFrame, min_similarity: float = MIN_DONOR_SIMILARITY
) -> DataFrame:
    """Find each unbuilt material's approximate nearest neighbor among built materials, by shared operation types."""
    steps = filter_assigned(routing, "material", "std_text_key")
    # A profile holds one 64-bit hash per operation type, because hashes compare much faster than strings.
    profiles = steps.groupBy("material").agg(
        sort_array(collect_set(xxhash64("std_text_key"))).alias("items")
    )
    built = labor.select("material", lit(True).alias("is_built")).distinct()
    profiles = save(profiles.join(built, "material", "left"))
    unbuilt = profiles.filter(col("is_built").isNull())
    donors = save(
        profiles.filter("is_built")
        .groupBy("items")
        .agg(F.min("material").alias("donor"))
    )
    matches = most_similar_sets(unbuilt, donors, min_similarity).join(
        donors.toDF("match", "donor"), "match"
    )
    with_donors = salted_join(unbuilt, matches, ["items"], "left")
    return with_donors.select(
        "material", size("items").alias("profile_size"), "donor", "similarity"
    )


def material_families(
    routing: DataFrame, num_families: int = NUM_FAMILIES
) -> DataFrame:
    """Cluster materials with k-means, using each process's share of their routing rows as features."""
    parsed = with_columns_evaluated_once(
        filter_assigned(routing, "material"), process=process_family("std_text_key")
    )
    steps = filter_not_null(parsed, "process")
    # Safe to collect: process codes have two digits, so there are at most 100.
    processes = sorted(
        row.process for row in steps.select("process").distinct().collect()
    ) or ["00"]
    counts = array(*(count_if(col("process") == process) for process in processes))
    materials = steps.groupBy("material").agg(
        F.count("*").alias("routing_rows"), counts.alias("counts")
    )
    main_process = get(
        lit(processes), (array_position("counts", array_max("counts")) - 1).cast("int")
    )
    mix = transform("counts", lambda count: count / col("routing_rows"))
    materials = save(
        materials.select(
            "material",
            "routing_rows",
            main_process.alias("main_process"),
            mix.alias("mix"),
        )
    )

    clustered = _with_family(materials, num_families)
    centroid = array(*(avg(col("mix")[index]) for index in range(len(processes))))
    centroids = clustered.groupBy("family").agg(centroid.alias("mean"))
    squared_diffs = zip_with(
        "mix", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    with_centroids = clustered.join(broadcast(centroids), "family")
    return with_centroids.select(
        "material", "routing_rows", "main_process", "family", distance.alias("distance")
    )


def _with_family(materials: DataFrame, num_families: int) -> DataFrame:
    """Fit k-means with several seeds on the distinct mixes, weighted by material count, and apply the best model."""
    mixes, mix_count = save_and_count(
        materials.groupBy("mix").agg(F.count("*").cast("double").alias("weight"))
    )
    if mix_count < 2:
        return materials.withColumn("family", lit(0))
    features = array_to_vector(col("mix"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_families,
            seed=seed,
            weightCol="weight",
            predictionCol="family",
            initSteps=5,
            maxIter=100,
            tol=1e-6,
        )
        return kmeans.fit(mixes.withColumn("features", features))

    models = run_concurrently(
        materials.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(KMEANS_RUNS)),
    )
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(materials.withColumn("features", features)).drop(
        "features"
    )
