"""Cluster links into segments with similar operating system distributions."""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickfold.operators.joins import KEY_LOAD, lookup
from clickfold.operators.ordering import number_rows
from clickfold.runtime import checkpointed, new_scratch_folder, stage_to_parquet

# Refinement stops once at most this fraction of links is closer to another centroid than to its assigned one.
CONVERGENCE_TOLERANCE = 0.005
# Squared distances this small are floating-point error, not a real difference between profiles.
ABSOLUTE_TOLERANCE = 1e-24
# Likewise, a link is only reassigned if another centroid is closer by more than this fraction of the distance.
RELATIVE_TOLERANCE = 1e-9


def cluster_link_audiences(
    dimension_counts: DataFrame,
    dimension: str = "os",
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each link to one of ``num_segments`` k-means clusters by its profile (click share per dimension value).

    ``distance`` is the squared distance to the centroid of the link's segment. No segment is left empty as long as
    there are at least that many distinct profiles. Every value of the dimension is used as a feature.
    """
    counts = dimension_counts.filter(F.col("dimension") == dimension)
    value_counts = stage_to_parquet(
        counts.groupBy("url_id", "value_id").agg(F.sum("clicks").alias("value_clicks"))
    )
    values = checkpointed(
        value_counts.groupBy("value_id").agg(F.count("*").alias(KEY_LOAD))
    )
    if not (num_features := values.count()):
        return counts.selectExpr("url_id", "clicks", "1 AS segment", "0D AS distance")

    profiles = _build_profiles(
        lookup(
            value_counts,
            number_rows(values, ["value_id"], row_count=num_features),
            ["value_id"],
            num_features,
        ),
        num_features,
    )
    # The block solver, which MLlib may select automatically, fails with fewer distinct profiles than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="cluster",
    ).fit(profiles)
    refined = _refine_clusters(
        value_counts,
        model.transform(profiles).select("url_id", "clicks", "cluster"),
        num_segments,
    )
    return refined.select("url_id", "clicks", "segment", "distance")


def _build_profiles(value_counts: DataFrame, num_features: int) -> DataFrame:
    """Return each link's total ``clicks`` and a sparse ``features`` vector of its click shares, indexed by ``place``.

    No built-in function creates a sparse vector, so they are written in MLlib's Parquet layout and read back as vectors.
    """
    shares = F.sort_array(F.collect_list(F.struct("place", "value_clicks"))).alias(
        "shares"
    )
    links = value_counts.groupBy("url_id").agg(
        F.sum("value_clicks").alias("clicks"), shares
    )
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(num_features).alias("size"),
        F.transform("shares.place", lambda position: (position - 1).cast("int")).alias(
            "indices"
        ),
        F.transform(
            "shares.value_clicks", lambda clicks: clicks / F.col("clicks")
        ).alias("values"),
    )
    scratch_path = new_scratch_folder(value_counts.sparkSession, "profiles")
    links.select("url_id", "clicks", vector.alias("features")).write.parquet(
        scratch_path
    )
    schema = StructType(
        [*links.drop("shares").schema, StructField("features", VectorUDT())]
    )
    return value_counts.sparkSession.read.schema(schema).parquet(scratch_path)


def _refine_clusters(
    value_counts: DataFrame, assignments: DataFrame, num_segments: int
) -> DataFrame:
    """Compute distances to the exact centroids and run further iterations of Lloyd's algorithm until convergence.

    MLlib may stop early, and may leave a cluster empty when most links share one profile. An empty cluster is reseeded
    with the link farthest from its centroid. Every iteration reduces the total distance, so the loop terminates.
    """
    min_distance = F.array_min("distances")
    is_misassigned = (
        F.col("distance") * (1 - RELATIVE_TOLERANCE) - min_distance > ABSOLUTE_TOLERANCE
    )
    metrics = (
        F.avg(is_misassigned.cast("int")),
        F.max("distance"),
        F.max_by("url_id", F.struct("distance", "url_id")),
    )
    while True:
        cluster_sizes = dict(sorted(assignments.groupBy("cluster").count().collect()))
        distances = stage_to_parquet(_measure(value_counts, assignments, cluster_sizes))
        misassigned_fraction, max_distance, outlier_id = distances.agg(*metrics).first()
        cluster = F.when(
            is_misassigned, F.array_position("distances", min_distance)
        ).otherwise(F.col("segment"))
        if len(cluster_sizes) < num_segments and max_distance > ABSOLUTE_TOLERANCE:
            cluster = F.when(
                F.col("url_id") == outlier_id, len(cluster_sizes) + 1
            ).otherwise(cluster)
        elif misassigned_fraction <= CONVERGENCE_TOLERANCE:
            return distances
        assignments = distances.select("url_id", "clicks", cluster.alias("cluster"))


def _measure(
    value_counts: DataFrame, assignments: DataFrame, cluster_sizes: Mapping[int, int]
) -> DataFrame:
    """Compute each link's squared ``distances`` to all centroids, its ``segment`` and the ``distance`` to that one.

    Profiles have one row per link and value, and centroids one row per value, so no full vector is materialised.
    """
    joined = lookup(value_counts, assignments, ["url_id"], sum(cluster_sizes.values()))
    shares = checkpointed(
        joined.withColumn("share", F.col("value_clicks") / F.col("clicks"))
    )
    mean_exprs = {
        f"mean_{cluster_id}": f"sum(if(cluster = {cluster_id}, share, 0)) / {size}"
        for cluster_id, size in cluster_sizes.items()
    }
    centroids = checkpointed(
        shares.groupBy("value_id").agg(
            *(F.expr(expr).alias(name) for name, expr in mean_exprs.items())
        )
    )
    totals = centroids.agg(
        F.count("*").alias("rows"),
        *(_centroid_stats(name).alias(name) for name in mean_exprs),
    ).first()

    def squared_distance_to(centroid_col: str) -> Column:
        matched_stats = _centroid_stats(centroid_col)
        total_stats = totals[centroid_col]
        # Each value the link lacks adds the square of the centroid's share. If it lacks none, this must be exactly 0.
        missing_squares = F.when(
            matched_stats["values"] < total_stats["values"],
            total_stats["squares"] - matched_stats["squares"],
        )
        return F.sum((F.col("share") - F.col(centroid_col)) ** 2) + F.greatest(
            missing_squares, F.lit(0.0)
        )

    by_link = lookup(shares, centroids, ["value_id"], totals.rows).groupBy(
        "url_id", "clicks", "cluster"
    )
    return (
        by_link.agg(F.array(*map(squared_distance_to, mean_exprs)).alias("distances"))
        .withColumn(
            "segment",
            F.array_position(F.lit(list(cluster_sizes)), F.col("cluster")).cast("int"),
        )
        .withColumn("distance", F.element_at("distances", F.col("segment")))
    )


def _centroid_stats(centroid_col: str) -> Column:
    """Aggregate a centroid into its number of non-zero components (``values``) and sum of squares (``squares``)."""
    return F.struct(
        F.count_if(F.col(centroid_col) > 0).alias("values"),
        F.sum(F.col(centroid_col) ** 2).alias("squares"),
    )
