"""Segment accounts by the mix of product modules they use."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from tidemart.operators.joins import lookup_join
from tidemart.operators.sequences import with_neighbours
from tidemart.storage.scratch import materialize


def _index_modules(usage: DataFrame) -> DataFrame:
    """Assign each module a unique zero-based feature index, ``dimension``."""
    modules = usage.select("module", lit(0).alias("series")).distinct()
    indexed = with_neighbours(modules, ["series"], ["module"], col("module"))
    return materialize(
        indexed.selectExpr("module", "position - 1 AS dimension"), "modules"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector by parsing its serialized form, as no built-in creates one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]


def _build_usage_profiles(
    usage: DataFrame, modules: DataFrame, num_modules: int
) -> DataFrame:
    by_account = lookup_join(usage, modules, ["module"]).groupBy("account_id")
    totals = by_account.agg(
        F.sum("count").alias("views"),
        expr("min(struct(-count, module)).module AS top_module"),
        expr("sort_array(collect_list(struct(dimension, count))) AS used"),
    )
    shares = expr("transform(used.count, count -> count / views)")
    features = _sparse_vector(num_modules, col("used.dimension"), shares)
    return totals.withColumn("features", features).drop("used")


def _compute_centroid_distances(usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's Euclidean distance to its segment centroid across all modules.

    Each unused module contributes the square of its centroid coordinate. These squares are summed
    once per segment, so accounts need no rows for unused modules.
    """
    shares = lookup_join(usage, accounts, ["account_id"]).selectExpr(
        "*", "count / views AS share"
    )
    segment_sizes = accounts.groupBy("segment").agg(count("*").alias("size"))
    totals = shares.groupBy("segment", "module").agg(F.sum("share").alias("total"))
    # Both broadcast DataFrames have only one row per segment.
    centroids = totals.join(broadcast(segment_sizes), "segment")
    centroids = centroids.selectExpr("segment", "module", "total / size AS mean")
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS squared_length")
    )
    return (
        lookup_join(shares, centroids, ["segment", "module"])
        .groupBy(*accounts.columns)
        .agg(
            expr("sum(pow(share - mean, 2)) AS used"),
            expr("sum(mean * mean) AS covered"),
        )
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            *accounts.columns,
            "sqrt(used + greatest(squared_length - covered, 0)) AS distance",
        )
    )


def segment_accounts_by_usage(
    views: DataFrame, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster accounts with k-means on each module's share of their views."""
    usage = views.filter("module IS NOT NULL").groupBy("account_id", "module").count()
    usage = materialize(usage, "module-usage")
    modules = _index_modules(usage)
    num_modules = modules.count()
    profiles = materialize(
        _build_usage_profiles(usage, modules, num_modules), "module-profiles"
    )
    if num_modules:
        # Unlike the default, the row solver handles fewer distinct profiles than segments.
        kmeans = KMeans(
            k=segments, seed=seed, predictionCol="segment", tol=1e-3, solver="row"
        )
        accounts = kmeans.fit(profiles).transform(profiles)
    else:
        accounts = profiles.withColumn("segment", lit(0))
    return _compute_centroid_distances(usage, accounts.drop("features"))
