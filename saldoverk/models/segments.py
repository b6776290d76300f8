"""Clusters books into peer groups by their mix of sales and costs, using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from saldoverk.functions.accounts import COST_CODES, SALES_CODES, is_code_in_range
from saldoverk.scratch import materialize
from saldoverk.session import run_concurrently

_CODES = (SALES_CODES[0], COST_CODES[1])
_FIRST_GROUP, _LAST_GROUP = (code // 100 for code in _CODES)


def book_profiles(postings: DataFrame) -> DataFrame:
    """Compute each book's `profile`: turnover per account group, normalised by the book's total turnover."""
    group_totals = (
        postings.filter(is_code_in_range(_CODES))
        .groupBy("book_id", expr("int(code div 100) AS account_group"))
        .agg(F.sum(F.abs("value")).alias("turnover"))
    )
    # collect_list is bounded: a book has at most fifty account groups.
    book_totals = group_totals.groupBy("book_id").agg(
        F.sum("turnover").alias("total"),
        expr(
            "map_from_entries(collect_list(struct(account_group, double(turnover)))) AS by_group"
        ),
    )
    shares_sql = f"transform(sequence({_FIRST_GROUP}, {_LAST_GROUP}), g -> coalesce(by_group[g], 0) / double(total))"
    return book_totals.filter("total > 0").selectExpr(
        "book_id", f"{shares_sql} AS profile"
    )


def _fit_best_kmeans(points: DataFrame, segments: int, num_runs: int) -> KMeansModel:
    fit_tasks = [
        partial(KMeans(k=segments, seed=seed, maxIter=100).fit, points)
        for seed in range(num_runs)
    ]
    return min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def book_segments(
    profiles: DataFrame, segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each book's `segment` and `distance` to its centroid, using the best of `num_runs` k-means runs."""
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    # Spark's k-means requires at least two distinct points.
    if points.select("profile").distinct().limit(2).count() < 2:
        return points.selectExpr("book_id", "0 AS segment", "0D AS distance")
    model = _fit_best_kmeans(points, segments, num_runs)
    assigned = model.transform(points).selectExpr(
        "book_id", "profile", "prediction AS segment"
    )
    mean_sql = ", ".join(
        f"avg(profile[{index}])" for index in range(_LAST_GROUP - _FIRST_GROUP + 1)
    )
    centroids = assigned.groupBy("segment").agg(expr(f"array({mean_sql}) AS mean"))
    sq_dist_sql = "aggregate(zip_with(profile, mean, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
    # Broadcast the centroids, as there is only one per segment.
    return assigned.join(broadcast(centroids), "segment").selectExpr(
        "book_id", "segment", f"sqrt({sq_dist_sql}) AS distance"
    )
