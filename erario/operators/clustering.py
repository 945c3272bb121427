"""Cluster municipality-years by how their payments are distributed across government functions.

This is k-means on sparse profiles: one row per profile and function, joined to a centroid table with one row per
function, so it scales in both. Several initializations run in parallel in the same iterations, and the run with the
lowest cost is selected. Each run starts with one cluster. While it has an empty cluster, each iteration seeds it with
a profile sampled with probability proportional to its squared distance from the nearest centroid, as in k-means++.

MLlib's k-means samples per partition, so its clusters depend on how the input is partitioned. Here sampling is based
on profile hashes and all sums use integer arithmetic, so the result is deterministic.
"""

from itertools import count, product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    bit_xor,
    expr,
    lit,
    struct,
    xxhash64,
)

from erario.functions.money import total
from erario.model import REPORT_YEAR_KEY
from erario.operators.combine import join_lookup
from erario.operators.kpis import expense_totals
from erario.session import checkpoint

NUM_INITIALIZATIONS = 6

# Fixed-point scale for shares, chosen so that a squared distance just fits in a long.
_SHARE_SCALE = 10**9


def cluster_spending_profiles(
    expenses: DataFrame, k: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Assign each municipality-year to one of `k` clusters (`grupo`), with its distance to the centroid (`distancia`).

    Iteration stops once the fraction of profiles that are closer to another centroid is at most `tolerance`.
    """
    shares = checkpoint(spending_profiles(expenses))
    profile_hash = bit_xor(xxhash64("funcao", "share")).alias("profile")
    years = checkpoint(shares.groupBy(*REPORT_YEAR_KEY, "pago").agg(profile_hash))
    profiles = years.groupBy("profile").agg(
        F.count("*").alias("weight"), F.min(struct(*REPORT_YEAR_KEY)).alias("one")
    )
    features = shares.join(profiles.select("profile", "one.*"), REPORT_YEAR_KEY).select(
        "profile", "funcao", "share"
    )
    assignments = _run_kmeans(checkpoint(features), profiles.drop("one"), k, tolerance)
    return join_lookup(years, assignments, ["profile"]).drop("profile")


def spending_profiles(expenses: DataFrame) -> DataFrame:
    """Compute each function's `share`, in billionths, of the municipality-year's total positive payments (`pago`)."""
    paid = expense_totals(
        expenses.filter("funcao IS NOT NULL AND valor_pago > 0"), "funcao"
    )
    with_totals = join_lookup(
        paid,
        paid.groupBy(*REPORT_YEAR_KEY).agg(total("pago").alias("whole")),
        REPORT_YEAR_KEY,
    )
    share_sql = f"CAST(round(CAST(pago AS decimal(24,2)) * {_SHARE_SCALE} / whole) AS long) AS share"
    return with_totals.selectExpr(
        *REPORT_YEAR_KEY, "whole AS pago", "funcao", share_sql
    )


def _run_kmeans(
    features: DataFrame, profiles: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Return each profile's cluster and centroid distance. The `member` array tracks its assignment in each run."""
    assignments = profiles.withColumn(
        "member", array_repeat(lit(0), NUM_INITIALIZATIONS)
    )
    for iteration in count():
        with_distances = checkpoint(_with_centroid_distances(features, assignments, k))
        run_stats = _collect_iteration_stats(with_distances, iteration)
        best = min(
            run_stats,
            key=lambda stats: (stats.cost, stats.attempt),
            default=Row(attempt=0, cost=0),
        )
        if best.cost == 0 or (best.in_use == k and best.moving <= tolerance):
            cluster_sql = f"member[{best.attempt}]"
            distance_sql = f"sqrt(distances[{best.attempt}][{cluster_sql}]) / {_SHARE_SCALE} AS distancia"
            return with_distances.selectExpr(
                "profile", f"{cluster_sql} AS grupo", distance_sql
            )
        assignments_sql = ", ".join(
            _cluster_assignment_sql(stats, k) for stats in run_stats
        )
        assignments = with_distances.selectExpr(
            "profile", "weight", f"array({assignments_sql}) AS member"
        )


def _with_centroid_distances(
    features: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Add `distances`: for each run, the squared distance to each centroid, or null if the cluster is empty."""
    conditions = [
        f"member[{run}] = {cluster}"
        for run, cluster in product(range(NUM_INITIALIZATIONS), range(k))
    ]
    sizes = assignments.selectExpr(
        *(f"sum(if({condition}, weight, 0))" for condition in conditions)
    ).first()
    labelled = features.join(assignments, "profile")
    sums = (f"sum(if({condition}, share * weight, 0))" for condition in conditions)
    means = (
        f"({sum_sql} + {size // 2}) div {size}" if size else "bigint(NULL)"
        for sum_sql, size in zip(sums, sizes)
    )
    centroids = checkpoint(
        labelled.groupBy("funcao").agg(expr(f"array({', '.join(means)}) AS centre"))
    )
    sq_norms = centroids.selectExpr(
        *(
            f"coalesce(sum(centre[{n}] * centre[{n}]), 0)"
            for n in range(len(conditions))
        )
    ).first()
    sq_distances = [
        f"sum(share * (share - 2 * centre[{n}])) + {sq_norm}"
        for n, sq_norm in enumerate(sq_norms)
    ]
    run_arrays = (
        f"array({', '.join(sq_distances[start : start + k])})"
        for start in range(0, len(conditions), k)
    )
    profiles = join_lookup(labelled, centroids, ["funcao"]).groupBy(
        "profile", "weight", "member"
    )
    return profiles.agg(expr(f"array({', '.join(run_arrays)}) AS distances"))


def _collect_iteration_stats(with_distances: DataFrame, iteration: int) -> list[Row]:
    """Collect each run's cost, non-empty clusters before and after reassignment, reassigned fraction and next seed."""
    runs = with_distances.selectExpr(
        "*", "posexplode(distances) AS (attempt, options)"
    ).withColumns(
        {"own": expr("options[member[attempt]]"), "least": array_min("options")}
    )
    # Weighted sampling: each exponential variate is the minimum with probability proportional to its rate.
    variate = f"try_divide(-ln((pmod(xxhash64(profile, attempt, {iteration}), {_SHARE_SCALE}) + 0.5) / {_SHARE_SCALE}) / weight, least)"
    run_stats = runs.groupBy("attempt").agg(
        expr("sum(CAST(own AS decimal(20)) * weight) AS cost"),
        expr("sum(if(own > least, weight, 0)) / sum(weight) AS moving"),
        expr("size(collect_set(member[attempt])) AS in_use"),
        expr("collect_set(array_position(options, least) - 1) AS filled"),
        expr(
            f"min(struct({variate}, profile)) FILTER (WHERE least > 0).profile AS drawn"
        ),
    )
    return sorted(run_stats.collect())


def _cluster_assignment_sql(stats: Row, k: int) -> str:
    """Build SQL that assigns a profile to the nearest centroid, or to an empty cluster if it is the sampled seed."""
    distances = f"distances[{stats.attempt}]"
    nearest = f"int(array_position({distances}, array_min({distances}))) - 1"
    empty = set(range(k)) - set(stats.filled)
    return (
        f"if(profile = {stats.drawn}, {min(empty)}, {nearest})"
        if empty and stats.drawn is not None
        else nearest
    )
