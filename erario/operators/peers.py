"""Comparisons across municipalities. Medians are exact and computed by rank so that no task holds a whole group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    percentile_approx,
    try_divide,
)

from erario.functions.money import difference, or_zero, ratio
from erario.model import MONEY, REPORT_YEAR_KEY, TOTAL
from erario.operators.combine import join_lookup
from erario.operators.kpis import expense_totals
from erario.operators.ordered import (
    group_size,
    exact_medians,
    position,
    apply_window_functions,
)

# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MODIFIED_Z_FACTOR = 0.6745
MODIFIED_Z_THRESHOLD = 3.5
MIN_PEERS = 3

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this magnitude, a double preserves amounts to the cent.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def _payments_by_function(expenses: DataFrame) -> DataFrame:
    totals = expense_totals(expenses, "funcao").filter("funcao IS NOT NULL")
    return totals.select(*REPORT_YEAR_KEY, "funcao", or_zero("pago").alias("pago"))


def _rank_by_value(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    return apply_window_functions(
        df,
        group_by,
        [desc(value_col), "municipio_id"],
        place=position(),
        size=group_size(),
    )


def peer_benchmark(expenses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return per capita payments by budget function, with the median and rank among the region's municipalities."""
    peer_keys = ["regiao", "ano", "funcao"]
    eligible = municipalities.filter("regiao IS NOT NULL AND populacao > 0")
    per_capita = (
        F.round(col("pago") / col("populacao"), 2).cast(TOTAL).alias("per_capita")
    )
    rates = (
        _payments_by_function(expenses)
        .join(eligible, "municipio_id")
        .select("municipio_id", *peer_keys, per_capita)
    )
    ranked = _rank_by_value(rates, peer_keys, "per_capita")
    min_ranks = ranked.groupBy(*peer_keys, "per_capita").agg(
        F.min("place").cast("int").alias("posicao")
    )
    with_rank = join_lookup(ranked, min_ranks, [*peer_keys, "per_capita"])
    with_median = join_lookup(
        with_rank, exact_medians(ranked, peer_keys, "per_capita", "mediana"), peer_keys
    )
    return with_median.selectExpr(
        *REPORT_YEAR_KEY,
        "funcao",
        "regiao",
        "per_capita",
        "size AS pares",
        "mediana",
        "posicao",
    )


def peer_growth_outliers(
    expenses: DataFrame, threshold: float = MODIFIED_Z_THRESHOLD
) -> DataFrame:
    """Return payment growth outliers by modified z-score, comparing all municipalities per year and budget function."""
    peer_keys = ["ano", "funcao"]
    year_window = Window.partitionBy("municipio_id", "funcao").orderBy("ano")
    growth = (
        _payments_by_function(expenses)
        .withColumn("before", F.max("pago").over(year_window.rangeBetween(-1, -1)))
        .filter("pago > 0 AND before > 0")
        .select(
            "municipio_id",
            *peer_keys,
            ratio(difference("pago", "before"), "before").alias("crescimento"),
        )
    )
    ranked = _rank_by_value(growth, peer_keys, "crescimento").filter(
        col("size") >= MIN_PEERS
    )
    with_median = join_lookup(
        ranked.drop("place", "size"),
        exact_medians(ranked, peer_keys, "crescimento", "mediana"),
        peer_keys,
    )
    deviations = _rank_by_value(
        with_median.withColumn("deviation", expr("abs(crescimento - mediana)")),
        peer_keys,
        "deviation",
    )
    z_score = try_divide(expr("crescimento - mediana") * MODIFIED_Z_FACTOR, "spread")
    scored = join_lookup(
        deviations,
        exact_medians(deviations, peer_keys, "deviation", "spread"),
        peer_keys,
    ).withColumn("escore", z_score)
    return scored.filter(F.abs("escore") > threshold).select(
        *REPORT_YEAR_KEY, "funcao", "crescimento", "mediana", "escore"
    )


def approx_payment_quantiles(expenses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return approximate quantiles of paid amounts per year and budget function.

    The relative rank error is at most `1 / accuracy`, and each quantile is an amount present in the data.
    """
    payments = expenses.filter("valor_pago IS NOT NULL").selectExpr(
        "exercicio AS ano", "funcao", "valor_pago"
    )
    sketch = percentile_approx(
        col("valor_pago").cast("double"), list(QUANTILES.values()), accuracy
    )
    estimates = (
        payments.groupBy("ano", "funcao")
        .agg(count("*").alias("n"), sketch.alias("estimates"))
        .selectExpr(
            "ano", "funcao", "n", "posexplode_outer(estimates) AS (quantile, estimate)"
        )
    )
    # The sketch uses doubles. Recover the rare amounts that lose precision with a lookup whose filter is pushed down.
    large_amounts = (
        payments.filter(
            f"valor_pago >= {_MAX_EXACT_DOUBLE_AMOUNT} OR valor_pago <= -{_MAX_EXACT_DOUBLE_AMOUNT}"
        )
        .groupBy("ano", "funcao", expr("CAST(valor_pago AS double) AS estimate"))
        .agg(F.min("valor_pago").alias("exact"))
    )
    amount = coalesce("exact", col("estimate").try_cast(MONEY))
    amounts = join_lookup(
        estimates, large_amounts, ["ano", "funcao", "estimate"]
    ).withColumn("amount", amount)
    quantile_cols = (
        expr(f"max(amount) FILTER (WHERE quantile = {index}) AS {name}")
        for index, name in enumerate(QUANTILES)
    )
    return amounts.groupBy("ano", "funcao", "n").agg(*quantile_cols)
