"""Prediction of collected revenue from the official forecast and its historical bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    max_by,
    median,
    when,
    zeroifnull,
)

from erario.functions.money import sum_columns_or_zero
from erario.functions.text import is_blank, trimmed
from erario.model import FISCAL_YEAR_KEY, REVENUE_MEASURES

# Weight of the prior (the municipality's mean bias), expressed in years of category history.
PRIOR_YEARS = 0.5


def forecast_revenue(revenue: DataFrame, year: int) -> DataFrame:
    """Return each category's forecast and collected totals for `year`, with its predicted collection in `estimativa`.

    The prediction uses collections from earlier years only. A category's bias is the median of its yearly
    log(collected / forecast), which is robust to an outlier year. The bias is shrunk towards the municipality's mean
    bias, which is also the fallback for categories with no history. A category without a positive forecast falls back
    to its last collected amount.
    """
    keys = ["municipio_id", "codigo"]
    totals = (
        revenue.filter(is_blank("subitem") & ~is_blank("codigo"))
        .groupBy(*FISCAL_YEAR_KEY, trimmed("codigo").alias("codigo"))
        .agg(*sum_columns_or_zero(*REVENUE_MEASURES))
    )
    log_error = when(
        expr("previsao > 0 AND arrecadacao > 0"), log("arrecadacao") - log("previsao")
    )
    # Cast the bias to decimal so that its average is deterministic regardless of row order.
    history = (
        totals.filter(col("exercicio") < year)
        .groupBy(*keys)
        .agg(
            median(log_error).cast("decimal(12,9)").alias("bias"),
            count(log_error).alias("years"),
            max_by("arrecadacao", "exercicio").alias("last_collected"),
        )
    )
    priors = history.groupBy("municipio_id").agg(avg("bias").alias("prior"))
    features = (
        totals.filter(col("exercicio") == year)
        .join(history, keys, "left")
        .join(priors, "municipio_id", "left")
    )
    num_years, bias, prior = (
        zeroifnull(name).cast("double") for name in ("years", "bias", "prior")
    )
    corrected = col("previsao") * exp(
        (num_years * bias + PRIOR_YEARS * prior) / (num_years + PRIOR_YEARS)
    )
    estimate = when(col("previsao") > 0, corrected).otherwise(
        greatest("last_collected", lit(0.0))
    )
    return features.select(*keys, *REVENUE_MEASURES, estimate.alias("estimativa"))
