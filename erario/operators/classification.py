"""Classify expense lines by government function, using the names of their entity, agency and unit.

The model is a decision list (Yarowsky, 1994). A feature (the `clue` column) is a word from one name, a full name, or a
combination of names, with digits removed. Each feature predicts its most frequent function, and a line is assigned
the prediction of its highest-confidence feature. Training and inference are both aggregations and joins, so the model
can be of any size, and every prediction can be traced to a single feature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_replace, sqrt, struct, trim

from erario.functions.text import folded, or_empty
from erario.model import FISCAL_YEAR_KEY
from erario.operators.combine import join_lookup
from erario.session import repartition_for_fanout

NAMES = ("entidade", "orgao", "unidade")
_STEMS = tuple(f"{name}_stem" for name in NAMES)

# Normal quantile for the 95% Wilson bound, which keeps rare features from outranking well-supported ones.
_Z_SCORE = 1.96


def _with_name_stems(df: DataFrame) -> DataFrame:
    """Add the names with digits removed. Units differ mostly by number, so this greatly reduces cardinality."""
    stems = (regexp_replace(or_empty(name), "[0-9]+", "") for name in NAMES)
    return df.withColumns(dict(zip(_STEMS, stems)))


def _explode_features(stems: DataFrame) -> DataFrame:
    """Explode stems into one row per feature. Every row gets the empty feature, a fallback to the majority class."""
    texts = {
        name: trim(regexp_replace(folded(stem), r"\P{L}+", " "))
        for name, stem in zip(NAMES, _STEMS)
    }
    words_sql = ", ".join(
        f"transform(split({name}, ' '), word -> concat('{name} has ', word))"
        for name in NAMES
    )
    features_sql = f"""concat({words_sql}, array(
        '',
        concat('entidade is ', entidade),
        concat('orgao is ', orgao),
        concat('unidade is ', unidade),
        concat_ws(' / ', orgao, unidade),
        concat_ws(' / ', entidade, orgao, unidade)
    ))"""
    normalized_stems = repartition_for_fanout(stems, *_STEMS).withColumns(texts)
    return normalized_stems.selectExpr(
        *stems.columns, f"explode(array_distinct({features_sql})) AS clue"
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * sqrt(
        successes / trials * (trials - successes) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def learn_function_rules(training_df: DataFrame) -> DataFrame:
    """Learn one rule per feature: its most frequent function and `confianca`, a Wilson lower bound on its precision."""
    examples = (
        _with_name_stems(training_df.filter("funcao IS NOT NULL"))
        .groupBy(*_STEMS, "funcao")
        .count()
    )
    counts = (
        _explode_features(examples)
        .groupBy("clue", "funcao")
        .agg(F.sum("count").alias("hits"))
    )
    rules = counts.groupBy("clue").agg(
        F.max(struct("hits", "funcao")).alias("best"), F.sum("hits").alias("trials")
    )
    confidence = _wilson_lower_bound(col("best.hits"), col("trials"))
    return rules.select(
        "clue",
        col("best.funcao").alias("funcao_prevista"),
        confidence.alias("confianca"),
    )


def predict_functions(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the prediction `funcao_prevista` and its confidence `confianca`. Both are null only if `rules` is empty."""
    stemmed = _with_name_stems(df)
    matches = join_lookup(
        _explode_features(stemmed.select(*_STEMS).distinct()), rules, ["clue"]
    )
    best_matches = matches.groupBy(*_STEMS).agg(
        F.max(struct("confianca", "funcao_prevista")).alias("verdict")
    )
    predictions = join_lookup(stemmed, best_matches, _STEMS)
    return predictions.select(
        *df.columns, "verdict.funcao_prevista", "verdict.confianca"
    )


def classify_missing_function(expenses: DataFrame, held_out_year: int) -> DataFrame:
    """Predict the function of unlabelled lines and, to evaluate accuracy, of all lines in a held-out year.

    The model is trained only on years before the held-out year.
    """
    year = col("exercicio")
    lines = expenses.filter(isnull("funcao") | (year == held_out_year)).select(
        *FISCAL_YEAR_KEY, *NAMES, "funcao"
    )
    return predict_functions(
        lines.distinct(), learn_function_rules(expenses.filter(year < held_out_year))
    )
