"""Data quality rules. Each returns the violating rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from erario.functions.columns import with_pushdown_barrier, quoted
from erario.functions.money import difference, moved_by, or_zero, ratio, sum_columns
from erario.functions.roles import FACT_LABELS, FACT_REVENUE_MEASURES
from erario.functions.text import folded, is_blank, or_empty
from erario.model import (
    CHANGE_THRESHOLD,
    COMMITTED,
    DIFFERENCE_THRESHOLD,
    EXPENSE_FACT,
    EXPENSE_MEASURES,
    EXPENSE_STAGING,
    FISCAL_YEAR_KEY,
    PAID,
    REVENUE_AMOUNTS,
    REVENUE_FACT,
    REVENUE_LABELS,
    REVENUE_MEASURES,
    STAGE_MEASURES,
    STAGING_TABLES,
    TOTAL,
    VERIFIED,
)
from erario.operators.cleaning import (
    ROW_DIGEST,
    ROW_HASH,
    bind_roles,
    filter_years,
    fingerprint_rows,
)
from erario.operators.combine import union_all
from erario.operators.facts import staged_amounts
from erario.operators.kpis import year_spine
from erario.operators.staged import Tables, expense_details, revenue_details

# Normalized labels of the revenue deductions that are allowed to be negative.
NEGATIVE_DEDUCTIONS = (
    "renuncia",
    "restituicoes",
    "descontos concedidos",
    "outras deducoes",
    "deducoes de receita para a formacao do fundeb",
)

# SQL expression for each stage's expected net amount.
NET_IDENTITIES = {
    COMMITTED: "empenhado - estornado + reversao",
    VERIFIED: "liquidado_orcamento + liquidado_restos_a_pagar - estornado_orcamento - estornado_restos_a_pagar",
    PAID: "pago_orcamento + pago_restos_a_pagar - estornado_orcamento - estornado_restos_a_pagar",
}

# Maps each measure shared by the fact and staging tables to the column that reports its difference.
DIFFERENCE_COLUMNS = {
    "empenhado": "diff_emp",
    "liquidado": "diff_liq",
    "pago": "diff_pag",
    "previsao": "diff_prev",
    "arrecadacao": "diff_arr",
}

BLOCKING_RULES = ("R1", "R4")

# Lineage metadata columns, which are not part of a staged row's content.
_PROVENANCE = ("municipio_id", "file_id", "row_no", "carga", ROW_DIGEST)

_COPIES_PER_BATCH = 4096


class CondensedFact:
    """Single-pass summary of a fact table for the rules: potential violations plus yearly totals of all other rows.

    Cache `rows` while it is in use.
    """

    def __init__(self, fact: DataFrame, measures: Sequence[str], is_suspect: Column):
        suspect_row = when(is_suspect, struct(*map(quoted, fact.columns))).alias("line")
        sum_cols = (F.sum(name).alias(name) for name in measures)
        # Count duplicates per partition so that no single task has to expand them all again.
        tagged = fact.select(
            *FISCAL_YEAR_KEY,
            *measures,
            suspect_row,
            when(is_suspect, spark_partition_id()).alias("task"),
        )
        self.rows = (
            tagged.groupBy(*FISCAL_YEAR_KEY, "line", "task")
            .agg(count("*").alias("copies"), *sum_cols)
            .drop("task")
        )

    @classmethod
    def of_expenses(cls, expenses: DataFrame) -> "CondensedFact":
        return cls(
            expenses,
            EXPENSE_MEASURES,
            stages_out_of_order(*EXPENSE_MEASURES) | _any_negative(EXPENSE_MEASURES),
        )

    @classmethod
    def of_revenue(cls, revenue: DataFrame) -> "CondensedFact":
        return cls(
            _bind_revenue_measures(revenue),
            REVENUE_MEASURES,
            _any_negative(REVENUE_MEASURES),
        )

    def suspects(self) -> DataFrame:
        """Return the suspect rows for row-level rules. Duplicates are expanded in batches, as there may be many."""
        suspect_rows = self.rows.filter("line IS NOT NULL")
        batches = suspect_rows.selectExpr(
            "line", f"explode(sequence(copies, 1, -{_COPIES_PER_BATCH})) AS left"
        )
        return batches.selectExpr(
            f"inline(array_repeat(line, int(least(left, {_COPIES_PER_BATCH}))))"
        )

    def amounts(self) -> DataFrame:
        """Return pre-aggregated amounts that replace the fact table in rules on yearly totals."""
        return self.rows.drop("line", "copies")


def check_stage_order(expenses: DataFrame) -> DataFrame:
    """Return fact rows where paid exceeds verified or verified exceeds committed, treating null as zero."""
    return expenses.filter(stages_out_of_order(*EXPENSE_MEASURES))


def stages_out_of_order(committed: str, verified: str, paid: str) -> Column:
    return (or_zero(paid) > or_zero(verified)) | (
        or_zero(verified) > or_zero(committed)
    )


def check_negatives(expenses: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return one row per negative amount in either fact table, excluding revenue deductions that may be negative."""

    def find_negatives(
        table_name: str, fact: DataFrame, label_col: str, measures: Sequence[str]
    ) -> DataFrame:
        violations = fact.unpivot(
            [*FISCAL_YEAR_KEY, label_col], list(measures), "campo", "valor"
        ).filter("valor < 0")
        return violations.withColumn("tabela", lit(table_name))

    expenses = bind_roles(expenses, FACT_LABELS, required=["entidade"]).filter(
        _any_negative(EXPENSE_MEASURES)
    )
    revenue = _bind_revenue_measures(revenue).filter(_any_negative(REVENUE_MEASURES))
    label = col("especificacao")
    if "subitem" in revenue.columns:
        label = when(is_blank("subitem"), label).otherwise(col("subitem"))
    revenue = revenue.filter(~folded(or_empty(label)).isin(*NEGATIVE_DEDUCTIONS))
    violations = [
        find_negatives(EXPENSE_FACT, expenses, "entidade", EXPENSE_MEASURES),
        find_negatives(REVENUE_FACT, revenue, "especificacao", REVENUE_MEASURES),
    ]
    return union_all(violations).select(
        "tabela", *FISCAL_YEAR_KEY, "entidade", "especificacao", "campo", "valor"
    )


def staging_fingerprints(staging: Tables) -> DataFrame:
    """Return the hash of every row in the four staging tables, computing it for tables that do not store one."""

    def get_row_hashes(table_name: str) -> DataFrame:
        table = staging[table_name]
        hashed = (
            table
            if ROW_HASH in table.columns
            else fingerprint_rows(table, ignore=_PROVENANCE)
        )
        return hashed.select(lit(table_name).alias("tabela"), "municipio_id", ROW_HASH)

    return union_all(map(get_row_hashes, STAGING_TABLES))


def check_duplicates(staging: Tables) -> DataFrame:
    """Return duplicate row hashes and their counts per staging table and municipality, across all loads."""
    hash_counts = (
        staging_fingerprints(staging)
        .groupBy("tabela", "municipio_id", ROW_HASH)
        .agg(count("*").alias("qtd"))
    )
    return hash_counts.filter("qtd > 1")


def check_fact_vs_staging(
    expenses: DataFrame,
    revenue: DataFrame,
    staging: Tables,
    years: Sequence[int] | None = None,
    threshold: Decimal = DIFFERENCE_THRESHOLD,
    flag_missing: bool = False,
    staged_totals: DataFrame | None = None,
) -> DataFrame:
    """Reconcile fact and staging totals, returning the years where they differ by at least `threshold`.

    A total missing from one side is reported only with `flag_missing`. Pass precomputed `staging_totals` for
    these years as `staged_totals` to avoid reading staging.
    """

    def select_fact_amounts(
        fact: DataFrame, source_cols: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        amount_cols = (
            or_zero(source_col).alias(f"fato_{name}")
            for source_col, name in zip(source_cols, measures)
        )
        return filter_years(fact, years).select(*FISCAL_YEAR_KEY, *amount_cols)

    staged = staged_amounts(staging, years) if staged_totals is None else staged_totals
    sources = [
        select_fact_amounts(expenses, EXPENSE_MEASURES, STAGE_MEASURES),
        select_fact_amounts(
            _bind_revenue_measures(revenue), REVENUE_MEASURES, REVENUE_MEASURES
        ),
        staged.withColumnsRenamed({name: f"stg_{name}" for name in DIFFERENCE_COLUMNS}),
    ]
    col_pairs = {
        diff_col: (f"fato_{name}", f"stg_{name}")
        for name, diff_col in DIFFERENCE_COLUMNS.items()
    }
    totals = (
        union_all(sources)
        .groupBy(*FISCAL_YEAR_KEY)
        .agg(*sum_columns(*(name for pair in col_pairs.values() for name in pair)))
    )
    with_diffs = totals.withColumns(
        {diff_col: F.abs(difference(*pair)) for diff_col, pair in col_pairs.items()}
    )
    is_mismatch = greatest(*col_pairs) >= lit(Decimal(str(threshold)))
    if flag_missing:
        is_mismatch |= expr(
            " OR ".join(
                f"isnull({fact_col}) != isnull({staging_col})"
                for fact_col, staging_col in col_pairs.values()
            )
        )
    return with_diffs.filter(is_mismatch)


def check_year_coverage(
    municipalities: DataFrame,
    expenses: DataFrame,
    revenue: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Return the requested years that are missing from each fact table for each listed municipality."""
    facts = {
        EXPENSE_FACT: filter_years(expenses, years),
        REVENUE_FACT: filter_years(revenue, years),
    }
    join_keys = ["municipio_id", "tabela", "ano_ausente"]
    expected = year_spine(municipalities, years, "ano_ausente").withColumn(
        "tabela", explode(lit(list(facts)))
    )
    actual = (
        fact.select("municipio_id", lit(name), "exercicio").toDF(*join_keys)
        for name, fact in facts.items()
    )
    return expected.join(union_all(actual).distinct(), join_keys, "left_anti")


def check_yoy(
    expenses: DataFrame, revenue: DataFrame, threshold: Decimal = CHANGE_THRESHOLD
) -> DataFrame:
    """Return yearly totals whose relative change from the fact's previous available year is at least `threshold`."""

    def aggregate_by_year(
        table_name: str, fact: DataFrame, measures: Sequence[str]
    ) -> DataFrame:
        metric_names = [
            f"{table_name}_{measure.removeprefix('valor_')}" for measure in measures
        ]
        totals = (
            fact.groupBy(*FISCAL_YEAR_KEY)
            .agg(*sum_columns(*measures))
            .toDF(*FISCAL_YEAR_KEY, *metric_names)
        )
        return totals.unpivot(FISCAL_YEAR_KEY, metric_names, "tabela", "valor")

    yearly_totals = aggregate_by_year(EXPENSE_FACT, expenses, EXPENSE_MEASURES).union(
        aggregate_by_year(
            REVENUE_FACT, _bind_revenue_measures(revenue), REVENUE_MEASURES
        )
    )
    year_window = Window.partitionBy("tabela", "municipio_id").orderBy("exercicio")
    with_previous = yearly_totals.withColumn(
        "valor_ano_anterior", lag("valor").over(year_window)
    )
    change = F.abs(
        ratio(difference("valor", "valor_ano_anterior"), "valor_ano_anterior")
    )
    return with_previous.filter(
        moved_by("valor", "valor_ano_anterior", threshold)
    ).select(
        "tabela",
        *FISCAL_YEAR_KEY,
        change.alias("yoy_abs"),
        "valor",
        "valor_ano_anterior",
    )


def check_total_rows(revenue_staging: DataFrame) -> DataFrame:
    """Return TOTAL rows left in revenue staging, which would cause double counting in a plain sum."""
    return revenue_staging.filter(
        "upper(codigo) = 'TOTAL' OR upper(especificacao) = 'TOTAL'"
    )


def check_net_identity(staging: Tables) -> DataFrame:
    """Return staged expense rows whose net amount differs from the one computed from their other amounts."""
    staged_expenses = union_all(
        expense_details(staging, stage).selectExpr(
            f"'{EXPENSE_STAGING[stage]}' AS tabela",
            *FISCAL_YEAR_KEY,
            "entidade",
            "unidade",
            f"CAST(liquido AS {TOTAL}) AS liquido",
            f"CAST({expected_sql} AS {TOTAL}) AS esperado",
        )
        for stage, expected_sql in NET_IDENTITIES.items()
    )
    amounts = with_pushdown_barrier(staged_expenses, "liquido", "esperado")
    return amounts.withColumn("diferenca", difference("liquido", "esperado")).filter(
        "diferenca != 0"
    )


def check_revenue_variances(revenue_staging: DataFrame) -> DataFrame:
    """Return revenue rows whose variances do not match collected minus forecast. Deductions invert the sign."""
    details = revenue_details(revenue_staging).withColumns(
        {name: or_zero(name) for name in REVENUE_AMOUNTS}
    )
    surplus = difference("arrecadacao", "previsao")
    gain = when(is_blank("subitem"), surplus).otherwise(-surplus)
    with_gain = with_pushdown_barrier(details, *REVENUE_AMOUNTS).withColumn(
        "gain", gain
    )
    variances = with_gain.selectExpr(
        *FISCAL_YEAR_KEY,
        *REVENUE_LABELS,
        f"CAST(para_mais AS {TOTAL}) AS para_mais",
        f"CAST(para_menos AS {TOTAL}) AS para_menos",
        "greatest(gain, 0) AS mais_esperado",
        "greatest(-gain, 0) AS menos_esperado",
    )
    return variances.filter(
        "para_mais != mais_esperado OR para_menos != menos_esperado"
    )


def quality_summary(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per municipality and rule, flagging the rules that fail a run."""
    tagged = union_all(
        df.select("municipio_id", lit(rule).alias("regra"))
        for rule, df in violations.items()
    )
    counts = tagged.groupBy("municipio_id", "regra").agg(
        count("*").alias("qtd_registros")
    )
    return counts.withColumn("blocking", col("regra").isin(*BLOCKING_RULES))


def _any_negative(measures: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} < 0" for name in measures))


def _bind_revenue_measures(revenue: DataFrame) -> DataFrame:
    return bind_roles(revenue, FACT_REVENUE_MEASURES, required=REVENUE_MEASURES)
