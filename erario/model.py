"""Names, types and defaults shared by every layer. Tables and columns keep their Portuguese names."""

from decimal import Decimal

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

# Spending is first committed, then verified as owed, then paid.
COMMITTED, VERIFIED, PAID = STAGES = ("empenhadas", "liquidadas", "pagas")
STAGE_MEASURES = ("empenhado", "liquidado", "pago")

# File sources: the stored raw copy, or a fresh portal download to reconcile it against.
RAW, PORTAL = "RAW", "PORTAL"

MUNICIPALITIES = "municipios"
ENTITY_REGISTRY = "entidades"
LANDED_FILES = "landed_files"
REPORT_PAGES = "report_pages"
EXPENSE_STAGING = {stage: f"stg_despesas_{stage}" for stage in STAGES}
REVENUE_STAGING = "stg_receitas"
OTHER_STAGING = "stg_outros"
STAGING_TABLES = (*EXPENSE_STAGING.values(), REVENUE_STAGING)
EXPENSE_FACT, REVENUE_FACT = FACTS = ("fato_despesa", "fato_receita")

EXPENSE_LABELS = ("entidade", "funcao", "orgao", "unidade")
EXPENSE_MEASURES = tuple(f"valor_{measure}" for measure in STAGE_MEASURES)
REVENUE_LABELS = ("codigo", "especificacao", "subitem")
REVENUE_MEASURES = ("previsao", "arrecadacao")
REVENUE_AMOUNTS = (*REVENUE_MEASURES, "para_mais", "para_menos")

# The fiscal year column is `exercicio` in fact and staging tables, and `ano` in indicator tables.
FISCAL_YEAR_KEY = ["municipio_id", "exercicio"]
REPORT_YEAR_KEY = ["municipio_id", "ano"]

REPORTING_YEARS = tuple(range(2018, 2026))
DIFFERENCE_THRESHOLD = Decimal("1.00")
CHANGE_THRESHOLD = Decimal("0.30")
