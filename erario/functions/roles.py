"""Map source columns, whose names vary between exports, to canonical columns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from erario.functions.text import fold_name
from erario.model import (
    COMMITTED,
    EXPENSE_LABELS,
    EXPENSE_STAGING,
    PAID,
    REVENUE_STAGING,
    VERIFIED,
)


@dataclass(frozen=True)
class Role:
    """Regex patterns for normalized column names. Patterns are tried in order; the first matching column is used."""

    patterns: tuple[str, ...]

    def __or__(self, fallback: "Role") -> "Role":
        return Role(self.patterns + fallback.patterns)

    def find(self, columns: Sequence[str]) -> str | None:
        """Return the column name that matches this role, or None."""
        matches = (
            name
            for pattern in self.patterns
            for name in columns
            if re.search(pattern, fold_name(name))
        )
        return next(matches, None)

    def position(self, normalized_headers: str = "folded") -> Column:
        """Return the zero-based index of the matching header for each file, or null if none matches."""
        indices = f"sequence(0, size({normalized_headers}))"
        matches = (
            f"get(filter({indices}, place -> get({normalized_headers}, place) RLIKE '{pattern}'), 0)"
            for pattern in self.patterns
        )
        return expr(f"coalesce({', '.join(matches)})")


def match_exact(*names: str) -> Role:
    return Role(tuple(f"^{name}$" for name in names))


def match_exact_or_prefix(*names: str) -> Role:
    return match_exact(*names) | Role(tuple(f"^{name}" for name in names))


def containing(*terms: str) -> Role:
    return Role(("(?s)^" + "".join(f"(?=.*{term})" for term in terms),))


# Column name variants used in portal exports.
YEAR = match_exact_or_prefix("exercicio", "ano")
ENTITY = match_exact_or_prefix(
    "entidade", "orgao", "unidade_orcamentaria", "unidade orcamentaria", "unidade"
)
NET = containing("liquido")
GROSS = containing("empenhad")
CODE = match_exact("codigo")
LABEL = match_exact("especificacao")

# Canonical columns of each staging table, in order, mapped to the role that matches their source column.
STAGING_LAYOUTS: dict[str, dict[str, Role]] = {
    EXPENSE_STAGING[COMMITTED]: {
        "exercicio": YEAR,
        "entidade": ENTITY,
        "empenhado": GROSS,
        "estornado": containing("estornado"),
        "reversao": containing("reversao"),
        "liquido": NET | GROSS,
    },
    EXPENSE_STAGING[VERIFIED]: {
        "exercicio": YEAR,
        "entidade": ENTITY,
        "liquidado_orcamento": containing("liquid", "orcamento"),
        "estornado_orcamento": containing("estornado", "orcamento"),
        "liquidado_restos_a_pagar": containing("liquid", "restos")
        | containing("liquid", "pagar"),
        "estornado_restos_a_pagar": containing("estornado", "restos"),
        "liquido": NET,
    },
    EXPENSE_STAGING[PAID]: {
        "exercicio": YEAR,
        "entidade": ENTITY,
        "pago_orcamento": containing("pago", "orcamento") | containing("pago", "orc"),
        "estornado_orcamento": containing("estornado", "orcamento"),
        "pago_restos_a_pagar": containing("pago", "restos")
        | containing("pago", "pagar"),
        "estornado_restos_a_pagar": containing("estornado", "restos"),
        "liquido": NET,
    },
    REVENUE_STAGING: {
        "exercicio": YEAR,
        "codigo": CODE,
        "especificacao": match_exact_or_prefix("especificacao", "descricao"),
        "subitem": match_exact("subitem"),
        "previsao": containing("previsao"),
        "arrecadacao": containing("arrecadacao"),
        "para_mais": match_exact("para_mais", "para mais"),
        "para_menos": match_exact("para_menos", "para menos"),
    },
}

# Column name variants for labels and revenue measures in externally produced fact tables.
FACT_LABELS = {
    label: match_exact(label, f"nome_{label}", f"{label}_nome", f"descricao_{label}")
    for label in EXPENSE_LABELS
}
FACT_REVENUE_MEASURES = {
    "previsao": match_exact("previsao", "valor_previsto"),
    "arrecadacao": match_exact("arrecadacao", "valor_arrecadado"),
}

# Labels present in only some expense exports, matched against all columns except the entity column.
OPTIONAL_LABELS = {
    label: FACT_LABELS[label] | match_exact_or_prefix(label)
    for label in EXPENSE_LABELS[1:]
}
