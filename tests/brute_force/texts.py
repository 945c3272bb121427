"""Expected rows of the money parsing and fuzzy name matching queries. Names are compared pairwise."""

from collections import Counter, defaultdict
from functools import cache

from tests.brute_force.export import STAGES
from tests.brute_force.values import (
    ZERO,
    edit_distance,
    find_year,
    fold,
    money,
    number,
    only,
    trim,
)
from tests.support import records


@cache
def _normalized_name_distance(left: str, right: str) -> int:
    return edit_distance(fold(left), fold(right))


def parse_money_columns(data_dir):
    value_counts = Counter(
        pair
        for row in records(data_dir, "stg_despesas_pagas")
        for pair in list(row.items())[6:11]
    )
    for (column, raw_value), count in value_counts.items():
        text = raw_value or ""
        normalized = text.replace(".", "").replace(",", ".")
        lenient = (
            number(only(normalized if text.count(",") == 1 else text, ".-")) or ZERO
        )
        is_parenthesized = trim(text).startswith("(") and trim(text).endswith(")")
        yield column, raw_value, count, money(text) if text else 0, (
            -lenient if is_parenthesized else lenient
        ), number(only(normalized, ".-"))


def match_entity_register(data_dir):
    registry = defaultdict(list)
    for entity in records(data_dir, "entidades"):
        registry[entity["municipio_id"]].append(entity)
    name_counts = Counter(
        (row["municipio_id"], row["entidade"])
        for stage in STAGES
        for row in records(data_dir, f"stg_despesas_{stage}")
        if find_year(row["exercicio"]) is not None
        and "total" not in row["exercicio"].lower()
        if trim(row["entidade"]).lower() not in ("", "total")
    )
    for (municipality_id, name), count in name_counts.items():
        candidates = [
            (
                _normalized_name_distance(name, entity["nome"]),
                entity["entidade_id"],
                entity["tipo"],
            )
            for entity in registry[municipality_id]
        ]
        distance, entity_id, entity_type = min(
            (c for c in candidates if c[0] <= 3), default=(None,) * 3
        )
        yield municipality_id, name, count, entity_id, entity_type, distance


def entity_alias_clusters(data_dir):
    counts = defaultdict(Counter)
    for row in records(data_dir, "fato_despesa"):
        if trim(row["entidade"]):
            counts[row["municipio_id"]][row["entidade"]] += 1
    for municipality_id, names in counts.items():
        for name, count in names.items():
            cluster = [name]
            for member in cluster:
                cluster += [
                    other
                    for other in names
                    if other not in cluster
                    and _normalized_name_distance(member, other) <= 2
                ]
            yield municipality_id, name, min(
                (-names[member], member) for member in cluster
            )[1], count, len(cluster)
