"""Entity resolution for public bodies whose names have spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from erario.functions.text import folded, is_blank
from erario.model import STAGES
from erario.operators.combine import join_lookup, union_all
from erario.operators.similar_names import cluster_linked_names, fuzzy_match_names
from erario.operators.staged import Tables, expense_details
from erario.session import checkpoint

_NAME_KEYS = ["municipio_id", "name"]


def _count_name_variants(df: DataFrame) -> DataFrame:
    """Count rows per municipality and non-blank entity name, add the normalized `name` and checkpoint for reuse."""
    counts = df.groupBy("municipio_id", "entidade").agg(count("*").alias("linhas"))
    return checkpoint(
        counts.filter(~is_blank("entidade")).withColumn("name", folded("entidade"))
    )


def match_entity_register(
    staging: Tables, register: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Match each staged entity name to the closest entry in its municipality's register within `max_edits`, if any."""
    details = union_all(
        expense_details(staging, stage).select("municipio_id", "entidade")
        for stage in STAGES
    )
    variants = _count_name_variants(details)
    register_by_name = register.groupBy("municipio_id", folded("nome").alias("target"))
    deduped_register = checkpoint(
        register_by_name.agg(F.min(struct("entidade_id", "tipo")).alias("body"))
    )
    # Most names match the register exactly. No match can be closer, so only fuzzy match the rest.
    exact_matches = deduped_register.selectExpr("*", "target AS name", "0 AS distance")
    unmatched = (
        variants.join(exact_matches, _NAME_KEYS, "left_anti")
        .select(*_NAME_KEYS)
        .distinct()
    )
    pairs = exact_matches.unionByName(
        fuzzy_match_names(unmatched, deduped_register, max_edits)
    )
    nearest = pairs.groupBy(*_NAME_KEYS).agg(
        F.min(struct("distance", "body.entidade_id", "body.tipo")).alias("match")
    )
    return variants.join(nearest, _NAME_KEYS, "left").selectExpr(
        "municipio_id",
        "entidade",
        "linhas",
        "match.entidade_id",
        "match.tipo",
        "match.distance AS distancia",
    )


def entity_alias_clusters(expenses: DataFrame, max_edits: int = 2) -> DataFrame:
    """Cluster name variants by transitive fuzzy matches and map each to the most frequent variant in its cluster."""
    variants = _count_name_variants(expenses)
    names = variants.select(*_NAME_KEYS).distinct()
    edges = fuzzy_match_names(
        names, names.withColumnRenamed("name", "target"), max_edits
    ).filter("name < target")
    clustered = variants.join(
        cluster_linked_names(edges), _NAME_KEYS, "left"
    ).withColumn("root", coalesce("root", "name"))
    canonical_names = clustered.groupBy("municipio_id", "root").agg(
        expr("min_by(entidade, struct(-linhas, entidade)) AS canonica"),
        count("*").alias("grafias"),
    )
    resolved = join_lookup(clustered, canonical_names, ["municipio_id", "root"])
    return resolved.select("municipio_id", "entidade", "canonica", "linhas", "grafias")
