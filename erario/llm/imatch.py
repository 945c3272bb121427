"""I-Match fingerprints with randomised lexicons (Chowdhury et al. 2002; Kolcz, Chowdhury and Alspector 2004).

The lexicon holds the terms with mid-range inverse document frequency (IDF). A signature is the hash of a text's sorted,
distinct terms from a random subset of the lexicon, so edits to terms outside that subset do not change it. The first
subset is the whole lexicon and each subsequent one shrinks by a fixed factor, so a text of any length has subsets in
which it has only a few terms. The number of signatures two texts share therefore estimates their similarity.

For a text with too few lexicon terms, out-of-lexicon terms serve as a secondary lexicon.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType, StringType

from erario.functions.columns import ColumnOrName, to_column, nested_literal, quoted
from erario.llm.documents import text_or_empty
from erario.operators.combine import (
    BROADCAST_KEYS,
    broadcast_if_small,
    join_lookup,
    semi_join_keys,
)
from erario.session import self_contained, stored

# IDF range, ln(documents / documents with the term), for terms that occur in 1 in 10 to 1 in 10,000 texts.
IDF_BAND = (math.log(10), math.log(10_000))
SUBSETS = 48
SHRINK = 0.8

# Minimum number of lexicon terms needed to reliably identify a text as a duplicate.
MIN_TERMS = 5


@self_contained
def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashed `term`s whose IDF lies within `idf_band`, inclusive.

    All rows are read, but each family counts as one document containing the terms of all its texts. A family is the
    texts with the same MinHash over word trigrams: exact duplicates always share it, and near-duplicates usually do.
    This prevents a repeated text from inflating the document frequency of its terms.
    """
    trigrams_expr = "transform(words, (word, at) -> xxhash64(word, get(words, at + 1), get(words, at + 2)))"
    family_expr = f"coalesce(array_min(slice({trigrams_expr}, 1, greatest(size(words) - 2, 1))), 0) AS family"
    doc_terms = stored(
        docs.select(_word_hashes().alias("words")).selectExpr(
            family_expr, "array_distinct(words) AS terms"
        )
    )
    families = stored(doc_terms.groupBy("family").count())
    # Only families with multiple texts need a shuffle to deduplicate their terms.
    multi_doc_families = broadcast_if_small(
        families.filter("count > 1").select("family")
    )
    single_doc_terms, multi_doc_terms = (
        doc_terms.join(multi_doc_families, "family", how).select(
            "family", explode("terms").alias("term")
        )
        for how in ("left_anti", "left_semi")
    )
    doc_frequencies = (
        single_doc_terms.union(multi_doc_terms.distinct()).groupBy("term").count()
    )
    idf = log(lit(families.count()) / col("count"))
    return doc_frequencies.filter(idf.between(*idf_band)).select("term")


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    subsets: int = SUBSETS,
) -> DataFrame:
    """Return the `carry` columns and `signatures`: one per subset, or 0 if the text has no term in that subset.

    Identical texts get identical signatures, and rows that also match on `carry` are deduplicated. If a text has fewer
    than `MIN_TERMS` lexicon terms, the first signature and any that would be 0 are computed from all its terms. If it
    has no terms at all (an empty text, for example), its first signature is a hash of the text itself.
    """
    carry_cols = [f"carried_{i}" for i in range(len(carry))]
    keyed = docs.select(*map(quoted, carry), xxhash64(text_or_empty()), "text").toDF(
        *carry_cols, "text_key", "text"
    )
    terms = keyed.select(
        *carry_cols,
        "text_key",
        posexplode_outer(_distinct_terms()).alias("place", "term"),
    )
    joined = terms.join(
        broadcast_if_small(lexicon.toDF("known")), col("term") == col("known"), "left"
    )
    # Always keep the first term so that texts without lexicon terms are not dropped.
    by_text = joined.filter("known IS NOT NULL OR coalesce(place, 0) = 0").groupBy(
        *carry_cols, "text_key"
    )
    primary = stored(
        _with_signatures(
            by_text.agg(collect_set("known").alias("terms")), subsets, MIN_TERMS, "0"
        )
    )

    fallback_rows = primary.filter("signatures[0] = 0")
    fallback_keys = stored(fallback_rows.select("text_key").distinct())
    fallback_texts = semi_join_keys(
        _prefilter_by_id(keyed, fallback_rows).select("text_key", text_or_empty()),
        fallback_keys,
    )
    all_terms = fallback_texts.distinct().select(
        "text_key", _distinct_terms().alias("terms")
    )
    secondary = _with_signatures(all_terms, subsets, 1, "text_key").withColumnRenamed(
        "signatures", "secondary"
    )
    filled = join_lookup(fallback_rows, secondary, ["text_key"]).selectExpr(
        *carry_cols,
        "zip_with(signatures, secondary, (own, other) -> if(own = 0, other, own))",
    )
    return (
        primary.filter("signatures[0] != 0")
        .select(*carry_cols, "signatures")
        .union(filled)
        .toDF(*carry, "signatures")
    )


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms from their signatures.

    Texts with similarity J are expected to match in log(1 - J) / log(SHRINK) subsets, regardless of length.
    """
    matching = array_compact(
        zip_with(left, right, lambda x, y: when((x == y) & (x != 0), x))
    )
    return when(to_column(left)[0] == to_column(right)[0], 1.0).otherwise(
        1 - F.pow(lit(SHRINK), size(matching))
    )


def format_signatures(signatures: ColumnOrName) -> Column:
    """Format the signatures as a hyphen-separated hexadecimal string."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), "-")
    )


def _prefilter_by_id(rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Keep rows whose id (the first column) is in `target_rows`, or all rows if those ids cannot be broadcast.

    Unlike a filter on the text, this can be pushed below any join that builds the texts, so fewer rows are shuffled.
    """
    id_field = rows.schema[0]
    if not isinstance(id_field.dataType, IntegralType | StringType):
        return rows
    ids = stored(target_rows.select(xxhash64(id_field.name).alias("id_key")).distinct())
    if ids.count() > BROADCAST_KEYS:
        return rows
    # Spark pushes a filter down past computed columns, but does not do so for a semi-join.
    return rows.filter(xxhash64(id_field.name).isin(broadcast(ids)))


def _subset_ranges(subsets: int) -> list[tuple[int, int]]:
    """Return one hash range per subset, each selecting a random sample of terms. Small enough ranges are disjoint."""
    ranges, remaining = [], 1.0
    for fraction in (SHRINK**i for i in range(subsets)):
        if fraction > 1 - SHRINK:
            ranges.append((0.0, fraction) if len(ranges) % 2 else (1 - fraction, 1.0))
        else:
            ranges.append((remaining - fraction, remaining))
            remaining -= fraction
    return [
        tuple(min(int(bound * 2**64), 2**64 - 1) - 2**63 for bound in bounds)
        for bounds in ranges
    ]


def _with_signatures(
    rows: DataFrame, subsets: int, min_terms: int, fallback_expr: str
) -> DataFrame:
    """Replace the distinct `terms` with `signatures`. Below `min_terms`, the first signature is `fallback_expr`."""
    full_range, *ranges = _subset_ranges(subsets)
    bounds = sorted(
        {bound for hash_range in (full_range, *ranges) for bound in hash_range}
    )
    with_bounds = rows.withColumn(
        "terms", sort_array(concat("terms", nested_literal(bounds, "array<long>")))
    )

    def build_signature_expr(
        low: int, high: int, min_count: int, default_expr: str
    ) -> str:
        """Build SQL that hashes the slice between two bounds, which are sorted into `terms` as sentinels."""
        start, end = (f"int(array_position(terms, {bound}L))" for bound in (low, high))
        has_enough_terms = (
            f"{end} - {start} >= {bounds.index(high) - bounds.index(low) + min_count}"
        )
        return f"if({has_enough_terms}, xxhash64(slice(terms, {start}, {end} - {start})), {default_expr})"

    signatures = [
        build_signature_expr(*full_range, min_terms, fallback_expr),
        *(build_signature_expr(*hash_range, 1, "0") for hash_range in ranges),
    ]
    return with_bounds.withColumn(
        "signatures", expr(f"array({', '.join(signatures)})")
    ).drop("terms")


def _distinct_terms() -> Column:
    return array_distinct(_word_hashes())


def _word_hashes() -> Column:
    """Tokenise the text into runs of letters, marks and digits, and hash each lower-cased token."""
    words = regexp_extract_all(text_or_empty(), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(lower(word)))
