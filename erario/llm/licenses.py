"""Detect licence notices by diagonal voting, using only built-in Spark functions.

Each word trigram of a text is hashed and joined to its positions in the templates. A hit votes for its diagonal: its
position in the text minus its position in the template. A verbatim copy puts all its votes on one diagonal, and each
inserted or deleted word shifts later hits to an adjacent one, so neighbouring diagonals are merged into a span.
Each span is then verified by checking that its words match the template's, in order.

The templates are broadcast and the texts are scanned once. Only hits are shuffled, partitioned by document, so a notice
shared by all documents does not create a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    lag,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from erario.functions.columns import nested_literal
from erario.llm.documents import document_id, terms, text_or_empty
from erario.llm.license_templates import TEMPLATES, Template
from erario.session import stored

GRAM_WORDS = 3
MAX_SHIFT = 6
MIN_SCORE = 0.8

# Above this total template length, use a sort-merge join instead of a broadcast join.
_BROADCAST_CHARACTERS = 2_000_000

# Iterates over a span's hits in text order and counts the words of those that also advance in the template.
_ALIGNMENT_EXPR = f"""aggregate(
    filter(hits, hit -> hit.words = hit.template_words),
    named_struct('words', 0, 'required', 0, 'first', int(NULL), 'place', -{GRAM_WORDS}, 'at', -{GRAM_WORDS}),
    (seen, hit) -> if(hit.place > seen.place AND hit.at > seen.at, named_struct(
        'words', seen.words + least({GRAM_WORDS}, hit.place - seen.place, hit.at - seen.at),
        'required', seen.required + size(filter(hit.required, word -> word >= seen.at + {GRAM_WORDS})),
        'first', coalesce(seen.first, hit.place),
        'place', hit.place,
        'at', hit.at
    ), seen)
)"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and licence `matches`, sorted by `start`, `end` and `label`.

    `start` and `end` are zero-based word offsets, with `end` exclusive. `score` is the number of matching words divided
    by the length of the template or the span, whichever is longer. Up to `max_shift` words may be inserted or deleted
    at one position. All matches of `exact` templates are reported, even if they overlap. Other matches are dropped if
    nested in a longer one, such as the two-clause BSD licence within the three-clause one. For the same span, all
    matches tied for the best score are kept. A null or empty text has no words or matches.
    """
    if not 0 < min_score <= 1 or max_shift < 0:
        raise ValueError(
            "The least score must be above 0 and at most 1, and the shift must not be negative"
        )
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        document_id(),
        terms(text_or_empty()).alias("all"),
    )
    ngrams = _with_grams(rows.withColumn("n_words", size("all")))
    joined = ngrams.join(_template_grams(docs.sparkSession, templates), "hash", "left")
    # Also keep each text's first n-gram, so a single pass retains rows without hits and materialises stable row ids.
    hits = stored(joined.filter("template IS NOT NULL OR place = 0").drop("hash"))

    spans = _merge_nearby_diagonals(
        _group_by_diagonal(hits.filter("template IS NOT NULL")), min_score, max_shift
    )
    match = struct("start", "end", "label", "exact", "score")
    matches_by_row = (
        _drop_nested_matches(_verify_spans(spans, min_score))
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("found"))
    )
    scanned_docs = (
        hits.filter("place = 0")
        .select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
    )
    matches = coalesce("found", array()).alias("matches")
    return scanned_docs.join(matches_by_row, "row", "left").select(
        "doc_id", col("n_words").cast("long"), matches
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of `matches`."""
    return sort_array(array_distinct(matches["label"]))


def _with_grams(rows: DataFrame) -> DataFrame:
    """Explode the `all` array into one row per position (`place`), with the n-gram's `words` and `hash`.

    Trailing n-grams are padded with nulls, so they never match. An empty array produces one row with null words.
    """
    shifted = (
        F.slice("all", offset + 1, size("all")).alias(f"word{offset}")
        for offset in range(GRAM_WORDS)
    )
    ngrams = rows.select(
        *rows.drop("all").columns,
        posexplode_outer(arrays_zip(*shifted)).alias("place", "words"),
    )
    return ngrams.withColumns({"place": zeroifnull("place"), "hash": xxhash64("words")})


def _template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Return every n-gram of each `template`, with its position (`at`) and the positions of its `required` words."""
    templates_literal = nested_literal(
        [template._asdict() for template in templates],
        "array<struct<label string, text string, exact boolean>>",
    )
    required_mask_expr = "flatten(transform(parts, (part, number) -> array_repeat(number % 2 = 1, size(part))))"
    parsed = (
        spark.range(1, numPartitions=1)
        .select(posexplode(templates_literal).alias("number", "given"))
        .withColumn(
            "parts", transform(split("given.text", r"[\[\]]"), lambda part: terms(part))
        )
        .withColumn("all", flatten("parts"))
        .withColumn(
            "bracketed",
            expr(
                f"array_compact(transform({required_mask_expr}, (marked, at) -> if(marked, at, NULL)))"
            ),
        )
    )
    if (
        short_template := parsed.filter(size("all") < GRAM_WORDS)
        .select("given.text")
        .first()
    ):
        raise ValueError(
            f"The template {short_template.text!r} has fewer than {GRAM_WORDS} words"
        )
    template_expr = "struct(number, given.label, given.exact, size(all) AS length, size(bracketed) AS required) AS template"
    ngrams = _with_grams(parsed.selectExpr(template_expr, "all", "bracketed"))
    complete_ngrams = ngrams.filter(
        f"place + {GRAM_WORDS} <= template.length"
    ).selectExpr(
        "hash",
        "template",
        "place AS at",
        "words AS template_words",
        f"filter(bracketed, word -> word >= place AND word < place + {GRAM_WORDS}) AS required",
    )
    can_broadcast = (
        sum(len(template.text) for template in templates) <= _BROADCAST_CHARACTERS
    )
    return complete_ngrams.hint("broadcast" if can_broadcast else "merge")


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Group hits by row, template and diagonal. A diagonal has at most one hit per template position."""
    diagonals = hits.repartition("row").groupBy(
        "row", "template", expr("place - at AS diagonal")
    )
    return diagonals.agg(
        collect_list(
            struct("place", "at", "words", "template_words", "required")
        ).alias("hits")
    )


def _merge_nearby_diagonals(
    diagonals: DataFrame, min_score: float, max_shift: int
) -> DataFrame:
    """Merge nearby diagonals into spans, and keep the spans with enough hits to possibly reach `min_score`.

    Consecutive copies are a full template length apart, so the gap is capped below half that to keep them separate.
    """
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    max_gap = expr(
        f"if(template.exact, 0, least({max_shift}, (template.length - 1) div 2))"
    )
    with_span_starts = diagonals.withColumn(
        "opens", col("diagonal") - lag("diagonal").over(window) > max_gap
    )
    spans = with_span_starts.withColumn("span", count_if("opens").over(window)).groupBy(
        "row", "template", "span"
    )
    merged = spans.agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
    return merged.filter(
        size("hits") * GRAM_WORDS / col("template.length") >= min_score
    )


def _verify_spans(spans: DataFrame, min_score: float) -> DataFrame:
    aligned = spans.withColumn("aligned", expr(_ALIGNMENT_EXPR)).filter(
        "aligned.required = template.required"
    )
    scored = aligned.selectExpr(
        "row",
        "template.label",
        "template.exact",
        "aligned.first AS start",
        f"aligned.place + {GRAM_WORDS} AS end",
        f"aligned.words / greatest(template.length, aligned.place + {GRAM_WORDS} - aligned.first) AS score",
    )
    return scored.filter(col("score") >= when(col("exact"), 1).otherwise(min_score))


def _drop_nested_matches(matches: DataFrame) -> DataFrame:
    """Drop fuzzy matches that are nested in a longer match or share their span with a higher-scoring one."""
    window = Window.partitionBy("row").orderBy(
        expr("shiftleft(bigint(start), 32) - end")
    )
    window_cols = {
        "reached": zeroifnull(
            F.max("end").over(window.rangeBetween(Window.unboundedPreceding, -1))
        ),
        "best": F.max("score").over(window.rangeBetween(0, 0)),
    }
    return matches.withColumns(window_cols).filter(
        "exact OR (reached < end AND score = best)"
    )
