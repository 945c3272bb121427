"""Line-level deduplication: use winnowing to remove runs of lines that occur earlier in the corpus.

The minimum hash in each window of `min_run` consecutive lines is a fingerprint, so two identical runs always share one
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A shorter document is a single window. A run that reaches
`min_words` words in fewer lines must contain a long line, one with at least `min_words / (min_run - 1)` words, so every
long line is also fingerprinted.

Positions that share a fingerprint are expanded in both directions into every candidate run with enough lines or words,
and each candidate is joined to its first occurrence. Longer runs are chains of such matches. There is no pairwise join
of positions, so a line can occur in any number of documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    expr,
    size,
    sort_array,
    split,
)

from erario.functions.columns import with_pushdown_barrier
from erario.llm.documents import identity, texts
from erario.operators.combine import join_lookup, with_group_aggregates
from erario.session import stored

MIN_RUN = 3

# A line may be a whole paragraph, so a run of over 50 words qualifies regardless of its line count.
MIN_WORDS = 51


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_lines` and the 0-based `removed_lines` for each row.

    A line is removed if it is part of a run of at least `min_run` lines or `min_words` words that also starts earlier,
    either in a document with a smaller id or in the same document. A document with exactly the lines of an earlier one
    has them removed regardless of length. Lines are split on LF and trimmed before comparison; words are split on ASCII
    whitespace. Blank lines are kept, and neither count toward a run nor break it. Rows with the same id and text are
    treated as one document and get the same result. An empty text counts as one blank line.
    """
    if min_run < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word")
    rows = texts(docs)
    doc_lines = rows.select(identity(rows), split("text", "\n").alias("lines"))
    fingerprints = stored(line_fingerprints(doc_lines, min_run, min_words).distinct())
    repeated_fingerprints = with_group_aggregates(
        fingerprints, ["print"], having="places > 1", places=count("*")
    )

    runs = stored(_expand_candidate_runs(repeated_fingerprints, min_run, min_words))
    matched = with_group_aggregates(
        runs,
        ["print", "run"],
        having="places > 1",
        places=count("*"),
        first=F.min("at"),
    )
    duplicate_lines = matched.filter("at > first").selectExpr(
        "at.identity", "explode(at.lines) AS line"
    )
    removals = duplicate_lines.groupBy("identity").agg(
        sort_array(collect_set("line")).alias("removed")
    )

    joined = join_lookup(doc_lines, removals, ["identity"]).withColumn(
        "removed", coalesce("removed", array())
    )
    return joined.selectExpr(
        "identity.doc_id",
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\n') AS text",
        "bigint(size(lines)) AS n_lines",
        "removed AS removed_lines",
    )


def line_fingerprints(
    doc_lines: DataFrame, min_run: int, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the fingerprint (`print`) and context lines (`around`) of each long line and each window minimum."""
    trimmed = r"transform(lines, (line, number) -> struct(btrim(line, ' \t\r\u000B\u000C') AS line, number))"
    # Cap the word count at `min_words`, since a line that long already qualifies on its own.
    line_struct = rf"struct(xxhash64(x.line) AS hash, x.number, size(split(x.line, '\\s+', {min_words})) AS words)"
    hashed = f"transform(filter({trimmed}, x -> x.line != ''), x -> {line_struct})"
    rows = with_pushdown_barrier(
        doc_lines.selectExpr("identity", f"{hashed} AS hashed"), "hashed"
    )
    width = f"least({min_run}, size(hashed))"
    # Build windows by index: inside a lambda, `slice` would copy all of the document's lines for every window.
    window = f"transform(sequence(start, start + {width} - 1), at -> struct(hashed[at].hash, at))"
    window_minima = f"transform(sequence(0, size(hashed) - {width}), start -> array_min({window}).at)"
    long_lines = f"filter(sequence(0, size(hashed) - 1), at -> hashed[at].words * {min_run - 1}L >= {min_words})"
    context_indices = f"sequence(greatest(at - {min_run - 1}, 0), least(at + {min_run}, size(hashed)) - 1)"
    context = f"transform({context_indices}, near -> hashed[near])"
    positions = f"array_union({window_minima}, {long_lines})"
    fingerprints = f"inline(transform({positions}, at -> struct(hashed[at].hash AS print, {context} AS around)))"
    return rows.filter(size("hashed") > 0).selectExpr("identity", fingerprints)


def _expand_candidate_runs(
    fingerprints: DataFrame, min_run: int, min_words: int
) -> DataFrame:
    """Expand fingerprints into qualifying runs of up to `min_run` lines, with a hash (`run`) and location (`at`)."""
    width = f"least({min_run}, size(around))"
    with_length = fingerprints.withColumn(
        "length", expr(f"explode(sequence(1, {width}))")
    )
    windows = with_length.withColumn(
        "skip", expr("explode(sequence(0, size(around) - length))")
    )
    runs = windows.withColumn("run", expr("slice(around, skip + 1, length)")).filter(
        "array_contains(run.hash, print)"
    )
    candidates = runs.filter(
        f"length = {width} OR aggregate(run.words, 0L, (total, n) -> total + n) >= {min_words}"
    )
    return candidates.selectExpr(
        "print",
        "xxhash64(run.hash) AS run",
        "struct(identity, run.number AS lines) AS at",
    )
