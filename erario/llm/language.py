"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts per task and then per language, and stores them as a table. Inference broadcasts them
as a log-probability matrix, one bounded batch of languages at a time, which tasks multiply by their sparse n-gram
counts. Case is ignored, and any character other than a letter or combining mark is treated as a word separator.
"""

import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    min_by,
    zeroifnull,
)

from erario.llm.arrays import map_slices, flatten_code_points, slice_batches
from erario.llm.documents import texts, row_struct
from erario.session import stored
from erario.workers import Batches, map_batches, distribute_library

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
MIN_FIT = 0.5

# Maximum number of languages held at once by a counting task or a broadcast matrix. Each takes 256 KiB of a matrix.
LANGUAGES_AT_ONCE = 128

# Odd multipliers for hashing character unigrams, bigrams and trigrams.
_ORDER_SEEDS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_CHARACTER_SEED = 0x27D4EB2F
_PADDING = " " * (len(_ORDER_SEEDS) - 1)

# The log-probability of an n-gram under a uniform distribution.
_UNIFORM_LOG_PROB = -np.log(BUCKETS - 1)
_CANDIDATE_SCHEMA = "lang string, joint double, evidence double, fit double"


@dataclass(frozen=True)
class LanguageMatrix:
    """A batch of languages, sorted by name. `typical` is the mean log-probability of each one's training n-grams."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    typical: np.ndarray

    def best(self, column: pa.Array) -> pa.StructArray:
        """Return each text's most likely `lang`, its `joint` log-probability and `fit`, and the total log `evidence`."""
        log_likelihoods = np.zeros((len(self.languages), len(column)))
        ngram_counts = np.zeros(len(column))
        for buckets, starts in _ngram_buckets(column):
            ngram_counts += np.add.reduceat(buckets > 0, starts, dtype=np.int64)
            for total, weights in zip(log_likelihoods, self.log_probabilities):
                total += np.add.reduceat(
                    weights.take(buckets), starts, dtype=np.float64
                )
        log_joint = log_likelihoods + self.log_priors[:, None]
        best_indices = log_joint.argmax(axis=0)
        mean_log_prob = log_likelihoods[
            best_indices, np.arange(len(column))
        ] / np.maximum(ngram_counts, 1)
        fields = {
            "lang": pa.array(self.languages).take(best_indices),
            "joint": log_joint.max(axis=0),
            "evidence": np.logaddexp.reduce(log_joint),
            "fit": (mean_log_prob - _UNIFORM_LOG_PROB)
            / (self.typical[best_indices] - _UNIFORM_LOG_PROB),
        }
        has_no_letters = pc.invert(pc.match_substring_regex(column, r"\pL"))
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=has_no_letters
        )


@dataclass(frozen=True)
class LanguageModel:
    """A table of n-gram counts `n` by `lang` and `bucket`. Bucket 0 holds each language's document count."""

    counts: DataFrame
    smoothing: float

    def matrices(self) -> Iterator[LanguageMatrix]:
        """Yield matrices for all languages that have an n-gram, sorted by name. Only one matrix is held at a time."""
        language_stats = self.counts.groupBy("lang").agg(
            min_by("n", "bucket").alias("documents"), count("*").alias("cells")
        )
        remaining = trained = stored(language_stats.filter("cells > 1"))
        (total_docs,) = trained.agg(F.sum("documents")).first()
        while batch := remaining.orderBy("lang").take(LANGUAGES_AT_ONCE):
            languages = tuple(row.lang for row in batch)
            sparse_counts = (
                self.counts.filter(col("lang").between(languages[0], languages[-1]))
                .filter("bucket > 0")
                .toArrow()
            )
            counts = np.zeros((len(batch), BUCKETS - 1))
            counts[
                pc.index_in(sparse_counts["lang"], pa.array(languages)),
                sparse_counts["bucket"].to_numpy() - 1,
            ] = sparse_counts["n"]
            weights = np.log(
                (counts + self.smoothing)
                / (counts + self.smoothing).sum(axis=1, keepdims=True)
            )
            log_priors = np.log([row.documents / total_docs for row in batch])
            mean_log_probs = np.average(weights, 1, counts)
            yield LanguageMatrix(
                languages,
                log_priors,
                np.pad(weights.astype(np.float32), ((0, 0), (1, 0))),
                mean_log_probs,
            )
            remaining = trained.filter(col("lang") > languages[-1])


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full `text` of every row with a `lang`. Texts without letters or marks contribute no n-grams."""
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "coalesce(string(text), '') AS text"
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, bucket long, n long"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    return LanguageModel(stored(totals.sortWithinPartitions("lang")), smoothing)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, most likely language (`lang_pred`), posterior probability (`score`) and `fit`.

    The posterior only compares the trained languages and is near 1 for any long text. The fit is normalised per n-gram:
    about 1 for a text as likely as the language's training data, and 0 or less if a uniform distribution fits as well.
    Ties go to the first language by name. If the text has no letters or the model is empty, the result is `und`, 0, 0.
    """
    return _with_predictions(texts(docs), model).select(
        "row.doc_id", "lang_pred", "score", "fit"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep rows that reach `min_score` and `min_fit` for one of `languages` (by default, any trained language).

    An empty model cannot classify any text, so in that case all texts that contain a letter are kept.
    """
    if model.counts.filter("bucket > 0").isEmpty():
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_target_language = col("lang_pred") != UNDETERMINED
    if languages is not None:
        is_target_language &= col("lang_pred").isin(list(languages))
    is_confident = (col("score") >= min_score) & (col("fit") >= min_fit)
    return (
        _with_predictions(docs, model)
        .filter(is_target_language & is_confident)
        .select("row.*")
    )


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each `row` with its prediction. Each matrix gets a separate pass, so a task holds only one at a time."""
    rows = docs.select(
        row_struct(docs), lit(None).cast(f"struct<{_CANDIDATE_SCHEMA}>").alias("best")
    )
    evidence_diff = F.abs(col("best.evidence") - col("rival.evidence"))
    evidence = greatest("best.evidence", "rival.evidence") + zeroifnull(
        log1p(exp(-evidence_diff))
    )
    best_prediction = expr("if(best.joint >= rival.joint, best, rival)").withField(
        "evidence", evidence
    )
    for i, matrix in enumerate(model.matrices()):
        with_candidate = (stored(rows) if i else rows).withColumn(
            "rival", _predict_best_language(docs, matrix)
        )
        rows = with_candidate.select("row", best_prediction.alias("best"))
    return rows.selectExpr(
        "row",
        f"coalesce(best.lang, '{UNDETERMINED}') AS lang_pred",
        "zeroifnull(exp(best.joint - best.evidence)) AS score",
        "zeroifnull(best.fit) AS fit",
    )


def _predict_best_language(docs: DataFrame, matrix: LanguageMatrix) -> Column:
    distribute_library(docs.sparkSession)
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(matrix)

    @arrow_udf(_CANDIDATE_SCHEMA)
    def predict(column: pa.Array) -> pa.Array:
        return map_slices(broadcast_matrix.value.best, column)

    return predict(expr("coalesce(string(row.text), '')"))


def _count_ngrams(batches: Batches) -> Batches:
    """Count one task's n-grams by language. Bucket 0, where n-grams without letters hash, counts documents instead."""
    counts_by_language: dict[str, np.ndarray] = {}

    def flush_counts(language: str) -> pa.RecordBatch:
        counts = counts_by_language.pop(language)
        nonzero = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )

    for batch in slice_batches(batches, "text"):
        for language in batch["lang"].unique().to_pylist():
            if (
                language not in counts_by_language
                and len(counts_by_language) == LANGUAGES_AT_ONCE
            ):
                yield flush_counts(next(iter(counts_by_language)))
            column = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(
                language, np.zeros(BUCKETS, np.int64)
            )
            counts[0] += len(column)
            for buckets, _ in _ngram_buckets(column):
                counts[1:] += np.bincount(buckets, minlength=BUCKETS)[1:]
    yield from map(flush_counts, list(counts_by_language))


def _ngram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse matrix per n-gram length: the hash buckets of all n-grams and each text's start offset."""
    code_points, offsets = flatten_code_points(
        pc.binary_join_element_wise(_PADDING, column.cast(pa.string()), _PADDING, "")
    )
    characters = _lowercase_table().take(code_points)
    ngrams = characters
    for shift, seed in enumerate(_ORDER_SEEDS):
        if shift:
            ngrams = ngrams[:-1] * np.uint32(_CHARACTER_SEED) + characters[shift:]
        yield ((ngrams * np.uint32(seed)) >> np.uint32(32 - BUCKET_BITS)).astype(
            np.intp
        ), offsets[:-1]


@cache
def _lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lower case, and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )
