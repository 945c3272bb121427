"""Exact BM25 search over an index of bit-sliced Bloom signatures.

For each query and document, the weighted sum of the query's slices is an upper bound on the score. A task computes the
exact score of each document whose bound reaches the query's current top-k threshold; all others can be safely pruned.
The index is scanned in place. Queries are broadcast in blocks of bounded size and only top-k candidates are shuffled,
so neither a term that occurs in every document nor a large group of duplicates creates a hot key.

Scores are integers, so they do not depend on summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    octet_length,
    zeroifnull,
)

from erario.llm.arrays import lengths_to_offsets, concat_ranges
from erario.llm.documents import terms, text_or_empty
from erario.llm.signatures import (
    INDEX_OPTIONS,
    IndexBlock,
    build_signature_index,
    compute_probes,
)
from erario.operators.combine import union_all
from erario.operators.ordered import (
    RunningSum,
    position,
    apply_window_functions,
    top_n_per_group,
)
from erario.session import self_contained, stored
from erario.workers import Batches, map_batches

TOP_K = 20

# Approximate amount of query text processed per index scan.
QUERY_BLOCK_BYTES = 1 << 18

# Added to each query's size to bound the number of queries in a block.
_QUERY_OVERHEAD_BYTES = 64
# Approximate element limit for intermediate arrays, regardless of query length.
_CELLS = 1 << 19

_ENTRY_DTYPE = np.dtype(
    [("query", np.int64), ("score", np.int64), ("no_id", bool), ("doc_id", np.int64)]
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic. `k1` is in tenths and `b` in hundredths."""

    k1: int = 12
    b: int = 25

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )

    def weight(self, holders: Column, num_docs: int) -> Column:
        return floor(1000 * ln(lit(2.0 * num_docs + 2) / (2 * holders + 1)))

    def norms(
        self, lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization term. Uses Python integers so the product cannot overflow."""
        scaled = (lengths.astype(object) * (self.b * num_docs) // total_length).astype(
            np.int64
        )
        return self.k1 * (100 - self.b + scaled)

    @staticmethod
    def saturated(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency that scales a term's weight. It is non-decreasing in the frequency."""
        return 1_000_000_000 * frequencies // np.maximum(1000 * frequencies + norms, 1)


@self_contained
def search_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP_K, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Index the documents and search them once. See `search_index`."""
    return search_index(
        stored(build_signature_index(docs), INDEX_OPTIONS), items, top, bm25
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    top: int = TOP_K,
    bm25: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the `top` documents for the full `text` of each row of `items`: `item_id`, `rank`, `doc_id` and `score`.

    Only positive scores are returned, so a null, empty or unmatched query yields no rows, as does an empty table.
    Repeated query terms count once per occurrence. Ties are broken by ascending `doc_id`, nulls last. Each row of
    `items` is a separate query, even if its id is null or duplicated. Other columns are ignored.
    """
    if top < 1:
        raise ValueError("Ask for at least one document per query")
    queries = _assign_query_blocks(items, block_bytes)
    lengths = index.select(explode("lengths").alias("length"))
    num_docs, total_length = lengths.agg(count("*"), F.sum("length")).first()

    def search_query_block(block_id: int) -> DataFrame:
        query_terms = _weighted_terms(
            queries.filter(col("block") == block_id), index, bm25, num_docs
        )
        query_terms_bc = index.sparkSession.sparkContext.broadcast(
            query_terms.toArrow().sort_by("query")
        )

        def scan_index(batches: Batches) -> Batches:
            if len(query_terms_bc.value):
                searcher = QueryBlockSearcher(
                    query_terms_bc.value, top, bm25, num_docs, total_length
                )
                for row in (
                    batch[i : i + 1] for batch in batches for i in range(len(batch))
                ):
                    searcher.visit(IndexBlock(row))
                yield searcher.result()

        return stored(
            map_batches(
                index.drop("holders"), scan_index, "query long, doc_id long, score long"
            )
        )

    (last_block,) = queries.agg(zeroifnull(F.max("block"))).first()
    candidates = union_all(map(search_query_block, range(last_block + 1)))
    ranked = top_n_per_group(
        candidates, ["query"], [desc("score"), asc_nulls_last("doc_id")], top
    )
    return ranked.join(queries, "query").selectExpr(
        "item_id", "posicao AS rank", "doc_id", "score"
    )


class QueryBlockSearcher:
    """Per-task top-k search for a block of queries, given as rows of `query`, `term` and `weight` sorted by query."""

    def __init__(
        self,
        query_terms: pa.Table,
        top: int,
        bm25: Bm25,
        num_docs: int,
        total_length: int,
    ):
        self._top = top
        self._bm25 = bm25
        self._corpus = (num_docs, total_length)
        self._queries, self._owners = np.unique(
            query_terms["query"].to_numpy(), return_inverse=True
        )
        self._offsets = lengths_to_offsets(np.bincount(self._owners))
        dict_encoded = query_terms["term"].combine_chunks().dictionary_encode()
        self._vocabulary = dict_encoded.dictionary
        self._terms = dict_encoded.indices.to_numpy()
        self._probes = compute_probes(self._vocabulary)[..., self._terms]
        self._weights = query_terms["weight"].to_numpy()
        self._shortlists = np.empty(0, _ENTRY_DTYPE)
        self._needed = np.ones(len(self._queries), np.int64)
        self.rescored = 0

    def visit(self, block: IndexBlock) -> None:
        """Search an index block, rescoring each query's highest bounds first to raise the pruning threshold early."""
        norms = self._bm25.norms(block.lengths, *self._corpus)
        bounds = self.upper_bounds(block, norms)
        codes = block.codes_of(self._vocabulary)[self._terms]
        is_top_bound = bounds >= np.sort(bounds)[:, [-min(self._top, len(block))]]
        for mask in (is_top_bound, ~is_top_bound):
            queries, doc_indices = np.nonzero(mask & (bounds >= self._needed[:, None]))
            for batch in _slice_by_cells(np.diff(self._offsets)[queries]):
                scores = self._exact_scores(
                    block, norms, codes, queries[batch], doc_indices[batch]
                )
                self._offer(
                    queries[batch], block.doc_ids.take(doc_indices[batch]), scores
                )
            self.rescored += len(queries)

    def upper_bounds(self, block: IndexBlock, norms: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and document, using the maximum term frequencies the signature allows."""
        gains = np.diff(
            self._bm25.saturated(block.ceilings(), norms), axis=0, prepend=0
        )
        bounds = np.zeros((len(self._queries), len(block)), np.int64)
        for batch in _slice_by_cells(np.full(len(self._owners), len(block))):
            weighted_hits = (
                block.may_reach(self._probes[..., batch]) * self._weights[batch, None]
            )
            queries, starts = np.unique(self._owners[batch], return_index=True)
            bounds[queries] += (
                np.add.reduceat(weighted_hits, starts, axis=1) * gains[:, None]
            ).sum(axis=0)
        return bounds

    def result(self) -> pa.RecordBatch:
        hits = self._shortlists
        doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["no_id"].copy())
        return pa.record_batch(
            {
                "query": self._queries[hits["query"]],
                "doc_id": doc_ids,
                "score": +hits["score"],
            }
        )

    def _exact_scores(
        self,
        block: IndexBlock,
        norms: np.ndarray,
        codes: np.ndarray,
        queries: np.ndarray,
        doc_indices: np.ndarray,
    ) -> np.ndarray:
        term_counts = np.diff(self._offsets)[queries]
        term_rows = concat_ranges(self._offsets[queries], term_counts)
        doc_rows = np.repeat(doc_indices, term_counts)
        tf_factors = self._bm25.saturated(
            block.frequencies(doc_rows, codes[term_rows]), norms[doc_rows]
        )
        return np.add.reduceat(
            self._weights[term_rows] * tf_factors, lengths_to_offsets(term_counts)[:-1]
        )

    def _offer(
        self, queries: np.ndarray, doc_ids: pa.Array, scores: np.ndarray
    ) -> None:
        """Merge scored documents into the top-k lists. Once a list is full, its lowest score becomes the threshold."""
        fields = [
            queries,
            scores,
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            doc_ids.fill_null(0).to_numpy(),
        ]
        candidates = np.rec.fromarrays(fields, _ENTRY_DTYPE)[
            scores >= self._needed[queries]
        ]
        merged = np.concatenate([self._shortlists, candidates])
        merged = merged[
            np.lexsort(
                (merged["doc_id"], merged["no_id"], -merged["score"], merged["query"])
            )
        ]
        ranks = np.arange(len(merged)) - merged["query"].searchsorted(merged["query"])
        self._shortlists, kth_hits = (
            merged[ranks < self._top],
            merged[ranks == self._top - 1],
        )
        self._needed[kth_hits["query"]] = kth_hits["score"]


def _slice_by_cells(cell_counts: np.ndarray) -> Iterator[slice]:
    """Split items into contiguous slices of about `_CELLS` array elements each."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(cell_counts)[:-1] // _CELLS, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], len(cell_counts)])


def _assign_query_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each row a `query` number and a `block`, based on the cumulative byte size of the preceding queries."""
    queries = items.select("item_id", text_or_empty(), lit(0).alias("all"))
    size = octet_length("text") + _QUERY_OVERHEAD_BYTES
    numbered = apply_window_functions(
        queries, ["all"], ["item_id", "text"], query=position(), reach=RunningSum(size)
    )
    return stored(
        numbered.withColumn("block", floor((col("reach") - size) / block_bytes))
    )


def _weighted_terms(
    queries: DataFrame, index: DataFrame, bm25: Bm25, num_docs: int
) -> DataFrame:
    """Return a block's `query` and `term` pairs with a positive `weight`: the IDF times the term's count in the query."""
    query_terms = queries.select("query", explode(terms("text")).alias("term"))
    index_terms = index.select(
        inline(arrays_zip(col("terms").alias("term"), "holders"))
    )
    doc_freqs = (
        index_terms.join(broadcast(query_terms), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
    )
    grouped = query_terms.join(doc_freqs, "term").groupBy("query", "term")
    return grouped.agg(
        F.sum(bm25.weight(col("holders"), num_docs)).alias("weight")
    ).filter("weight > 0")
