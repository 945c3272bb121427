"""Exact substring deduplication: use a suffix array to remove every byte covered by a long repeated substring.

Suffixes that share a prefix are adjacent in the suffix array (Lee et al., "Deduplicating training data makes
language models better", 2022). An array with one entry per byte would be many times the size of the corpus, so it is
reduced in two ways, both of which keep the result exact:

1. Winnowing filters out windows whose minimum fingerprint is unique. The rest form candidate regions (`stretches`).
2. Regions are split into phrases at content-defined boundaries (`cuts`). Phrases overlap by the bytes that determine
   a boundary, which makes them prefix-free, so phrase sequences sort in the same order as their bytes (Boucher et
   al., "Prefix-free parsing for building big BWTs", 2019). The difference-cover algorithm sorts the suffixes that
   start at a boundary.

Tasks then process the array in blocks, comparing adjacent prefixes and inducing the order of the suffixes between two
boundaries by sorting on one preceding byte at a time. The few windows that a block cannot resolve, because their
duplicates may be in an adjacent block or they start too far before a boundary, are compared by digest.
"""

import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from erario.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_values,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from erario.llm.documents import document_id, text_or_empty
from erario.llm.suffix_array import suffix_ranks
from erario.operators.combine import union_all
from erario.session import self_contained, shuffle_partitions, stored
from erario.workers import Batches, map_batches

MIN_BYTES = 200
PHRASE_BYTES = 32
BLOCK_SUFFIXES = 16_384

_TRIGGER_BYTES = 4
_DEPTH = 27
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_REGION_SCHEMA = f"""
    key binary, offset int, bytes binary, cuts array<int>,
    unreached array<struct<start: int, digest: binary>>, repeats {_SPANS_TYPE}"""


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    phrase_bytes: int = PHRASE_BYTES,
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 length `n_bytes`, maximal `removed` byte spans and remaining `kept` bytes.

    A byte is removed if it is in a window of `min_bytes` bytes that also occurs at another position in any row,
    overlapping or not. All occurrences are removed, including the first, so a duplicate row loses its entire text
    unless it is shorter than `min_bytes`. A span can end inside a multi-byte character. `phrase_bytes` and
    `block_suffixes` are tuning parameters and do not affect the result.
    """
    if min_bytes < 2 * _TRIGGER_BYTES:
        raise ValueError(f"Repeats must be at least {2 * _TRIGGER_BYTES} bytes long")
    keys = {
        "key": unhex(sha2("text", 256)),
        "salt": pmod(F.hash("doc_id"), lit(shuffle_partitions(docs))),
    }
    keyed_docs = docs.select(document_id(), text_or_empty().cast("binary")).withColumns(
        keys
    )
    eligible_docs = keyed_docs.where(length("text") >= min_bytes).drop("doc_id")
    hashes = stored(_fingerprints(eligible_docs, min_bytes))
    parsed = _parse_regions(
        _find_candidate_regions(eligible_docs, hashes), min_bytes, phrase_bytes
    )
    regions = stored(parsed.withColumn("string", monotonically_increasing_id()))

    compared = _compare_neighbours(regions, min_bytes, block_suffixes)
    uncovered_windows = regions.select("string", inline("unreached"))
    unresolved_windows = (
        compared.where("digest IS NOT NULL").drop("end").union(uncovered_windows)
    )
    span_dfs = [
        compared.where("digest IS NULL").drop("digest"),
        _find_duplicate_windows(unresolved_windows, min_bytes),
        regions.select("string", inline("repeats")),
    ]
    region_spans = union_all(span_dfs).join(regions, "string")
    matches = region_spans.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )
    groups = stored(
        hashes.groupBy("key", "size").agg(
            F.count("*").alias("rows"), collect_set("salt").alias("salts")
        )
    )
    copies = groups.where("rows > 1").selectExpr("key", "0 AS start", "size AS end")
    # Salt the join to avoid skew from heavily duplicated texts: replicate a text's spans for each salt its rows have.
    spans = (
        _spans_by_text(matches.union(copies))
        .join(groups, "key")
        .selectExpr("key", "explode(salts) salt", "spans")
    )
    return _remove_spans(keyed_docs.join(spans, ["key", "salt"], "left"))


def _fingerprints(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each text's winnowing fingerprints, each with the span of the windows in which it is the minimum."""
    ngram_size = min_bytes // 2

    def winnow(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            hashes = _rolling_hashes(data, ngram_size)
            window_counts = np.diff(offsets) - min_bytes + 1
            argmins = _leftmost_minima(hashes, min_bytes - ngram_size + 1)[
                concat_ranges(offsets[:-1], window_counts)
            ]
            run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
            window_offsets = lengths_to_offsets(window_counts)
            run_offsets = np.searchsorted(run_starts, window_offsets)
            starts = run_starts - np.repeat(window_offsets[:-1], np.diff(run_offsets))
            ends = starts + np.diff(run_starts, append=len(argmins)) - 1 + min_bytes
            fields = [
                hashes[argmins[run_starts]].view(np.int64),
                starts.astype(np.int32),
                ends.astype(np.int32),
            ]
            fingerprints = to_list_array(
                pa.StructArray.from_arrays(fields, ["print", "start", "end"]),
                run_offsets,
            )
            sizes = np.diff(offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "salt": batch["salt"],
                    "size": sizes,
                    "prints": fingerprints,
                }
            )

    schema = "key binary, salt int, size int, prints array<struct<print: long, start: int, end: int>>"
    return map_batches(docs, winnow, schema)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    powers, inverses = _powers(max(len(data), 2 * SLICE_BYTES))
    prefix_sums = np.cumulative_sum(data * inverses[: len(data)], include_initial=True)
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 : len(data)]


@lru_cache(maxsize=1)
def _powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's minimum hash. Indices are packed in the low bits as windows double in width."""
    minima = (hashes.view(np.int64) >> 32 << 32) | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima & 0xFFFFFFFF


def _find_candidate_regions(docs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Return the distinct texts that have a repeated fingerprint, with the `spans` those fingerprints cover."""
    occurrences = fingerprints.select("key", inline("prints"))
    location = xxhash64("key", "start")
    repeated = (
        occurrences.groupBy("print")
        .agg((F.min(location) != F.max(location)).alias("twice"))
        .where("twice")
    )
    candidates = occurrences.join(
        stored(repeated.select("print")), "print", "left_semi"
    )
    return (
        docs.drop("salt")
        .dropDuplicates(["key"])
        .join(_spans_by_text(candidates), "key")
    )


def _spans_by_text(spans: DataFrame) -> DataFrame:
    """Collect each text's sorted, distinct spans as packed longs: start in the high 32 bits, length in the low 32."""
    packed = expr("shiftleft(bigint(start), 32) + end - start")
    return spans.groupBy("key").agg(sort_array(collect_set(packed)).alias("spans"))


def _merge_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent packed spans and return their row indices, starts and ends."""
    packed, offsets = flatten_values(batch["spans"])
    row_ids = np.repeat(np.arange(len(batch)), np.diff(offsets))
    starts = row_ids << 32 | packed >> 32
    max_ends = np.maximum.accumulate(starts + (packed & 0xFFFFFFFF))
    run_idx = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
    return (
        row_ids[run_idx],
        packed[run_idx] >> 32,
        max_ends[np.append(run_idx, len(max_ends))[1:] - 1] & 0xFFFFFFFF,
    )


def _overlap(min_bytes: int) -> int:
    """Return how many bytes determine a boundary: the trigger, plus enough for `_DEPTH` phrases to span a window."""
    return _TRIGGER_BYTES + math.ceil(min_bytes / _DEPTH) - 1


def _max_lead(min_bytes: int) -> int:
    """Return how far before a boundary a window may start while extending far enough past it to keep ties rare."""
    return min_bytes - 2 * _overlap(min_bytes)


def _parse_regions(texts: DataFrame, min_bytes: int, phrase_bytes: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_REGION_SCHEMA))

    def parse(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            keys, data = batch["key"].to_pylist(), batch["text"].to_pylist()
            rows = [
                {"key": keys[row], "offset": start}
                | _parse_region(data[row][start:end], min_bytes, phrase_bytes)
                for row, start, end in zip(*_merge_spans(batch))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(texts, parse, _REGION_SCHEMA)


def _parse_region(region: bytes, min_bytes: int, phrase_bytes: int) -> dict:
    """Find a region's phrase boundaries (`cuts`) and the windows that are not closely followed by one.

    Of those windows, `unreached` holds the distinct ones and `repeats` the spans of those duplicated within the region.
    Text with a short period may have no boundaries at all, but it also has few distinct windows.
    """
    overlap = _overlap(min_bytes)
    ngrams = np.ndarray(len(region) - _TRIGGER_BYTES + 1, "<u4", region, strides=(1,))
    triggers = np.flatnonzero(
        mix64(ngrams.astype(np.uint64)) <= np.uint64((2**64 - 1) // phrase_bytes)
    )
    boundaries = triggers[
        np.diff(triggers, append=len(ngrams)) > overlap - _TRIGGER_BYTES
    ]

    gap_starts = np.append(0, boundaries + 1)
    gap_ends = np.minimum(
        np.append(boundaries - _max_lead(min_bytes), len(region)),
        len(region) - min_bytes + 1,
    )
    starts_by_window, repeats = defaultdict(list), []
    for start in concat_ranges(
        gap_starts, np.maximum(gap_ends - gap_starts, 0)
    ).tolist():
        starts_by_window[region[start : start + min_bytes]].append(start)
    if duplicate_starts := [
        starts for starts in starts_by_window.values() if len(starts) > 1
    ]:
        starts = np.sort(np.concatenate(duplicate_starts))
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > min_bytes) + 1)
        repeats = [(run[0], run[-1] + min_bytes) for run in runs]
    uncovered_windows = [
        (starts[0], xxh3_128_digest(window))
        for window, starts in starts_by_window.items()
    ]
    return {
        "bytes": region,
        "cuts": boundaries.tolist(),
        "unreached": uncovered_windows,
        "repeats": repeats,
    }


@self_contained
def _compare_neighbours(
    stretches: DataFrame, min_bytes: int, block_suffixes: int
) -> DataFrame:
    """Return the regions' duplicate spans, plus windows with a `digest` that still need comparing across blocks."""
    boundaries = stretches.select(
        "string", "bytes", "cuts", posexplode("cuts").alias("place", "cut")
    )
    end_sql = f"coalesce(get(cuts, place + 1) + {_overlap(min_bytes)}, length(bytes))"
    phrases = boundaries.selectExpr(
        "string", "place", f"substr(bytes, cut + 1, {end_sql} - cut) AS symbol"
    )
    ranks = suffix_ranks(phrases, _DEPTH)
    region_ranks = ranks.groupBy("string").agg(
        expr("sort_array(collect_list(struct(place, rank))).rank AS ranks")
    )

    def extract_contexts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "bytes"):
            (data, offsets), (cuts, cut_offsets) = flatten_bytes(
                batch["bytes"]
            ), flatten_values(batch["cuts"])
            row_ids = np.repeat(np.arange(len(batch)), np.diff(cut_offsets))
            starts = cuts + offsets[row_ids]
            leads = np.minimum(
                np.minimum(np.diff(starts, prepend=-1) - 1, cuts), _max_lead(min_bytes)
            )
            buffer = data.tobytes()
            spans = zip(
                (starts - leads).tolist(),
                np.minimum(starts + min_bytes, offsets[row_ids + 1]).tolist(),
            )
            columns = {
                "rank": batch["ranks"].flatten(),
                "string": batch["string"].take(row_ids),
                "cut": cuts,
                "lead": leads.astype(np.int32),
                "context": pa.array(
                    [buffer[start:end] for start, end in spans], pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    def sort_and_compare(block: pa.Table) -> pa.Table:
        return _compare_block(block.sort_by("rank"), min_bytes)

    ranked = stretches.select("string", "bytes", "cuts").join(region_ranks, "string")
    suffixes = map_batches(
        ranked,
        extract_contexts,
        "rank long, string long, cut int, lead int, context binary",
    )
    # Assign blocks to partitions round-robin. They are few and large, so hash partitioning would cause heavy skew.
    n_tasks = shuffle_partitions(suffixes)
    blocked = suffixes.withColumn("block", expr(f"rank div {block_suffixes}"))
    partitioned = blocked.withColumn(
        "task", expr(f"int(block % {n_tasks})")
    ).repartitionById(n_tasks, "task")
    blocks = partitioned.groupBy("task", "block")
    return blocks.applyInArrow(
        sort_and_compare, "string long, start long, end long, digest binary"
    )


def _compare_block(block: pa.Table, min_bytes: int) -> pa.Table:
    """Find the duplicate spans and unresolved windows in a block of consecutive suffix array entries.

    Each row's `context` holds the first `min_bytes` bytes of its suffix and the `lead` bytes that precede it.
    """
    data, offsets = flatten_bytes(block["context"].combine_chunks())
    cuts = block["cut"].to_numpy()
    leads = block["lead"].to_numpy()
    starts = offsets[:-1] + leads
    lengths = offsets[1:] - starts
    lcp = _common_prefix_lengths(data, starts, lengths, min_bytes)

    min_leads = np.full(len(starts), min_bytes)
    max_leads = np.full(len(starts), -1)
    edge_windows = []
    order = np.arange(len(starts))
    prefix_groups = np.zeros(len(starts), np.int64)
    for lead in range(leads.max() + 1):
        if lead:
            # A stable sort by the preceding byte gives the order of the suffixes that start one byte earlier.
            active = np.flatnonzero(leads[order] >= lead)
            perm = active[np.argsort(data[starts[order[active]] - lead], kind="stable")]
            order = order[perm]
            prefix_groups = np.cumsum(
                np.diff(
                    prefix_groups[perm] << 8 | data[starts[order] - lead], prepend=-1
                )
                != 0
            )
        suffix_groups = lengths_to_offsets(lcp < min_bytes - lead)
        matches_prev = (
            np.diff(prefix_groups << 32 | suffix_groups[order], prepend=-1) == 0
        )
        duplicates = order[matches_prev | np.append(matches_prev[1:], False)]
        min_leads[duplicates], max_leads[duplicates] = (
            np.minimum(min_leads[duplicates], lead),
            lead,
        )
        at_edge = (suffix_groups[order] == 0) | (
            suffix_groups[order] == suffix_groups[-1]
        )
        edge_windows.append(
            order[at_edge & ~matches_prev & (lengths[order] >= min_bytes - lead)]
        )

    matched = np.flatnonzero(max_leads >= 0)
    unresolved = np.concatenate(edge_windows)
    edge_leads = np.repeat(
        np.arange(len(edge_windows)), [len(windows) for windows in edge_windows]
    )
    suffixes = np.append(matched, unresolved)
    digests = [
        xxh3_128_digest(data[start : start + min_bytes])
        for start in (starts[unresolved] - edge_leads).tolist()
    ]
    columns = {
        "string": block["string"].take(suffixes),
        "start": cuts[suffixes] - np.append(max_leads[matched], edge_leads),
        "end": cuts[suffixes] - np.append(min_leads[matched], edge_leads) + min_bytes,
        "digest": pa.array([None] * len(matched) + digests, pa.binary()),
    }
    return pa.table(columns)


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent strings, capped at `width`."""
    prefixes = sliding_window_view(np.pad(data, (0, width + 1)), width + 1)[starts]
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, width] = True
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


def _find_duplicate_windows(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of the windows whose `digest` occurs more than once."""
    duplicates = stored(
        windows.groupBy("digest").count().where("count > 1").drop("count")
    )
    return windows.join(duplicates, "digest", "left_semi").selectExpr(
        "string", "start", f"start + {min_bytes} AS end"
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    def strip(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            (data, offsets), (row_ids, starts, ends) = flatten_bytes(
                batch["text"]
            ), _merge_spans(batch)
            span_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
            remaining_bytes = np.delete(
                data, concat_ranges(offsets[row_ids] + starts, ends - starts)
            )
            spans = pa.StructArray.from_arrays(
                [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    remaining_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
            yield pa.record_batch(columns)

    return map_batches(
        docs.drop("key", "salt"),
        strip,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )
