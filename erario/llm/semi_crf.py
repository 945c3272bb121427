"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the tokens of `span_features`.

A labelling splits a text into segments: entities of bounded length and single non-entity tokens. Its score is the sum
of each entity's feature weights, plus a transition weight for each pair of adjacent entities. Non-entity tokens are the
baseline and score 0. Boundaries and entity kinds are decoded jointly, by dynamic programming over segment ends.

Every span of every text is a candidate. A span's opening and closing weights, plus the maximum weight of each
whole-span template, give an upper bound on its score. A span whose bound does not beat the baseline cannot be in the
best labelling, so it is pruned before its whole-span features are computed.
"""

import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from erario.llm.span_features import (
    CLOSING,
    FEATURE_BITS,
    MAX_TOKENS,
    OPENING,
    WHOLE,
    Tokens,
)

_LOG_ZERO = np.float32(-1e4)
_BATCH, _STEP, _NEGLIGIBLE = 64, 0.9, 1e-4

# Minimum number of occurrences in the training examples for a word to enter the vocabulary.
_KNOWN_WORD = 12
# Whole-span weights are clipped to this value during training, to keep the score upper bound tight.
_WHOLE_CEILING = 0.2
# Added to the score of every incorrect span during training, so that uncertain spans end up below the baseline.
_MARGIN = 3.0
# Tolerance for float32 rounding error in the score upper bound.
_ROUNDING = 0.01
_START_BATCH_SIZE = 2048


class Span(NamedTuple):
    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class CandidateSpans(NamedTuple):
    """All spans in a batch of texts, each with its text index, token range, character range and template features."""

    owners: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF model. `weights` is indexed by template, hash bucket and entity kind."""

    kinds: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 4) -> "SemiCrf":
        """Maximise the conditional likelihood with AdaGrad. Spans that are not candidates count as non-entities."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("The examples have no labelled span")
        hashes = Tokens(
            pa.array([text for text, _ in examples]), np.empty(0, np.uint64)
        ).hashes
        words, counts = np.unique(hashes, return_counts=True)
        shapes = (WHOLE.stop, 1 << FEATURE_BITS, len(kinds)), (len(kinds), len(kinds))
        model = cls(
            kinds,
            words[counts >= _KNOWN_WORD],
            *(np.zeros(shape, np.float32) for shape in shapes),
        )

        by_length = sorted(
            (example for example in examples if example[0].strip()),
            key=lambda x: len(x[0]) // 100,
        )
        batches = [model._with_answers(batch) for batch in batched(by_length, _BATCH)]
        if skipped := sum(len(set(spans)) for _, spans in examples) - sum(
            int(targets.sum()) for _, targets in batches
        ):
            warnings.warn(
                f"{skipped} labelled spans are not learned: a span is up to {MAX_TOKENS} whole tokens of a line"
            )
        weights = model.weights.ravel()
        row_offsets = np.arange(WHOLE.stop)[:, None] << FEATURE_BITS
        weight_accumulator = np.ones_like(weights)
        transition_accumulator = np.ones_like(model.transitions)
        for candidates, targets in batches * epochs:
            span_grad, transition_grad = model._gradient(candidates, targets, _MARGIN)
            spans, labels = np.nonzero(np.abs(span_grad) > _NEGLIGIBLE)
            indices, inverse = np.unique(
                (row_offsets + candidates.features[:, spans]) * len(kinds) + labels,
                return_inverse=True,
            )
            weight_grad = np.bincount(
                inverse.ravel(), np.tile(span_grad[spans, labels], len(row_offsets))
            )
            _adagrad_step(weights, weight_accumulator, indices, weight_grad)
            _adagrad_step(
                model.transitions, transition_accumulator, ..., transition_grad
            )
            whole_span_indices = indices[indices >= model.weights[: WHOLE.start].size]
            weights[whole_span_indices] = np.minimum(
                weights[whole_span_indices], _WHOLE_CEILING
            )
        return model

    def decode(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each entity in the highest-scoring labelling of each full text.

        Ties are broken on the last entity: earliest end, then earliest start, then kind in alphabetical order. Having
        no entity takes precedence over having one.
        """
        tokens = Tokens(texts, self.vocabulary)
        segments_by_text = defaultdict(list)
        for firsts, lasts, scores in self._contenders(tokens):
            spans, labels = np.nonzero(scores + self._best_neighbours > 0)
            firsts, lasts = firsts[spans], lasts[spans]
            segments = zip(
                (lasts + 1).tolist(),
                firsts.tolist(),
                labels.tolist(),
                scores[spans, labels].tolist(),
            )
            for text_index, segment in zip(
                tokens.locate(firsts, lasts)[0].tolist(), segments
            ):
                segments_by_text[text_index].append(segment)
        for text_index, segments in segments_by_text.items():
            for first, end, label in self._best_path(sorted(segments)):
                yield text_index, Span(
                    self.kinds[label], *map(int, tokens.locate(first, end - 1)[1:])
                )

    def candidates(self, texts: pa.Array) -> CandidateSpans:
        tokens = Tokens(texts, self.vocabulary)
        firsts, lasts = tokens.spans_from(tokens.real)
        text_indices, starts, ends = tokens.locate(firsts, lasts)
        positions = firsts - firsts[text_indices.searchsorted(text_indices)]
        features = tokens.features(firsts, lasts)
        span_fields = np.array(
            [text_indices, positions, lasts - firsts + 1, starts, ends], np.int32
        )
        return CandidateSpans(*span_fields, features.astype(np.uint16))

    def scores(self, buckets: np.ndarray, templates: slice = slice(None)) -> np.ndarray:
        """Sum the weights of the given hash buckets over `templates`, for each span and entity kind."""
        total = np.zeros((buckets.shape[1], len(self.kinds)), np.float32)
        for weights, template_buckets in zip(
            self.weights[templates], buckets, strict=True
        ):
            total += weights.take(template_buckets, axis=0)
        return total

    def _contenders(
        self, tokens: Tokens
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (first tokens, last tokens, scores) for the spans that survive upper-bound pruning."""
        opening = self.scores(tokens.opening, OPENING)
        closing = self.scores(tokens.closing, CLOSING)
        best_closing, window = closing + self._slack, 1
        while window < MAX_TOKENS:
            best_closing = np.maximum(best_closing[:-window], best_closing[window:])
            window = 2 * window
        viable_starts = np.unique(
            np.flatnonzero(opening[: len(best_closing)] + best_closing > 0)
            // len(self.kinds)
        )
        start_tokens = viable_starts[tokens.shape[viable_starts] > 0]
        for offset in range(0, len(start_tokens), _START_BATCH_SIZE):
            firsts, lasts = tokens.spans_from(
                start_tokens[offset : offset + _START_BATCH_SIZE]
            )
            boundary_scores = opening[firsts] + closing[lasts]
            if (is_viable := (boundary_scores + self._slack > 0).any(axis=1)).any():
                firsts = firsts[is_viable]
                lasts = lasts[is_viable]
                yield firsts, lasts, boundary_scores[is_viable] + self.scores(
                    tokens.whole(firsts, lasts), WHOLE
                )

    @cached_property
    def _best_neighbours(self) -> np.ndarray:
        """The maximum transition score an entity can gain from adjacent entities, per kind."""
        return self.transitions.max(axis=0, initial=0) + self.transitions.max(
            axis=1, initial=0
        )

    @cached_property
    def _slack(self) -> np.ndarray:
        """An upper bound on what a span can score beyond its opening and closing features, per kind."""
        return (
            self.weights[WHOLE].max(axis=1).sum(axis=0)
            + self._best_neighbours
            + np.float32(_ROUNDING)
        )

    def _best_path(
        self, segments: list[tuple[int, int, int, float]]
    ) -> Iterator[tuple[int, int, int]]:
        """Run Viterbi over segments sorted by end position. A path is (score, last segment, previous path)."""
        paths_by_end = defaultdict(list)
        best_before = {}
        best = (0.0, None, None)
        starts = sorted({first for _, first, _, _ in segments}, reverse=True)
        for end, first, label, score in segments:
            while starts and starts[-1] <= end:
                best_before[starts.pop()] = best
            adjacent = (
                (path[0] + float(self.transitions[path[1][2], label]), path)
                for path in paths_by_end[first]
            )
            total, previous = max(
                (best_before[first][0], best_before[first]),
                *adjacent,
                (-np.inf, None),
                key=_score,
            )
            paths_by_end[end].append((total + score, (first, end, label), previous))
            best = max(best, paths_by_end[end][-1], key=_score)
        while best[1]:
            yield best[1]
            best = best[2]

    def _with_answers(
        self, examples: Sequence[Example]
    ) -> tuple[CandidateSpans, np.ndarray]:
        """Return a batch's candidate spans and a (candidate, kind) target matrix with 1 for each labelled entity."""
        candidates = self.candidates(pa.array([text for text, _ in examples]))
        targets = np.zeros((len(candidates.owners), len(self.kinds)), np.int8)
        for text_index, (_, spans) in enumerate(examples):
            for kind, start, end in spans:
                is_match = (
                    (candidates.owners == text_index)
                    & (candidates.starts == start)
                    & (candidates.ends == end)
                )
                targets[is_match, self.kinds.index(kind)] = 1
        return candidates, targets

    def _gradient(
        self, candidates: CandidateSpans, targets: np.ndarray, margin: float = 0
    ) -> tuple[np.ndarray, ...]:
        """Return observed minus expected counts for each candidate and transition. Label 0 is the non-entity label."""
        text_indices = candidates.owners
        firsts = candidates.firsts
        lengths = candidates.lengths
        scores = self.scores(candidates.features) + np.float32(margin) * (1 - targets)
        transitions = np.pad(self.transitions, (1, 0))
        lattice = np.full(
            (firsts.max() + 1, MAX_TOKENS, text_indices.max() + 1, len(transitions)),
            _LOG_ZERO,
        )
        lattice[:, 0, :, 0], lattice[firsts, lengths - 1, text_indices, 1:] = 0, scores
        alpha_end, alpha_start, beta_start, beta_end = _forward_backward(
            lattice, transitions
        )

        log_z = beta_end[0, :, 0]
        span_log_probs = (
            alpha_start[firsts, text_indices, 1:]
            + scores
            + beta_end[firsts + lengths, text_indices, 1:]
            - log_z[text_indices, None]
        )
        transition_log_probs = (
            alpha_end[:-1, :, 1:, None]
            + self.transitions
            + beta_start[:, :, None, 1:]
            - log_z[:, None, None]
        )
        gold_starts, gold_ends = np.zeros((2, *alpha_end[:, :, 1:].shape), np.float32)
        gold = np.flatnonzero(targets.any(axis=1))
        gold_starts[firsts[gold], text_indices[gold]] = gold_ends[
            firsts[gold] + lengths[gold], text_indices[gold]
        ] = targets[gold]
        return targets - np.exp(span_log_probs), np.einsum(
            "tpi,tpj->ij", gold_ends, gold_starts
        ) - np.exp(transition_log_probs).sum(axis=(0, 1))


def _forward_backward(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run forward-backward in log space over a score lattice indexed by first token, length, text and label.

    Results are indexed by token boundary, text and label. The alphas sum the labellings up to a boundary and the betas
    those after it. `*_end` uses the label of the segment ending there, and `*_start` that of the one starting there.
    """
    n_tokens, max_length, *other_dims = lattice.shape
    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, n_tokens + 1, *other_dims), _LOG_ZERO
    )
    alpha_end[0, :, 0] = beta_end[n_tokens] = 0
    for t in range(n_tokens):
        alpha_start[t] = _logsumexp(
            alpha_end[t].T[:, :, None] + transitions[:, None, :]
        )
        lookback = np.arange(min(t + 1, max_length))
        alpha_end[t + 1] = _logsumexp(
            alpha_start[t - lookback] + lattice[t - lookback, lookback]
        )
    for t in reversed(range(n_tokens)):
        lookahead = min(n_tokens - t, max_length)
        beta_start[t] = _logsumexp(
            lattice[t, :lookahead] + beta_end[t + 1 : t + 1 + lookahead]
        )
        beta_end[t] = _logsumexp(
            beta_start[t].T[:, :, None] + transitions.T[:, None, :]
        )
    return alpha_end, alpha_start, beta_start[:-1], beta_end


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    maximum = log_values.max(axis=0)
    return maximum + np.log(np.exp(np.maximum(log_values - maximum, -60)).sum(axis=0))


def _adagrad_step(
    parameters: np.ndarray, accumulator: np.ndarray, indices, gradient: np.ndarray
) -> None:
    accumulator[indices] += gradient**2
    parameters[indices] += _STEP * gradient / np.sqrt(accumulator[indices])


def _score(path: tuple) -> float:
    return path[0]
