"""Pack conversations into prefix trees so that shared leading turns are emitted only once.

Conversations are sorted by their turn hashes, which gives a depth-first traversal of the global prefix tree. Range
partitioning splits that order evenly, so a system prompt shared by most conversations does not cause skew. Each task
packs its partition into trees of bounded size.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. The two special tokens use the first two IDs after the
tokenizer's vocabulary, and `<|` is escaped in roles and text, so content cannot inject a turn into either the token
IDs or the decoded text.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, islice, takewhile
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.llm.arrays import slice_batches
from erario.llm.tokens import (
    BYTE_BPE,
    ByteTokenizer,
    broadcast_vocabulary,
    byte_tokenizer,
)
from erario.session import shuffle_partitions
from erario.workers import Batches, map_batches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"
MAX_TREE_TOKENS = 16_384

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<start int, end int, parent int, attends array<struct<start int, end int>>>>,
    conversations array<struct<conv_id long, last_node int>>"""
CONVERSATION_SCHEMA = "conv_id long, formatted string, turns array<struct<role string, text string>>, loss_text string"

_TURNS_PER_SLICE, _TREES_PER_BATCH = 2048, 128
_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape special tokens by adding a backslash wherever `<` and `|` are separated by zero or more backslashes."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_prefix_trees(
    turns: DataFrame,
    max_tokens: int = MAX_TREE_TOKENS,
    train_on_eot: bool = False,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build prefix trees from rows of `conv_id`, `turn`, `role` and `text`, returning one row per tree.

    - `input_ids`: the tokenized turns in depth-first order, with shared turns deduplicated.
    - `position_ids`: each token's position within the conversations that contain it.
    - `loss_weights`: the number of conversations sharing the token, for assistant text and, with `train_on_eot`, its
      end-of-turn token; 0 elsewhere.
    - `nodes`: each turn's token span, parent index (-1 for the root) and ancestor token spans. A token attends to
      the ancestor spans and causally within its own node.
    - `conversations`: the last node of each conversation.

    Each conversation is one training example and is never split: if it exceeds `max_tokens`, it gets its own tree. A
    null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows become repeated turns, and rows with a null `conv_id` form a single conversation.
    """
    vocab_broadcast = broadcast_vocabulary(turns.sparkSession, tokenizer_path, BYTE_BPE)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_tree_batches(batches: Batches) -> Batches:
        conversations = _tokenize_conversations(
            batches, byte_tokenizer(vocab_broadcast.value), train_on_eot
        )
        for trees in batched(_build_trees(conversations, max_tokens), _TREES_PER_BATCH):
            yield pa.RecordBatch.from_pylist([tree.as_row() for tree in trees], schema)

    message_sql = "struct(coalesce(string(role), '') AS role, coalesce(string(text), '') AS text) AS said"
    sorted_turns = expr(
        f"sort_array(collect_list(struct(turn IS NULL, turn, {message_sql}))).said AS turns"
    )
    conversations_df = turns.groupBy(col("conv_id").cast("long").alias("conv_id")).agg(
        sorted_turns
    )
    hashed_df = conversations_df.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn))
    )
    partitioned_df = hashed_df.repartitionByRange(
        shuffle_partitions(turns), "path", "conv_id"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("path", "conv_id").drop("path"),
        build_tree_batches,
        TREE_SCHEMA,
    )


def read_conversations(
    trees: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last token attends to.

    Returns the `formatted` text, the parsed `turns`, and `loss_text`, the text that contributes to the loss.
    """
    vocab_broadcast = broadcast_vocabulary(trees.sparkSession, tokenizer_path, BYTE_BPE)
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_tree_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "input_ids"):
            tokenizer = byte_tokenizer(vocab_broadcast.value)
            rows = [
                row
                for tree in batch.to_struct_array()
                for row in _read_tree(tree, tokenizer)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        trees.select("input_ids", "loss_weights", "nodes", "conversations"),
        decode_tree_batches,
        CONVERSATION_SCHEMA,
    )


@dataclass
class _Turn:
    said: dict[str, str]
    ids: np.ndarray
    learned: slice


@dataclass
class _Node:
    turn: _Turn
    number: int
    parent: "_Node | None"
    start: int
    position: int
    attends: list[tuple[int, int]]
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def seen_by_children(self) -> list[tuple[int, int]]:
        if self.attends and self.attends[-1][1] == self.start:
            return [*self.attends[:-1], (self.attends[-1][0], self.end)]
        return [*self.attends, (self.start, self.end)]


@dataclass
class _Tree:
    """A prefix tree built in depth-first order, so a new conversation can only share turns with the current `path`."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    ends: list[tuple[int | None, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        return sum(
            takewhile(
                bool,
                (node.turn.said == turn.said for node, turn in zip(self.path, turns)),
            )
        )

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            position = parent.position + len(parent.turn.ids) if parent else 0
            attention_spans = parent.seen_by_children() if parent else []
            self.path.append(
                _Node(
                    turn, len(self.nodes), parent, self.size, position, attention_spans
                )
            )
            self.nodes.append(self.path[-1])
        for node in self.path:
            node.conversations += 1
        self.ends.append((conv_id, self.path[-1].number))

    def as_row(self) -> dict:
        ids, positions, weights = np.zeros((3, self.size), np.int32)
        for node in self.nodes:
            span = slice(node.start, node.end)
            ids[span], positions[span] = node.turn.ids, node.position + np.arange(
                len(node.turn.ids)
            )
            weights[span][node.turn.learned] = node.conversations
        return {
            "input_ids": ids,
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [
                (n.start, n.end, n.parent.number if n.parent else -1, n.attends)
                for n in self.nodes
            ],
            "conversations": self.ends,
        }


def _tokenize_conversations(
    batches: Batches, tokenizer: ByteTokenizer, train_on_eot: bool
) -> Iterator[tuple[int | None, list[_Turn]]]:
    for batch in slice_batches(batches, "turns", _TURNS_PER_SLICE):
        messages = batch["turns"].flatten().to_pylist()
        parts = [
            part
            for message in messages
            for part in (quote(message["role"]) + "\n", escape(message["text"]))
        ]
        ids, offsets = tokenizer.encode(pa.array([*parts, "\n"]))
        *encoded, newline_ids = np.split(ids, offsets[1:-1])
        turns = []
        for message, role_ids, text_ids in zip(messages, encoded[::2], encoded[1::2]):
            num_loss_tokens = (
                len(text_ids) + train_on_eot if message["role"] == LOSS_ROLE else 0
            )
            token_ids = np.concatenate(
                [
                    [tokenizer.size],
                    role_ids,
                    text_ids,
                    [tokenizer.size + 1],
                    newline_ids,
                ],
                dtype=np.int32,
            )
            turns.append(
                _Turn(
                    message,
                    token_ids,
                    slice(1 + len(role_ids), 1 + len(role_ids) + num_loss_tokens),
                )
            )
        turn_iter = iter(turns)
        for conv_id, num_turns in zip(
            batch["conv_id"].to_pylist(), batch["turns"].value_lengths().to_pylist()
        ):
            yield conv_id, list(islice(turn_iter, num_turns))


def _build_trees(
    conversations: Iterable[tuple[int | None, list[_Turn]]], max_tokens: int
) -> Iterator[_Tree]:
    """Pack sorted conversations into trees, starting a new tree when the first turn changes or the tree is full.

    `max_tokens` caps both the token count and the conversation count, since duplicate conversations add no tokens.
    """
    tree = _Tree()
    for conv_id, turns in conversations:
        prefix_length = tree.shared_turns(turns)
        new_size = tree.size + sum(len(turn.ids) for turn in turns[prefix_length:])
        if tree.ends and (
            not prefix_length or max(new_size, len(tree.ends) + 1) > max_tokens
        ):
            yield tree
            tree = _Tree()
        tree.add(conv_id, turns)
    if tree.ends:
        yield tree


def _read_tree(tree: pa.StructScalar, tokenizer: ByteTokenizer) -> Iterator[dict]:
    ids = tree["input_ids"].values.to_numpy()
    weights = tree["loss_weights"].values.to_numpy()
    for conversation in tree["conversations"].as_py():
        last_node = tree["nodes"][conversation["last_node"]].as_py()
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in [*last_node["attends"], last_node]
            ]
        )
        formatted, loss_indices = (
            _decode_tokens(ids[indices], tokenizer),
            indices[weights[indices] > 0],
        )
        responses = np.split(
            ids[loss_indices], np.flatnonzero(np.diff(loss_indices) > 1) + 1
        )
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": [
                (unquote(role), unescape(text))
                for role, text in _TURN.findall(formatted)
            ],
            "loss_text": "".join(
                unescape(_decode_tokens(response, tokenizer)) for response in responses
            ),
        }


def _decode_tokens(ids: np.ndarray, tokenizer: ByteTokenizer) -> str:
    leading_ids, *chunks = np.split(ids, np.flatnonzero(ids >= tokenizer.size))
    decoded = (
        (TURN_START, TURN_END)[chunk[0] - tokenizer.size] + tokenizer.decode(chunk[1:])
        for chunk in chunks
    )
    return tokenizer.decode(leading_ids) + "".join(decoded)
