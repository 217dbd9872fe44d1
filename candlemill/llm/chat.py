"""Pack conversations into prefix trees so that shared leading turns are stored once.

A turn is formatted as ``<turn>role<text>text</turn>`` followed by a newline. To prevent turn injection, roles
and texts are escaped: backslashes are doubled, and a backslash is inserted after the ``<`` of each control string.

Sorting conversations by their turns yields the leaves of the prefix tree in depth-first order. Range
partitioning avoids skew even when most conversations share a first turn, and each task builds trees from its
partition in one pass. A conversation with a unique first turn forms its own tree. These are identified by
hashing first turns and skip the sort, so their text is shuffled only once, to group the turns.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    explode,
    isnull,
    rank,
    sort_array,
    struct,
    xxhash64,
)

from candlemill.llm.batches import Batches, map_batches, to_batches
from candlemill.llm.frames import store
from candlemill.llm.tokens import Encoder, broadcast_vocabulary, worker_encoder
from candlemill.llm.words import decode
from candlemill.operators.skew import skew_join

OPEN_TURN, OPEN_TEXT, CLOSE_TURN = CONTROL_STRINGS = ("<turn>", "<text>", "</turn>")

_ESCAPE_PATTERN = re.compile(
    r"\\|<(?=" + "|".join(control[1:] for control in CONTROL_STRINGS) + ")"
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{OPEN_TURN}(.*?){OPEN_TEXT}(.*?){CLOSE_TURN}\n", re.DOTALL)
_ROWS_PER_BATCH = 64

_INTERVAL_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_NODE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "ancestors": pa.list_(_INTERVAL_TYPE),
        "n_conversations": pa.int32(),
    }
)
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_ids": pa.list_(pa.int64()),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def build_prefix_trees(
    turns: DataFrame,
    vocabulary_path: str | None = None,
    learned_role: str = "assistant",
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build prefix trees, one per row, from ``turns`` with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids`` holds the tree's turns in depth-first order. ``position_ids`` gives each token's position in its
    conversation, and ``loss_mask`` covers only the text of ``learned_role`` turns. Each entry in ``nodes`` is a turn
    shared by ``n_conversations``: its tokens from ``start`` to ``end`` attend causally to each other and to the
    intervals in ``ancestors``. ``conversations`` maps each conversation to its ``last_node``.

    When a tree would exceed ``max_tokens`` or ``max_conversations``, or cross a partition boundary, a new tree is
    started and repeats the shared turns. Conversations are never split: one longer than ``max_tokens`` gets its own
    tree and, like a document, must fit in task memory.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation.
    """
    vocabulary = broadcast_vocabulary(turns.sparkSession, vocabulary_path)

    def build_tree_rows(batches: Batches) -> Iterator[tuple]:
        tree = _PrefixTree(learned_role)
        for conv_id, conv_turns in _tokenize_conversations(
            batches, worker_encoder(vocabulary.value, True)
        ):
            n_shared = tree.shared_turns(conv_turns)
            n_tokens = tree.n_tokens + sum(
                len(turn.ids) for turn in conv_turns[n_shared:]
            )
            fits = (
                n_shared
                and n_tokens <= max_tokens
                and len(tree.conversations) < max_conversations
            )
            if tree.conversations and not fits:
                yield tree.row()
                tree = _PrefixTree(learned_role)
            tree.add(conv_id, conv_turns)
        if tree.conversations:
            yield tree.row()

    conversations = _sort_depth_first(turns).selectExpr(
        "key.conv_id", "turns.role AS roles", "turns.text AS texts"
    )
    return map_batches(
        conversations,
        lambda batches: to_batches(
            build_tree_rows(batches), _TREE_SCHEMA, _ROWS_PER_BATCH
        ),
        _TREE_SCHEMA,
    )


def read_conversations(
    trees: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, ``formatted`` (the decoded tokens), ``turns`` (parsed from ``formatted``) and
    ``loss_text`` (the unescaped text covered by the loss mask).
    """
    vocabulary = broadcast_vocabulary(trees.sparkSession, vocabulary_path)

    def decode_paths(batches: Batches) -> Iterator[tuple]:
        encoder = worker_encoder(vocabulary.value, True)
        for batch in batches:
            for ids, mask, nodes, conversations in zip(*batch.columns):
                ids = ids.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                conv_ids_by_last_node = {}
                for conversation in conversations.as_py():
                    conv_ids_by_last_node.setdefault(
                        conversation["last_node"], []
                    ).append(conversation["conv_id"])
                for last_node, conv_ids in conv_ids_by_last_node.items():
                    node = nodes[last_node].as_py()
                    intervals = [*node["ancestors"], node]
                    indices = np.concatenate(
                        [
                            np.arange(interval["start"], interval["end"])
                            for interval in intervals
                        ]
                    )
                    formatted = encoder.decode(ids[indices])
                    parsed = [
                        (unescape(role), unescape(text))
                        for role, text in _TURN_PATTERN.findall(formatted)
                    ]
                    yield conv_ids, formatted, parsed, unescape(
                        encoder.decode(ids[indices[mask[indices]]])
                    )

    input_df = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    paths = map_batches(
        input_df,
        lambda batches: to_batches(
            decode_paths(batches), _CONVERSATION_SCHEMA, _ROWS_PER_BATCH
        ),
        _CONVERSATION_SCHEMA,
    )
    return paths.select(
        explode("conv_ids").alias("conv_id"), "formatted", "turns", "loss_text"
    )


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    """Return each conversation's ``key`` and ordered ``turns``, sorted so that those sharing a prefix are adjacent."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    shared_prefix_keys = store(_find_shared_prefix_keys(keyed_turns), "common-openings")
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    ).alias("turns")
    unique_df, shared_df = (
        keyed_turns.join(shared_prefix_keys, "key", how)
        .groupBy("key")
        .agg(sorted_turns)
        for how in ("anti", "semi")
    )
    paths = shared_df.selectExpr(
        "*", "transform(turns, turn -> xxhash64(turn.role, turn.text)) AS path"
    )
    return unique_df.unionByName(
        paths.repartitionByRange("path", "key")
        .sortWithinPartitions("path", "key")
        .drop("path")
    )


def _find_shared_prefix_keys(turns: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation whose first turn (ties included) occurs more than once as a first turn."""
    turn_hashes = turns.select("key", "turn", xxhash64("role", "text").alias("said"))
    turn_rank = rank().over(Window.partitionBy("key").orderBy(asc_nulls_last("turn")))
    first_turns = (
        turn_hashes.withColumn("place", turn_rank)
        .filter("place = 1")
        .select("key", "said")
    )
    duplicate_hashes = first_turns.groupBy("said").count().filter("count > 1")
    return skew_join(first_turns, duplicate_hashes, ["said"], "left_semi").select("key")


@dataclass(frozen=True)
class _Turn:
    """A turn's ``(role, text)`` pair, the token ids of the formatted turn, and the slice of ids covering the text."""

    said: tuple[str, str]
    ids: np.ndarray
    text: slice


def _tokenize_conversations(
    batches: Batches, encoder: Encoder
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize markers and text separately, so that the loss mask aligns exactly with the text boundaries."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            conv_ids, roles, texts = batch.slice(offset, _ROWS_PER_BATCH).columns
            messages = list(zip(decode(roles.flatten()), decode(texts.flatten())))
            segments = [
                (
                    f"{OPEN_TURN}{escape(role)}{OPEN_TEXT}",
                    escape(text),
                    f"{CLOSE_TURN}\n",
                )
                for role, text in messages
            ]
            ids, bounds = encoder.encode(
                pa.array(
                    [segment for turn in segments for segment in turn],
                    pa.large_string(),
                )
            )
            starts = bounds[:-1:3]
            text_slices = map(slice, bounds[1::3] - starts, bounds[2::3] - starts)
            turns = map(_Turn, messages, np.split(ids, starts[1:]), text_slices)
            for conv_id, n_turns in zip(
                conv_ids.to_pylist(), pc.list_value_length(roles).to_pylist()
            ):
                yield conv_id, list(islice(turns, n_turns))


class _PrefixTree:
    """A prefix tree built in depth-first order, so each conversation is only compared with the previous one."""

    def __init__(self, learned_role: str) -> None:
        self.learned_role, self.n_tokens = learned_role, 0
        self.turns = []
        self.nodes = []
        self.conversations = []
        self.path = []

    def shared_turns(self, turns: Iterable[_Turn]) -> int:
        matches = [
            self.turns[node].said == turn.said for node, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)

    def add(self, conv_id: int | None, turns: list[_Turn]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.ids)
            self.nodes.append(
                {
                    "start": start,
                    "end": self.n_tokens,
                    "ancestors": self._seen(),
                    "n_conversations": 0,
                }
            )
            self.path.append(len(self.turns))
            self.turns.append(turn)
        for node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def row(self) -> tuple:
        positions = np.arange(self.n_tokens, dtype=np.int32)
        mask = np.zeros(self.n_tokens, bool)
        for node, turn in zip(self.nodes, self.turns):
            span = slice(node["start"], node["end"])
            positions[span] += (
                sum(end - start for start, end in node["ancestors"]) - node["start"]
            )
            mask[span][turn.text] = turn.said[0] == self.learned_role
        ids = np.concatenate([turn.ids for turn in self.turns]).astype(np.int32)
        return ids, positions, mask, self.nodes, self.conversations

    def _seen(self) -> list[tuple[int, int]]:
        """Return the token intervals of the current path, merging adjacent intervals."""
        if not self.path:
            return []
        last = self.nodes[self.path[-1]]
        ancestors = last["ancestors"]
        if ancestors and ancestors[-1][1] == last["start"]:
            return [*ancestors[:-1], (ancestors[-1][0], last["end"])]
        return [*ancestors, (last["start"], last["end"])]
