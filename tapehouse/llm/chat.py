"""Format conversations as prefix trees to deduplicate their shared leading turns.

Each tree is one training sequence with its turns in depth-first order. Position ids and attention
intervals make every conversation in the tree equivalent to a standalone sequence.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter, or_

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.functions.statistics import sum_or_zero
from tapehouse.llm.bpe import Encoder, Vocabulary, decode_tokens
from tapehouse.llm.tasks import broadcast_model, map_rows
from tapehouse.operators.joins import skew_aware_join
from tapehouse.operators.series import SlicedSeries

TREE_BYTES = 65_536

NODE_SCHEMA = """
    tree_id string, node int, parent int, depth int, conv_ids array<bigint>, formatted string,
    start bigint, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    attends array<struct<start: bigint, end: bigint>>
"""
# Sort conversations by this many turns before splitting a tree, to keep shared prefixes together.
_SORTED_TURNS = 16
_MARKERS_PER_TURN = 3
# Size overhead per conversation, counted even if it adds no turns, to bound the conv_ids arrays.
_MEMBER_BYTES = 16
_TIEBREAK_CHARACTERS = 24


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format ``<opening>role<separator>text<closing>``; each marker is one special token.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker and ``reserved`` string, so content cannot inject a turn boundary.
    """

    opening: str = "<s>"
    separator: str = "[SEP]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(control) < 2 or "\\" in control
            for control in self.markers + self.reserved
        ):
            raise ValueError(
                "A control string needs two or more characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.markers + self.reserved))
        backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        fully_escaped = F.regexp_replace(
            backslash_escaped, f"(?s)(?={control_pattern})(.)", r"$1\\"
        )
        has_control = reduce(or_, map(text.contains, self.markers + self.reserved))
        return F.when(has_control, fully_escaped).otherwise(backslash_escaped)

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """Merge ``(conv_id, turn, role, text)`` rows into prefix trees, returning one row per node.

    A tree's sequence is its ``token_ids`` concatenated in ``node`` order, and ``start`` is each
    node's offset in that sequence. A token attends to its ancestors, given as half-open intervals
    in ``attends``, and causally to its own node. ``conv_ids`` lists the conversations that share
    the node, and ``loss_mask`` selects the text of the trained roles.

    Conversations with the same first turn share a tree. If their later turns exceed
    ``tree_bytes``, they are split across several trees, each with a copy of the shared turns.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role, text prefix and then digest. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields no trees.
    """
    digest_df = _with_content_digest(turns)
    prefixes_df = _with_prefix_hashes(digest_df)
    assigned_df = skew_aware_join(
        prefixes_df, _assign_trees(prefixes_df, tree_bytes), ["conversation"]
    )
    nodes = assigned_df.groupBy("tree_id", "depth", "prefix", "content").agg(
        F.min("conversation").alias("conversation"),
        F.sort_array(F.collect_list("conversation"))["conv_id"].alias("conv_ids"),
    )
    # Trees are built from digests only; join each node's text back from one of its conversations.
    join_keys = ["conversation", "content"]
    texts_df = digest_df.select(*join_keys, "role", "text").dropDuplicates(join_keys)
    parent = F.col("prefix") - _turn_hash()
    escaped_cols = (
        template.escape(F.col(name)).alias(name) for name in ("role", "text")
    )
    partitioned_df = (
        nodes.join(texts_df, join_keys)
        .select("tree_id", "prefix", parent.alias("parent"), *escaped_cols, "conv_ids")
        .repartition("tree_id")
        .sortWithinPartitions("tree_id", "conv_ids")
    )
    encoder = broadcast_model(turns.sparkSession, Encoder(vocabulary))
    return map_rows(
        partitioned_df, partial(_flatten_trees, encoder, template), NODE_SCHEMA
    )


def _with_content_digest(turns: DataFrame) -> DataFrame:
    """Fill null roles and texts with empty strings, and add a digest of both as ``content``."""
    normalized_df = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    return normalized_df.withColumn(
        "content", F.unhex(F.md5(F.concat(F.md5("text"), "role")))
    )


def _turn_hash() -> Column:
    """Hash a turn's depth and content to 80 bits; the running sum identifies a prefix of turns."""
    high, low = (F.xxhash64(F.lit(salt), "depth", "content") for salt in (1, 2))
    return (high.cast("decimal(19,0)") * 65_536 + F.pmod(low, 65_536)).cast(
        "decimal(25,0)"
    )


def _with_prefix_hashes(df: DataFrame) -> DataFrame:
    """Compute each turn's depth and prefix hash, for conversations of any length."""
    size = F.octet_length("role") + F.octet_length("text") + _MARKERS_PER_TURN
    sort_key = F.struct(
        F.col("turn").isNull(),
        "turn",
        "role",
        F.left("text", F.lit(_TIEBREAK_CHARACTERS)),
    )
    metadata_df = df.select(
        "conversation", sort_key.alias("place"), "content", size.alias("size")
    )
    turn_series = SlicedSeries(
        metadata_df, ["conversation"], ["place", "content"], drop=["place"]
    )
    depths_df = turn_series.running_sums(depth=F.lit(1))
    return SlicedSeries(depths_df, ["conversation"], ["depth"]).running_sums(
        prefix=_turn_hash()
    )


def _assign_trees(prefixes_df: DataFrame, tree_bytes: int) -> DataFrame:
    leading_turn = F.when(F.col("depth") <= _SORTED_TURNS, F.struct("depth", "prefix"))
    conversations_df = prefixes_df.groupBy("conversation").agg(
        F.sort_array(F.collect_list(leading_turn))["prefix"].alias("path"),
        (sum_or_zero("size", where=F.col("depth") > 1) + _MEMBER_BYTES).alias("size"),
    )
    with_root_df = conversations_df.withColumn("root", F.col("path")[0])
    offsets_df = SlicedSeries(
        with_root_df, ["root"], ["path", "conversation"]
    ).running_sums(end=F.col("size"))
    tree_index = F.floor((F.col("end") - F.col("size")) / tree_bytes)
    root_hash = F.md5(F.col("root").cast("string"))
    return offsets_df.select(
        "conversation", F.concat_ws("-", root_hash, tree_index).alias("tree_id")
    )


def _flatten_trees(
    encoder: Broadcast, template: ChatTemplate, nodes: Iterator[tuple]
) -> Iterator[tuple]:
    for tree_id, tree_nodes in groupby(nodes, itemgetter(0)):
        children: dict[int, list[tuple]] = {}
        for _, prefix, parent, *turn in tree_nodes:
            children.setdefault(parent, []).append((prefix, *turn))
        for row in _traverse_tree(children, encoder.value, template):
            yield tree_id, *row


def _traverse_tree(
    children: dict, encoder: Encoder, template: ChatTemplate
) -> Iterator[tuple]:
    """Yield a tree's nodes depth-first. The root's parent is the empty prefix, with hash 0."""
    node = start = 0
    stack = [(root, None, 0, []) for root in children[0]]
    while stack:
        (prefix, role, text, conv_ids), parent, depth, intervals = stack.pop()
        ids, mask = _tokenize_turn(role, text, encoder, template)
        positions = sum(end - begin for begin, end in intervals) + np.arange(
            len(ids), dtype="i4"
        )
        formatted = (
            f"{template.opening}{role}{template.separator}{text}{template.closing}"
        )
        yield node, parent, depth, conv_ids, formatted, start, ids, positions, mask, intervals
        child_intervals = _append_interval(intervals, start, start + len(ids))
        stack += [
            (child, node, depth + 1, child_intervals)
            for child in children.get(prefix, [])[::-1]
        ]
        node, start = node + 1, start + len(ids)


def _tokenize_turn(
    role: str, text: str, encoder: Encoder, template: ChatTemplate
) -> tuple[np.ndarray, np.ndarray]:
    opening_id, separator_id, closing_id = len(encoder.vocabulary.tokens) + np.arange(3)
    header = [opening_id, *encoder.encode(role), separator_id]
    ids = np.concatenate([header, encoder.encode(text), [closing_id]]).astype(np.int32)
    mask = np.zeros(len(ids), bool)
    mask[len(header) : -1] = role in template.trained_roles
    return ids, mask


def _append_interval(
    intervals: list[tuple[int, int]], start: int, end: int
) -> list[tuple[int, int]]:
    if intervals and intervals[-1][1] == start:
        return [*intervals[:-1], (intervals[-1][0], end)]
    return [*intervals, (start, end)]


def decode_turns(
    nodes: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each conversation's turns from the token ids and masks of `format_conversations`.

    Returns ``conv_id``, ``depth``, ``role``, ``text``, the unescaped ``loss_text`` selected by the
    loss mask, and the length of the formatted turn.
    """
    loss_token_ids = F.filter("token_ids", lambda _, index: F.col("loss_mask")[index])
    decoded_df = nodes.select(
        "conv_ids",
        "depth",
        decode_tokens(F.col("token_ids"), vocabulary, template.markers)
        .cast("string")
        .alias("turn"),
        decode_tokens(loss_token_ids, vocabulary).cast("string").alias("trained"),
    )
    turn_pattern = "(?s)^{}(.*?){}(.*){}\\z".format(*map(re.escape, template.markers))
    return decoded_df.select(
        F.explode("conv_ids").alias("conv_id"),
        "depth",
        template.unescape(F.regexp_extract("turn", turn_pattern, 1)).alias("role"),
        template.unescape(F.regexp_extract("turn", turn_pattern, 2)).alias("text"),
        template.unescape(F.col("trained")).alias("loss_text"),
        F.length("turn").alias("formatted_chars"),
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Compute per-conversation digests of `decode_turns` output, to validate against the source.

    ``turns_sha256`` hashes each role and text followed by a newline, and ``loss_sha256`` hashes the
    text selected by the loss mask. Turns are hashed incrementally, never collected in memory.
    """
    sorted_df = turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return map_rows(
        sorted_df.select("conv_id", "role", "text", "loss_text", "formatted_chars"),
        _digest_conversations,
        """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
        loss_sha256 string, formatted_chars bigint""",
    )


def _digest_conversations(turns: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conversation in groupby(turns, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, role, text, loss_text, length in conversation:
            turns_hash.update(f"{role}\n{text}\n".encode())
            loss_hash.update(loss_text.encode())
            n_turns += 1
            loss_chars += len(loss_text)
            formatted_chars += length
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
