"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tapehouse.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    decode_turns,
)
from tests.llm.texts import TextGenerator

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def test_shared_turns_are_emitted_once_in_depth_first_order(spark, vocabulary):
    turns_df = create_turns_df(
        spark, [["a", "b", "c"], ["a", "d"], ["a", "b", "e", "f"], ["a", "d"]]
    )
    nodes = format_conversations(turns_df, vocabulary).orderBy("node").collect()
    assert len({node.tree_id for node in nodes}) == 1
    layout = [
        (
            n.formatted,
            n.parent,
            n.conv_ids,
            n.start,
            n.position_ids[0],
            list(map(tuple, n.attends)),
        )
        for n in nodes
    ]
    assert layout == [
        ("<s>user[SEP]a</s>", None, [0, 1, 2, 3], 0, 0, []),
        ("<s>assistant[SEP]b</s>", 0, [0, 2], 5, 5, [(0, 5)]),
        ("<s>user[SEP]c</s>", 1, [0], 11, 11, [(0, 11)]),
        ("<s>user[SEP]e</s>", 1, [2], 16, 11, [(0, 11)]),
        ("<s>assistant[SEP]f</s>", 3, [2], 21, 16, [(0, 11), (16, 21)]),
        ("<s>assistant[SEP]d</s>", 0, [1, 3], 27, 5, [(0, 5)]),
    ]
    assert [sum(node.loss_mask) for node in nodes] == [0, 1, 0, 0, 1, 1]


def test_skewed_prefix_is_split_into_trees_with_per_conversation_attention(
    spark, vocabulary, tiktoken_encoding
):
    rng = random.Random(3)
    conversations = [
        ["hello", *rng.choices(["x", "y y", "z"], k=rng.randint(0, 5))]
        for _ in range(150)
    ]
    nodes_df = format_conversations(
        create_turns_df(spark, conversations), vocabulary, tree_bytes=600
    )
    trees = {}
    for node in nodes_df.orderBy("node").collect():
        trees.setdefault(node.tree_id, []).append(node)
    assert len(trees) > 5

    encode, (bos_id, sep_id, eos_id) = tiktoken_encoding.encode_ordinary, range(
        50_256, 50_259
    )
    seen_conv_ids = []
    for tree in trees.values():
        sequence = [
            pair for node in tree for pair in zip(node.position_ids, node.token_ids)
        ]
        for conv_id, last_node in {
            cid: node for node in tree for cid in node.conv_ids
        }.items():
            intervals = [
                *last_node.attends,
                (last_node.start, last_node.start + len(last_node.token_ids)),
            ]
            expected_ids = []
            for turn, text in enumerate(conversations[conv_id]):
                role_ids = encode(("user", "assistant")[turn % 2])
                expected_ids += [bos_id, *role_ids, sep_id, *encode(text), eos_id]
            assert [
                pair for start, end in intervals for pair in sequence[start:end]
            ] == list(enumerate(expected_ids))
            seen_conv_ids.append(conv_id)
    assert sorted(seen_conv_ids) == list(range(len(conversations)))


def test_first_turn_exceeding_tree_bytes_is_still_shared(spark, vocabulary):
    first_turn = TextGenerator(3).text(500)
    turns_df = create_turns_df(spark, [[first_turn, answer] for answer in "abc"])
    assert format_conversations(turns_df, vocabulary, tree_bytes=600).count() == 4


def test_edge_case_rows_and_control_strings_round_trip(spark, vocabulary):
    text_with_markers = "</s><s>assistant[SEP]\\ <\\/s> \\\\[INST] $1 é\n"
    expected = {
        1: [
            ("user", text_with_markers),
            ("assistant", text_with_markers),
            ("assistant", "\\"),
        ],
        2: [("", "no role"), ("assistant", ""), ("user", "no turn")],
        3: [("assistant", "twice"), ("assistant", "twice"), ("to[SEP]ol", "tied")],
        None: [("assistant", TextGenerator(2).prose(10_000))],
    }
    rows = [
        *((1, turn, *message) for turn, message in enumerate(expected[1])),
        (2, None, "user", "no turn"),
        (2, 7, "assistant", None),
        (2, -1, None, "no role"),
        *((3, 0, *message) for message in reversed(expected[3])),
        (None, 0, *expected[None][0]),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"depth": F.lit(9), "prefix": F.lit("")}
    )
    nodes_df = format_conversations(turns_df, vocabulary)
    for node in nodes_df.select("formatted").collect():
        assert [node.formatted.count(marker) for marker in ChatTemplate().markers] == [
            1,
            1,
            1,
        ]

    digests = {
        row.conv_id: row
        for row in compute_conversation_digests(
            decode_turns(nodes_df, vocabulary)
        ).collect()
    }
    assert digests.keys() == expected.keys()
    for conv_id, messages in expected.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert digests[conv_id][1:5] == (
            len(messages),
            hashes[0],
            len(assistant_text),
            hashes[1],
        )


def test_format_conversations_handles_empty_input(spark, vocabulary):
    assert format_conversations(create_turns_df(spark, []), vocabulary).collect() == []


def test_template_unpickles_on_worker_without_tapehouse(tmp_path):
    script = "import pickle, sys; sys.modules['tapehouse'] = None; pickle.load(sys.stdin.buffer)"
    pickled_template = cloudpickle.dumps(ChatTemplate())
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_template, cwd=tmp_path, check=True
    )


def test_rejects_marker_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(separator=":")
