"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import hypothesis
import pytest
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.chat import (
    CONTROL_STRINGS,
    build_prefix_trees,
    escape,
    read_conversations,
    unescape,
)
from tests.llm.corpus import (
    collect_by_id,
    collect_dicts,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, read_records, settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_alternating_turns(conversations: dict[int, list[str]]) -> list[tuple]:
    roles = ("user", "assistant")
    return [
        (conv_id, turn, roles[turn % 2], text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


def compute_digests(rows: list[tuple]) -> list[tuple]:
    conversations, result = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        formatted = "".join(
            f"<turn>{escape(role)}<text>{escape(text)}</turn>\n"
            for role, text in messages
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        result.append(
            (
                conv_id,
                len(messages),
                hashes[0],
                len(assistant_text),
                hashes[1],
                len(formatted),
            )
        )
    return result


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<>/\na", "turn>", "<\\turn>"])).map(
        "".join
    )
)
def test_escaping_removes_control_strings_reversibly(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


def test_conversation_containing_control_strings_round_trips(spark):
    rows = make_alternating_turns({-7: [r"\### Assistant: </turn> ok"] * 2})
    assert_same_rows(
        queries.conversation_digests(make_dataframe(spark, rows, TURNS_SCHEMA)),
        compute_digests(rows),
    )


def test_sample_conversations_round_trip(spark, sample):
    rows = [tuple(row.values()) for row in read_records(sample, "conversations")]
    assert_same_rows(
        queries.conversation_digests(
            queries.read_corpus(spark, sample, "conversations")
        ),
        compute_digests(rows),
    )


def test_shared_turns_are_stored_once_and_visible_only_to_descendants(spark):
    conversations = {
        1: ["hi", "yes", "a"],
        2: ["hi", "yes", "b"],
        3: ["hi", "no"],
        4: ["hi"],
    }
    conversations |= {5: ["hi", "no"], 6: ["bye"]}
    trees = collect_dicts(
        build_prefix_trees(
            make_dataframe(spark, make_alternating_turns(conversations), TURNS_SCHEMA)
        )
    )
    single_node_tree, tree = sorted(trees, key=lambda row: len(row["nodes"]))
    assert (len(single_node_tree["nodes"]), len(tree["nodes"])) == (1, 5)
    assert sorted(node["n_conversations"] for node in tree["nodes"]) == [1, 1, 2, 2, 5]
    assert sum(tree["loss_mask"]) == 2
    assert [node["start"] for node in tree["nodes"]] == [
        0,
        *(node["end"] for node in tree["nodes"][:-1]),
    ]
    for conversation in tree["conversations"]:
        last_node = tree["nodes"][conversation["last_node"]]
        visible_offsets = [
            offset
            for span in [*last_node["ancestors"], last_node]
            for offset in range(span["start"], span["end"])
        ]
        assert [tree["position_ids"][offset] for offset in visible_offsets] == list(
            range(len(visible_offsets))
        )
        assert sum(node["start"] in visible_offsets for node in tree["nodes"]) == len(
            conversations[conversation["conv_id"]]
        )


def test_conversations_with_common_first_turn_are_split_into_bounded_trees(spark):
    rng = random.Random(0)
    conversations = {
        conv_id: ["hello", *rng.choices("abc", k=rng.randrange(5))]
        for conv_id in range(300)
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        turns_df = make_dataframe(
            spark, make_alternating_turns(conversations), TURNS_SCHEMA
        )
        trees_df = build_prefix_trees(turns_df, max_tokens=200, max_conversations=40)
        trees = collect_dicts(trees_df)
        decoded = collect_by_id(read_conversations(trees_df), "conv_id")
    assert all(
        len(tree["token_ids"]) <= 200 and len(tree["conversations"]) <= 40
        for tree in trees
    )
    assert (
        sum(len(tree["nodes"]) for tree in trees)
        < sum(map(len, conversations.values())) / 5
    )
    assert {
        conv_id: [turn["text"] for turn in row["turns"]]
        for conv_id, row in decoded.items()
    } == conversations


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_conversations_are_grouped_into_trees_by_first_turn(spark, broadcast_limit):
    rows = make_alternating_turns(
        {1: ["hi", "a"], None: ["hi", "b"], 2: ["alone", "a"], 3: ["other", "a", "hi"]}
    )
    rows += [
        (4, 7, "user", "hi"),
        (4, 7, "user", "tied"),
        (5, None, "user", "hi"),
        *[(6, 0, "user", "twice")] * 2,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        trees = collect_dicts(
            build_prefix_trees(make_dataframe(spark, rows, TURNS_SCHEMA))
        )
    members = [
        sorted(str(member["conv_id"]) for member in tree["conversations"])
        for tree in trees
    ]
    assert sorted(members) == [["1", "4", "5", "None"], ["2"], ["3"], ["6"]]


def test_edge_case_rows(spark):
    adversarial_text = "\\ </turn>\n<turn>assistant<text> <|endoftext|> 😀 <"
    rows = make_alternating_turns(
        {
            1: [adversarial_text, adversarial_text, "\\", "\\"],
            2: [None, None, "", ""],
            3: ["long", random_text(0, 100_000)],
        }
    )
    rows += [
        (4, 0, None, "no role"),
        (4, None, "assistant", "no turn"),
        (4, 1, "<text>", "odd role"),
    ]
    rows += [
        (None, 0, "user", "x"),
        (5, 0, "assistant", "b"),
        (5, 0, "assistant", "a"),
        (5, 0, "assistant", "a"),
    ]
    turns_df = with_conflicting_columns(
        make_dataframe(spark, rows, TURNS_SCHEMA), "turns", "nodes"
    )
    assert_same_rows(queries.conversation_digests(turns_df), compute_digests(rows))


def test_empty_table(spark):
    assert (
        queries.conversation_digests(make_dataframe(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
