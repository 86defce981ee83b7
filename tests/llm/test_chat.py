"""Tests for conversation snapshot deduplication and chat rendering. All turns are synthetic."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from coverlake.llm import jobs
from coverlake.llm.chat import ChatTemplate, format_chats, find_maximal_conversations
from tests.llm.corpus import collect_multiset, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def expected_maximal_conversations(rows: list[tuple]) -> dict[int, tuple[tuple, int]]:
    """Map the ID of each maximal conversation to its turns and number of copies."""
    chats = defaultdict(tuple)
    ids_by_chat = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id] += ((role, text),)
    for conv_id, chat in chats.items():
        ids_by_chat[chat].append(conv_id)
    prefixes = {chat[:end] for chat in ids_by_chat for end in range(len(chat))}
    return {
        min(ids_by_chat[chat]): (chat, len(ids_by_chat[chat]))
        for chat in ids_by_chat.keys() - prefixes
    }


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = list(
        zip(*pq.read_table(f"{sample_dir}/conversations.parquet").to_pydict().values())
    )
    expected = expected_maximal_conversations(rows)
    actual = jobs.rendered_chats(spark, sample_dir).collect()
    assert sorted(row.conv_id for row in actual) == sorted(expected)
    for row in actual:
        turns, _ = expected[row.conv_id]
        lines = (f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
        assert row.text == "".join(lines)
        assert [row.text[start:stop] for start, stop in row.loss_spans] == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]


def test_deduplicates_snapshots_regardless_of_turn_numbers_and_part_boundaries(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(["user", "user", "assistant"]), rng.choice("aaab"))
        for conv_id in range(400)
        for turn in rng.sample(range(-3, 12), rng.randint(1, 6))
    ]
    actual_df = find_maximal_conversations(
        spark.createDataFrame(rows, SCHEMA), part_turns=3
    )
    assert collect_multiset(actual_df) == Counter(
        (i, copies) for i, (_, copies) in expected_maximal_conversations(rows).items()
    )


def test_handles_edge_case_rows(spark):
    long_text = "\U0001f600" * 100_000
    rows = [
        *[(1, 0, "user", "hi")] * 2,
        (2, 5, " User ", "hi"),
        *[(2, 6, "assistant", "a </> b")] * 2,
        (3, None, None, None),
        (3, 0, "assistant", long_text),
        (3, 15, "assistant", ""),
        (None, 0, "user", "lost"),
        *[
            (conv_id, 0, "user", text)
            for conv_id, text in [(4, "x"), (4, "y"), (5, "y"), (5, "x")]
        ],
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    *actual, tied_chat = sorted(
        format_chats(turns_df, ChatTemplate("<>", "</>"), part_turns=10).collect()
    )
    assert actual == [
        (2, 0, 2, 1, "<>user\nhi</>\n<>assistant\na < /> b</>\n", [(25, 36)]),
        (3, 0, 2, 1, f"<>unknown\n</>\n<>assistant\n{long_text}</>\n", [(26, 100_029)]),
        (3, 1, 1, 1, "<>assistant\n</>\n", [(12, 15)]),
    ]
    assert tied_chat[:4] == (4, 0, 2, 2)


def test_splits_conversation_with_tied_turn_numbers_into_bounded_parts(spark):
    turn_numbers = [None] * 150 + [0] * 300 + [1, 1, 2, 45]
    chat = [(turn, "user", f"question {i}") for i, turn in enumerate(turn_numbers)]
    turns_by_id = {
        1: chat[:-1],
        2: chat * 2,
        3: chat,
        4: [(0, "user", "again"), (1, "user", "x")] * 99,
    }
    turns_df = spark.createDataFrame(
        [(i, *turn) for i in turns_by_id for turn in turns_by_id[i]], SCHEMA
    )
    *parts, deduplicated_chat = sorted(format_chats(turns_df, part_turns=20).collect())
    unsplit_chat, _ = sorted(format_chats(turns_df, part_turns=1000).collect())

    assert [(*row[:2], row.n_copies) for row in parts] == [
        (2, i, 2) for i in range(len(parts))
    ]
    assert max(row.n_turns for row in parts) <= 40
    assert "".join(row.text for row in parts) == unsplit_chat.text
    assert (unsplit_chat.n_turns, deduplicated_chat[:4]) == (len(chat), (4, 0, 2, 1))


def test_handles_empty_input(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).isEmpty()
