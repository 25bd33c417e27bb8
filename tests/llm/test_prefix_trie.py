"""All chat turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from storescan.llm import prefix_trie as module
from storescan.llm.prefix_trie import (
    BLOCK_TURNS,
    index_turns,
    build_prefix_trie,
    with_end_digests,
)
from storescan.llm.queries import conversation_prefixes
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import make_df, prose, with_conflicting_columns, split_words

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(turns: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return the ordered (role, text) pairs for each non-null conversation ID."""
    conversations = defaultdict(list)
    valid_turns = (row for row in turns if row[0] is not None)
    sort_keys = (
        (c, n is not None, n or 0, role or "", text or "")
        for c, n, role, text in valid_turns
    )
    for conv_id, _, _, role, text in sorted(sort_keys):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return the expected trie nodes, computed by depth-first traversal."""
    nodes = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        end_digest = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], turn[1])
            for (turn,), child_ids in children.items()
        ]
        leaf_count = sum(count for count, _ in child_stats) or 1
        saved_words = sum(words for _, words in child_stats) + (
            len(conv_ids) - 1
        ) * len(split_words(text))
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                leaf_count,
                saved_words,
                end_digest,
            )
        )
        return leaf_count, saved_words

    visit(sorted(conversations), 0, None, "")
    return nodes


def test_edge_case_and_long_conversations_match_reference_trie(spark, monkeypatch):
    monkeypatch.setattr(module, "_FAN_OUT", 3)
    rng = random.Random(1)
    messages = [
        ("user", "a b"),
        ("user", "a  b c"),
        ("usera", " b"),
        (None, None),
        ("", ""),
    ]
    base_chat = rng.choices(messages, k=12 * BLOCK_TURNS)
    chats = [base_chat[:length] for length in range(1, len(base_chat) + 1)]
    chats += [
        base_chat[: rng.randrange(90)] + rng.choices(messages, k=n % 20)
        for n in range(150)
    ]
    # These differ in only one early turn, so their identical later blocks must not be merged.
    chats += [
        [*base_chat[:i], ("tool", "x"), *base_chat[i + 1 :]]
        for i in (0, 7, 8, 23, 24, 71)
    ]
    chats += [[("user", prose("long", 50_000))]] * 2 + [base_chat[:3]] * 300
    ids = rng.sample(range(-20_000, 20_000), len(chats))
    turns = [
        (c, 5 * n - 9, *turn)
        for c, chat in zip(ids, chats)
        for n, turn in enumerate(chat)
    ]
    tied_turns = [
        (0, "b", "z"),
        (0, "a", "\U0001f600"),
        (0, "a", "\uffee"),
        (None, "z", "first"),
    ]
    turns += [(30_000, *turn) for turn in tied_turns * 2] + [
        (None, 0, "user", "nobody's")
    ]
    turns += [
        (30_001, n, *turn)
        for n, turn in enumerate(group_turns_by_conversation(turns)[30_000][:5])
    ]
    rng.shuffle(turns)
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, turns), "position", "turn_id", "count", "slot"
    )
    extra_ids_df = make_df(
        spark, "conv_id long", [(-30_000,), (40_000,), (40_000,), (ids[0],), (None,)]
    )

    trie_df = with_end_digests(
        build_prefix_trie(index_turns(turns_df), extra_ids_df)
    ).drop("turn_id", "node")
    assert_rows_equal(
        trie_df,
        build_reference_trie(
            group_turns_by_conversation(turns) | {-30_000: [], 40_000: []}
        ),
    )


def test_report_includes_last_turn_of_each_prefix(spark, tmp_path):
    turns = [
        (1, 0, "user", "Hi there"),
        (2, 0, "user", "Hi there"),
        (2, 1, "assistant", None),
    ]
    make_df(spark, TURN_SCHEMA, turns).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    assert rows(conversation_prefixes(spark, str(tmp_path))) == [
        (1, 0, None, 2, 1, 1, 2, None, None),
        (1, 1, 1, 2, 1, 1, 2, "user", "Hi there"),
        (2, 2, 1, 1, 0, 1, 0, "assistant", ""),
    ]


def test_empty_input(spark):
    assert with_end_digests(
        build_prefix_trie(index_turns(make_df(spark, TURN_SCHEMA, [])))
    ).isEmpty()
