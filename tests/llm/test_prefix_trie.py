"""Test the conversation trie against brute-force prefix enumeration, using synthetic chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from mortgage_risk.llm import z_fast
from mortgage_risk.llm.prefix_trie import ConversationTrie
from tests.compare import assert_rows_equal
from tests.llm.corpus import table, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, chats: dict[int, tuple]):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, rows, TURNS_SCHEMA)


def make_conv_ids_df(spark, chats):
    return table(spark, [(conv_id,) for conv_id in chats], "conv_id bigint")


def build_reference_nodes(chats: dict[int, tuple]) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            conv_ids_by_prefix[chat[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in conv_ids_by_prefix if other)
        for node in conv_ids_by_prefix
    }
    rows = []
    for node, conv_ids in conv_ids_by_prefix.items():
        subtree = [other for other in conv_ids_by_prefix if other[: len(node)] == node]
        terminal_ids = [str(conv_id) for conv_id in conv_ids if chats[conv_id] == node]
        rows.append(
            (
                conv_ids[0],
                len(node),
                conv_ids_by_prefix[node[:-1]][0] if node else None,
                len(conv_ids),
                child_counts[node],
                sum(not child_counts[other] for other in subtree),
                len(terminal_ids),
                sum(
                    (len(conv_ids_by_prefix[other]) - 1) * len(other[-1][1])
                    for other in subtree
                    if other
                ),
                (
                    hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()
                    if terminal_ids
                    else None
                ),
            )
        )
    return rows


def get_node_stats(trie: ConversationTrie):
    return (
        trie.nodes()
        .join(trie.end_digests(), "node_id", "left")
        .drop("node_id", "parent_id")
    )


@pytest.fixture(scope="module")
def chats() -> dict[int, tuple]:
    """Conversations that branch at random depths; a third are duplicates of the longest one."""
    rng, conversations = random.Random(1), [()]
    turn_pool = [
        (role, text) for role in ("user", "assistant") for text in ("", "ja", "né 😀")
    ]
    for _ in range(120):
        parent = rng.choice(conversations)
        suffix = rng.choices(turn_pool, k=rng.choice([0, 1, 1, 2, 5, 19]))
        conversations.append((*parent[: rng.randint(0, len(parent) + 3)], *suffix))
    conversations += [max(conversations, key=len)] * 60
    return dict(
        zip(rng.sample(range(-50_000, 50_000), len(conversations)), conversations)
    )


def test_two_fattest_numbers(spark):
    pairs = [
        (low, high) for low in (*range(34), 2**40) for high in range(low + 1, low + 34)
    ]
    result_df = table(spark, pairs, "low bigint, high bigint").selectExpr(
        "*", z_fast.two_fattest("low", "high")
    )
    assert_rows_equal(
        result_df,
        [(a, b, max(range(a + 1, b + 1), key=lambda n: n & -n)) for a, b in pairs],
    )


def test_fat_binary_search_finds_the_longest_prefix_in_a_compacted_trie(spark):
    def make_keys_df(words):
        rows = [
            (0, [(word[:n].encode(),) for n in range(len(word) + 1)])
            for word in set(words)
        ]
        return table(spark, rows, "top bigint, path array<struct<signature binary>>")

    rng = random.Random(2)
    words = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(1, 31))) for _ in range(400)
    ]
    stored_prefixes = {word[:n] for word in words[:25] for n in range(len(word) + 1)}
    edges_df = z_fast.insert(
        make_keys_df(words[:25]), make_keys_df([]), keys_per_exit=3
    )
    branch_points = {
        prefix
        for prefix in stored_prefixes
        if prefix and {prefix + "a", prefix + "b"} <= stored_prefixes
    }
    assert_rows_equal(
        edges_df.selectExpr(f"string({z_fast.EXTENT_SIGNATURE})"),
        zip(branch_points | set(words[:25])),
    )
    exit_points_df = z_fast.find_exit_points(make_keys_df(words), edges_df, probes=5)
    assert_rows_equal(
        exit_points_df.selectExpr(f"string({z_fast.EXTENT_SIGNATURE})", "depth"),
        [
            (word, max(n for n in range(len(word) + 1) if word[:n] in stored_prefixes))
            for word in set(words)
        ],
    )


def test_nodes_match_brute_force(spark, chats):
    trie = ConversationTrie.build(
        make_turns_df(spark, chats), make_conv_ids_df(spark, chats)
    )
    assert max(map(len, chats.values())) > trie.stretch_turns
    assert_rows_equal(get_node_stats(trie), build_reference_nodes(chats))


def test_incremental_insert_matches_reference_and_reconstructs_conversations(
    spark, chats
):
    first_batch, second_batch = (
        dict(list(chats.items())[start::2]) for start in (0, 1)
    )
    trie = ConversationTrie.build(
        make_turns_df(spark, first_batch),
        make_conv_ids_df(spark, first_batch),
        stretch_turns=4,
    )
    trie = trie.insert(
        make_turns_df(spark, second_batch), make_conv_ids_df(spark, second_batch)
    )
    assert_rows_equal(get_node_stats(trie), build_reference_nodes(chats))

    nodes_by_id = {
        row.node_id: row
        for row in trie.with_texts(make_turns_df(spark, chats)).collect()
    }

    def reconstruct_turns(node) -> tuple:
        return (
            (*reconstruct_turns(nodes_by_id[node.parent_id]), (node.role, node.text))
            if node.depth
            else ()
        )

    assert {
        end.conv_id: reconstruct_turns(nodes_by_id[end.node_id])
        for end in trie.ends.collect()
    } == chats


def test_saved_trie_finds_longest_prefixes_and_rejects_duplicate_inserts(
    spark, chats, tmp_path
):
    stored_chats = dict(list(chats.items())[::3])
    ConversationTrie.build(make_turns_df(spark, stored_chats), stretch_turns=4).save(
        str(tmp_path)
    )
    trie = ConversationTrie.load(spark, str(tmp_path))
    node_ids = {
        stored_chats[row.conv_id][: row.depth]: row.node_id
        for row in trie.nodes().collect()
    }
    query_chats = {**chats, 10**6: (("system", "unheard of"),)}
    expected = []
    for conv_id, chat in query_chats.items():
        longest_prefix = max(
            (chat[:n] for n in range(len(chat) + 1) if chat[:n] in node_ids), key=len
        )
        if chat:
            n_chars = sum(len(text) for _, text in longest_prefix)
            expected.append(
                (
                    conv_id,
                    len(chat),
                    len(longest_prefix),
                    node_ids[longest_prefix],
                    n_chars,
                )
            )
    assert_rows_equal(
        trie.longest_prefixes(make_turns_df(spark, query_chats)), expected
    )
    with pytest.raises(ValueError, match="is in the trie already"):
        trie.insert(make_turns_df(spark, chats))


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "x" * 300_000
    rows = [
        (None, 0, "user", "nobody's"),
        *((1, None, None, "hi"), (1, -5, "user", None)),
        *((2, 0, "", "hi"), (2, 1, "user", ""), *[(2, 2, "user", long_text)] * 2),
        *((3, 0, "ab", "c"), (4, 0, "a", "bc")),
        *(
            (5, 7, "user", "p"),
            (5, 7, "user", "q"),
            (6, 1, "user", "q"),
            (6, 1, "user", "p"),
        ),
    ]
    shared_prefix = (("", "hi"), ("user", ""))
    tied_turns = (("user", "p"), ("user", "q"))
    chats = {
        1: shared_prefix,
        2: (*shared_prefix, *[("user", long_text)] * 2),
        5: tied_turns,
        6: tied_turns,
    }
    chats |= {3: (("ab", "c"),), 4: (("a", "bc"),)}
    turns_df = add_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "depth", "top", "path", "digest", "node_id"
    )
    assert_rows_equal(
        get_node_stats(ConversationTrie.build(turns_df, ids=turns_df)),
        build_reference_nodes(chats),
    )


@pytest.mark.parametrize(
    "chats", [{}, {8: (), 3: ()}], ids=["no conversations", "no turns"]
)
def test_empty_tries(spark, chats):
    trie = ConversationTrie.build(
        make_turns_df(spark, chats), make_conv_ids_df(spark, chats)
    )
    assert_rows_equal(get_node_stats(trie), build_reference_nodes(chats))
