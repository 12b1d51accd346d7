"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import random

import pytest

from txmetrics.llm import trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def _expected(conversations):
    """Every node by walking all prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals(child) for child in children.get(node, [])]
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    rows = []
    for node, found in members.items():
        ends = sorted(c for c in found if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.append((min(found), len(node), parent, len(found), len(children.get(node, [])), *totals(node), digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("queue_rows", [100_000, 3])
def test_trie_equals_a_plain_walk(spark, monkeypatch, queue_rows):
    monkeypatch.setattr(trie, "QUEUE_ROWS", queue_rows)
    dice = random.Random(5)
    conversations = {c: [(dice.choice(["user", "assistant"]), dice.choice(["yes", "nö", "", "why"])) for _ in range(dice.randrange(6))] for c in range(200)}
    conversations |= {c: [("user", "hello")] * 30 for c in range(300, 340)} | {-7: [("user", "ab"), ("a", "bc")], 12: [("user", "a"), ("ba", "bc")]}
    rows = [(c, i, r, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    dice.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 0, "user", "lost", "x")], TURNS).repartition(4)
    got = trie.prefix_trie(table, spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected(conversations)


def test_missing_turn_numbers_come_first_and_repeated_rows_count(spark):
    rows = [(1, None, "user", "a", ""), (1, 0, None, "b", ""), (2, 0, "user", "a", ""), (2, 1, "", "b", ""), (2, 1, "", "b", "")]
    got = trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    a, b = ("user", "a"), ("", "b")
    assert sorted((tuple(r) for r in got.collect()), key=str) == _expected({1: [a, b], 2: [a, b, b]})


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_returns_everything_in_order():
    dice, queue = random.Random(6), trie.SpillingQueue(7)
    items = [(dice.randrange(50), i) for i in range(500)]
    for item in items:
        queue.add(item)
    assert list(queue.take_up_to((20,))) + list(queue.take_up_to((60,))) == sorted(items)
