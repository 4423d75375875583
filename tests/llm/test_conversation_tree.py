"""The tree of shared beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from lendscope.llm import conversation_tree as module
from lendscope.llm.conversation_tree import SpillingQueue, conversation_tree


def plain_tree(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[prefix]]
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        totals[prefix] = (sum(x for x, _ in below) or 1, saved + sum(y for _, y in below))
    rows = set()
    for prefix, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(prefix))
        rows.add((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children[prefix]),
                  *totals[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations(size):
    """Invented chats: many share a first turn, some are equal or contained in others, one is long."""
    draw = random.Random(7)
    found = {3: [], 9001: [("user", f"line {i}") for i in range(60)]}
    for conv in draw.sample(range(-50, 20_000), size):
        first = [("user", "hello")] if draw.random() < 0.5 else []
        found[conv] = first + [(draw.choice(("user", "assistant")), draw.choice(("", "yes", "ünï", "no no"))) for _ in range(draw.randrange(5))]
    return found


@pytest.mark.parametrize("share", [1 / 512, 0.2])
def test_tree_equals_plain_version(spark, monkeypatch, share):
    monkeypatch.setattr(module, "TOP_SHARE", share)
    conversations = made_up_conversations(300)
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = [tuple(r) for r in conversation_tree(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(conversations)


def test_queue_returns_every_message_once_whatever_its_room():
    draw = random.Random(1)
    messages = [((draw.randrange(40),), i, 0) for i in range(500)]
    for room in (1, 7, 1000):
        queue = SpillingQueue(room)
        for message in messages:
            queue.push(message)
        got = [m for key in range(40) for m in queue.pop((key,))]
        assert sorted(got) == sorted(messages) and [m[0] for m in got] == sorted(m[0] for m in messages)


def test_nulls_ties_and_no_rows(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    rows = [(1, 2, None, "b"), (1, None, "user", None), (1, 2, "", "a"), (1, 2, "", "a"), (None, 1, "user", "lost")]
    got = {tuple(r) for r in conversation_tree(spark.createDataFrame(rows, schema)).collect()}
    assert got == plain_tree({1: [("user", ""), ("", "a"), ("", "a"), ("", "b")]})
    assert conversation_tree(spark.createDataFrame([], schema)).count() == 0
