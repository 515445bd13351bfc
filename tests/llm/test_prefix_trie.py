"""The prefix trie, compared with one built in plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from revflow.llm.prefix_trie import SlotTable, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = Counter(), Counter()
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(ids) - 1) * len(prefix[-1][1].split()) if prefix else 0
    ends = {prefix: ",".join(str(i) for i in sorted(ids) if conversations[i] == prefix) for prefix, ids in members.items()}
    return {
        (min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, ids in members.items()
    }


@pytest.mark.parametrize("subtree_nodes", [5, 1000])
def test_equals_a_plain_trie_at_any_table_size(spark, subtree_nodes):
    # Made-up turns: few different ones, so that many conversations begin alike, and one long conversation.
    rng = random.Random(11)
    said = [("user", "a b"), ("bot", "a b"), (None, "c"), ("user", None), ("user", "")]
    conversations = {i: [rng.choice(said) for _ in range(rng.randint(1, 6))] for i in range(60)}
    conversations |= {i: [said[0], said[1]] for i in range(60, 90)} | {100: [said[0]] * 40}
    rows = [(i, None if n == 0 else n, role, text, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "x"))
    silent = spark.createDataFrame([(200,), (3,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), silent, subtree_nodes).collect()
    plain = {i: tuple((role or "", text or "") for role, text in turns) for i, turns in conversations.items()} | {200: ()}
    want = plain_trie(plain)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_without_turns_there_is_only_the_root_and_without_conversations_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    root = prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(7, 0, None, 1, 0, 1, 0)]


def test_slots_are_gapless_and_strangers_have_none():
    digests = np.random.default_rng(2).integers(0, 2**63, (3000, 2), dtype=np.uint64)
    table = SlotTable(digests[:2000])
    assert sorted(table.find(digests[:2000])) == list(range(2000))
    assert (table.find(digests[2000:]) == -1).all()
