"""The prefix trie against one built by hand from every prefix, on small made-up conversations."""

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from taxrecon.llm import prefix_trie

TURNS = "id long, turn long, role string, text string, depth string"
COLUMNS = ["conversation", "depth", "parent", "n_conversations", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def expected(conversations):
    members, children, leaves, saved = defaultdict(list), defaultdict(list), {}, {}
    for id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        size = len(path[-1][1].encode()) if path else 0
        saved[path] = (len(members[path]) - 1) * size + sum(saved[c] for c in children[path])
    ended = lambda path: ",".join(map(str, sorted(i for i in members[path] if len(conversations[i]) == len(path))))
    return Counter(
        (min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]), leaves[path],
         saved[path], sha256(ended(path).encode()).hexdigest())
        for path, own in members.items()
    )


def built(spark, conversations, **settings):
    rows = [(i, k, *turn, "x") for i, turns in conversations.items() for k, turn in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "id long")
    nodes = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS), "id", "turn", "role", "text", ids, **settings)
    return Counter(tuple(r) for r in nodes.select(COLUMNS).collect())


def made_up(count, seed):
    """Conversations that share first turns; a third are equal and one is far longer than the rest."""
    random = np.random.default_rng(seed)
    turn = lambda: (("user", "system")[random.integers(2)], "é" * random.integers(4))
    made = {i: [turn() for _ in range(random.integers(6))] for i in range(count)}
    made |= {i: made[4] for i in range(0, count, 3)}
    return made | {count: [turn() for _ in range(150)], count + 1: []}


def test_trie_of_one_range(spark):
    conversations = made_up(80, 1)
    assert built(spark, conversations) == expected(conversations)


def test_nodes_that_reach_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_JOINED_IDS", 3)
    conversations = made_up(300, 2)
    assert built(spark, conversations, range_turns=40) == expected(conversations)


def test_sorted_rows_keep_prefixes_together():
    random = np.random.default_rng(3)
    rows = [random.integers(1, 3, random.integers(80)).tolist() for _ in range(60)]
    rows += [r[:k] for r in rows[:20] for k in (32, 64)] + [r + [1] * 40 for r in rows[:20]]
    ids = random.permutation(len(rows))
    lengths = np.array(list(map(len, rows)))
    order, shared = prefix_trie.sort_rows(np.concatenate([np.array(r, np.int32) for r in rows]), lengths, ids)
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: (rows[i], ids[i]))
    for before, now, n in zip(order, order[1:], shared[1:]):
        same = [a == b for a, b in zip(rows[before], rows[now])] + [False]
        assert n == same.index(False)


def test_odd_turns(spark):
    rows = [(1, None, None, None, "x"), (1, 2, "user", "b", "x"), (2, 0, "", "", "x"), (2, 1, "user", "b", "x"), (None, 1, "user", "b", "x"),
            (3, 1, "user", "b", "x"), (3, 1, "user", "b", "x")]
    nodes = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS), "id", "turn", "role", "text")
    said = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "b")] * 2}
    assert Counter(tuple(r) for r in nodes.select(COLUMNS).collect()) == expected(said)
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS), "id", "turn", "role", "text").count() == 0
