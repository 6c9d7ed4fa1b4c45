"""The trie's nodes against a dictionary of all prefixes, for one range and for many."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from emporia.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """``conversations``: conv_id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
    return [
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    ]


@pytest.fixture(scope="module")
def conversations():
    """Invented turns: many conversations begin alike, some are copies, some have no turns, one is long."""
    rng = random.Random(6)
    said = [(r, t) for r in ("user", "assistant", "") for t in ("", "hello", "fine é", "more " * 9)]
    made = {i: [rng.choice(said[: rng.choice([2, 4, 12])]) for _ in range(rng.randint(0, 6))] for i in range(400)}
    made |= {i: made[7] for i in range(400, 520)} | {9000 + i: made[11][:1] for i in range(40)}
    made[600] = [said[i % 7] for i in range(300)]
    made[601] = made[600][:250]
    made[-5] = made[600][:100] + [("user", "other")]
    return made


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_equals_a_plain_trie(spark, conversations, ranges):
    rows = [(c, d, role or None, text or None, 1) for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, turn string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [tuple(r) for r in prefix_trie(turns, ids.select("conv_id")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert Counter(got) == Counter(plain_trie(conversations))


def test_odd_turns(spark):
    # Null numbers come first, a repeated row is a turn of its own, turns of no conversation are left out.
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (2, 3, "user", "a"), (2, 9, "user", "b"), (2, 9, "user", "b"), (None, 0, "user", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    a, b = ("user", "a"), ("user", "b")
    assert Counter(map(tuple, prefix_trie(turns).collect())) == Counter(plain_trie({1: [a, b], 2: [a, b, b]}))
    assert prefix_trie(turns.where("false")).collect() == []
