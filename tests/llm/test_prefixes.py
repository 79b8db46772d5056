"""The prefix trie of conversations against one built turn by turn. All turns are made up for these tests."""

import collections
import hashlib
import random
import re

import pytest

from orchard.llm.prefixes import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key1 string"


def plain_trie(turns, more=()):
    """The same nodes from dictionaries of prefixes."""
    talks = collections.defaultdict(list)
    for c, turn, role, text, *_ in turns:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    for c in more:
        talks[c]
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for c, own in talks.items():
        path = tuple(t[2:] for t in sorted(own))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, own in members.items():
        gain = (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += gain
    digest = lambda p: hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()
    return collections.Counter(
        (min(own), len(p), min(members[p[:-1]]) if p else None, len(own), children[p], leaves[p], saved[p], digest(p)) for p, own in members.items()
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trie_matches_one_built_turn_by_turn(spark, seed):
    draw = random.Random(seed)
    turns = []
    for c in draw.sample(range(-50, 100_000_000_000), 60) + list(range(60)):
        first = draw.choice([0, 1, None])
        for k in range(draw.choice([1, 2, 3, 4, 5, 8, 9, 13])):
            text = draw.choice(["yes  please", "no"]) if draw.random() < 0.9 else draw.choice([None, "", " ", "a b\tc", "é😀 x"])
            turns.append((c, first if k == 0 else k + 1, draw.choice(["user", "user", None]), text, "clash", "clash"))
    turns += [(500_000 + c, k, "user", f"copied {k}", None, None) for c in range(150) for k in range(9)]
    more = [-7, 3, 200_000]
    draw.shuffle(turns)
    got = conversation_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in [*more, None]], "conv_id long"))
    assert collections.Counter(map(tuple, got.collect())) == plain_trie(turns, more)


def test_odd_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    alone = conversation_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(4, 0, None, 1, 0, 1, 0)]
    turns = [(1, None, None, None, None, None), (1, None, None, None, None, None), (1, 5, "user", "long " * 50_000, None, None), (None, 1, "user", "lost", None, None)]
    assert collections.Counter(map(tuple, conversation_trie(spark.createDataFrame(turns, SCHEMA)).collect())) == plain_trie(turns)
