import hashlib
import random
from collections import Counter, defaultdict

import pytest

from strata.llm import conversation_tree as tree
from strata.llm.conversation_tree import conversation_tree

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations):
    """The tree built in one dictionary from lists of (role, text)."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, who in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(who) - 1) * len(k[-1][1].encode()) if k else 0
    ends = lambda k: ",".join(str(c) for c in members[k] if len(conversations[c]) == len(k))
    return sorted(
        (who[0], len(k), members[k[:-1]][0] if k else -1, len(who), children[k], leaves[k], saved[k],
         hashlib.sha256(ends(k).encode()).hexdigest()) for k, who in members.items()
    )


def found(spark, conversations):
    turns = [(c, n * 3, role, text, "clash") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = conversation_tree(spark.createDataFrame(turns, COLUMNS), everyone).collect()
    return sorted(tuple(-1 if v is None else v for v in row) for row in rows)


# All turns are made up for these tests.
def branching():
    draw = random.Random(4)
    return {c: [("user", draw.choice(["hé", "b"])) for _ in range(draw.randrange(7))] for c in range(-5, 60)}


def nested():
    """Each conversation goes on where the one before ends, so one chain has many smallest members."""
    return {c: [("user", str(n)) for n in range(c)] for c in range(20)}


def long():
    shared = [("user", str(n)) for n in range(60)]
    return {1: shared * 2, 2: shared + [("bot", "end")], 3: shared, 700: shared, 9: [("user", "")]}


@pytest.mark.parametrize("make", [branching, nested, long])
def test_equals_a_tree_built_in_one_place(spark, monkeypatch, make):
    monkeypatch.setattr(tree, "BLOCK_BITS", 4)
    monkeypatch.setattr(tree, "IDS_BITS", 3)
    assert found(spark, make()) == plain(make())


def test_null_and_repeated_rows(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "user", None, ""), (2, 5, "", "a", ""), (2, 6, "user", "", ""), (2, 6, "user", "", ""), (None, 1, "x", "y", "")]
    got = conversation_tree(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in got) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)]


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], COLUMNS)).count() == 0
