"""The conversation tree equals one built directly from all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from panelcheck.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def direct_tree(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members, children, sums = defaultdict(list), defaultdict(set), {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        repeated = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(sums[c][0] for c in children[node]) or 1
        sums[node] = leaves, repeated + sum(sums[c][1] for c in children[node])
    out = set()
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("slice_turns", [1, 25, 500_000])
@pytest.mark.parametrize("longest", [3, 60])
def test_tree_equals_direct_one(spark, slice_turns, longest):
    rng = random.Random(longest)
    made = {}
    for conv in rng.sample(range(-20, 50_000), 150):  # made up: few different turns, so that many beginnings are shared
        made[conv] = [(rng.choice(["user", ""]), rng.choice(["yes", "naïve", ""])) for _ in range(rng.randint(0, longest))]
    rows = [(c, i, role, text, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    tree = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), ids, slice_turns=slice_turns).collect()
    assert len(tree) == len({tuple(r) for r in tree})
    assert {tuple(r) for r in tree} == direct_tree(made)


def test_copies_of_one_long_conversation(spark):
    turns = [("user", f"turn {i}") for i in range(300)]
    made = {c: turns[: 300 - c % 3] for c in range(9000, 9090)}
    rows = [(c, i, role, text, None) for c, t in made.items() for i, (role, text) in enumerate(t)]
    tree = prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in tree} == direct_tree(made)


def test_missing_values_and_order(spark):
    rows = [(1, 2, "a", "last", None), (1, None, None, None, None), (2, 0, "", "", None), (None, 0, "a", "b", None)]
    tree = prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert {tuple(r) for r in tree} == direct_tree({1: [("", ""), ("a", "last")], 2: [("", "")]})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
