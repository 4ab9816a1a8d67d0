"""The tree of conversations against plain dictionaries. All turns are made up."""

import random
from collections import defaultdict

import pytest

from tidewater.llm import conversation_trie


def slow_trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    nodes = {}

    def visit(path):
        below = [visit(p) for p in children[path]]
        words = len((path[-1][1] or "").split()) if path else 0
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[path]) - 1) * words
        name = min(members[path]), len(path)
        nodes[name] = (min(members[path[:-1]]) if path else None, len(members[path]), len(below), leaves, saved)
        return leaves, saved

    if convs:
        visit(())
    return nodes, {c: (min(members[tuple(t)]), len(t)) for c, t in convs.items()}


@pytest.mark.parametrize("seed", range(3))
def test_trie_matches_dictionaries(spark, seed):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "", None]), rng.choice(["a", "b c", "b  c", "", None, "d e f"]))
    plain = lambda t: tuple(v or "" for v in t)
    long = [turn() for _ in range(30)]
    convs = {}
    for c in range(1, 60):
        start = long[:rng.choice([0, 0, 1, 3, 7, 8, 9, 16, 17, 30])]
        convs[c * 3 % 61] = start + [turn() for _ in range(rng.choice([0, 0, 1, 2, 12]))]
    convs[99] = convs[98] = [turn() for _ in range(40)]  # copies of a long conversation
    rows = [(c, None, None, None, "x") for c in convs] + [(c, i + 1, *t, "x") for c, ts in convs.items() for i, t in enumerate(ts)]
    rows += [(None, 1, "user", "lost", "x")]
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, position int, role string, text string, prior string"))
    want, last = slow_trie({c: [plain(t) for t in ts] for c, ts in convs.items()})
    got = [tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()]
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want
    assert {r.conv: (r.conv_id, r.depth) for r in ends.collect()} == last and ends.count() == len(last)


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, position int, role string, text string"))
    assert nodes.isEmpty() and ends.isEmpty()
