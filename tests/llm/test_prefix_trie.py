"""The conversation trie, compared with every prefix written out."""

from __future__ import annotations

import numpy as np
import pytest

from lotwise.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, owner string"


def by_hand(turns, more=()):
    """Nodes and ends of the trie, from sequences of turns."""
    found = {c: [] for c in more} | {r[0]: [] for r in turns if r[0] is not None}
    for conv, turn, role, text in sorted((r[:4] for r in turns if r[0] is not None),
                                         key=lambda r: -1 if r[1] is None else r[1]):
        found[conv].append((role or "", text or ""))
    members = {}
    for conv, seq in found.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(conv)
    nodes = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        nodes.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                      len(leaves), saved))
    return sorted(nodes), sorted((min(members[tuple(s)]), len(s), c) for c, s in found.items())


def conversations(longest):
    """Made-up chats; many begin alike, some are copies, and one is long."""
    draw = np.random.default_rng(longest)
    rows, seqs = [], [[("user", "hello"), ("assistant", "é𝄞")]]
    for conv in range(40):
        old = seqs[draw.integers(0, len(seqs))]
        seq = old[: draw.integers(0, len(old) + 1)] + [
            (str(draw.integers(0, 2)), "t" * int(draw.integers(0, 4))) for _ in range(draw.integers(0, longest))]
        seqs.append(seq)
        rows += [(conv * 3 % 40, t * 2, *turn, 0, "x") for t, turn in enumerate(seq)]
    return rows + [(50, None, None, None, 0, ""), (50, 1, "user", "hello", 0, ""), (None, 1, "user", "hello", 0, "")]


@pytest.mark.parametrize("longest,height", [(6, 16), (12, 3), (60, 4)])
def test_trie_equals_all_prefixes_written_out(spark, monkeypatch, longest, height):
    monkeypatch.setattr(prefix_trie, "HEIGHT", height)
    rows = conversations(longest)
    names = spark.createDataFrame([(90,), (-2,), (None,)], "c long")
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), names)
    want_nodes, want_ends = by_hand(rows, (90, -2))
    assert sorted(map(tuple, nodes.collect())) == want_nodes
    assert sorted(map(tuple, ends.collect())) == want_ends


def test_no_conversations_and_repeated_rows(spark):
    empty = spark.createDataFrame([], TURNS)
    nodes, ends = prefix_trie.prefix_trie(empty)
    assert nodes.collect() == [] and ends.collect() == []
    row = (1, 0, "user", "again", 0, "")  # made-up turn, sent twice
    nodes, _ = prefix_trie.prefix_trie(spark.createDataFrame([row, row], TURNS))
    assert sorted(r.depth for r in nodes.collect()) == [0, 1, 2]
