"""Conversation operators on small invented turns, against brute-force versions. All turns are made up."""

import random
from collections import defaultdict
from functools import lru_cache
from hashlib import sha256

import pytest

from innkeep.llm import conversation_repair, conversation_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, depth string, repaired string"  # names that operators use


def frame(spark, rows):
    return spark.createDataFrame([(*row, "n", "d", "r") for row in rows], TURNS).repartition(3)


@pytest.mark.parametrize("height", [2, 3, 16])
def test_tree_of_beginnings_matches_a_recursive_count(spark, height):
    rng = random.Random(height)
    talks = {c: [("user", rng.choice("ab")) for _ in range(rng.randint(1, 5))] for c in range(60)}
    talks |= {c: [("user", "a")] * 40 + [("assistant", str(c % 2))] for c in range(100, 104)}  # longer than several bands
    talks |= {200_000: [(None, None), ("user", "a")], 70_000: [("", ""), ("user", "a")], 5_000_000: []}
    rows = [(c, i if i else None, *turn) for c, own in talks.items() for i, turn in enumerate(own)]
    talks = {c: tuple((r or "", t or "") for r, t in own) for c, own in talks.items()}
    nodes, ends = conversation_trie.shared_beginnings(frame(spark, rows), spark.createDataFrame([(c,) for c in talks] * 2, "conv_id bigint"), height)
    members, children = defaultdict(list), defaultdict(set)
    for c, own in talks.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
            if d:
                children[own[: d - 1]].add(own[:d])

    def total(node):
        below = [total(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(x[0] for x in below) or 1, own + sum(x[1] for x in below)

    want = {
        (min(own), len(node)): (min(members[node[:-1]]) if node else None, len(own), len(children[node]), *total(node))
        for node, own in list(members.items())
    }
    got = nodes.collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in got} == want
    assert len(got) == len(want)
    place = {r.node: (r.conv_id, r.depth) for r in got}
    at = defaultdict(list)
    for c, own in sorted(talks.items()):
        at[min(members[own]), len(own)].append(c)
    assert {r.conv_id: place[r.node] for r in ends.collect()} == {c: key for key, own in at.items() for c in own}
    digests = {place[r.node]: r.digest for r in conversation_trie.end_digests(ends).collect()}
    assert digests == {key: sha256(",".join(map(str, own)).encode()).hexdigest() for key, own in at.items()}


def test_no_conversations_have_no_tree_and_no_repairs(spark):
    nodes, ends = conversation_trie.shared_beginnings(frame(spark, []))
    assert nodes.collect() == [] and ends.collect() == []
    assert conversation_trie.end_digests(ends).collect() == []
    assert conversation_repair.repair_conversations(frame(spark, [])).collect() == []


def cheapest(turns):
    """All edits, tried by recursion. Three inserts in a row never help."""

    @lru_cache(None)
    def rest(i, before, inserts):
        found = [(0, "")] if i == len(turns) and before in ("", "a") else []
        role = "a" if before == "u" else "u"

        def add(cost, letter, after):
            if after:
                found.append((cost + after[0], letter + after[1]))

        if inserts < 2:
            add(3, "I", rest(i, role, inserts + 1))
        if i < len(turns):
            own, fault = turns[i]
            add(4, "D", rest(i + 1, before, 0))
            if fault in (None, "truncated"):
                more = 3 if fault else 0
                add(more + 3, "R", rest(i + 1, role, 0))
                if before + own in ("s", "u", "su", "ua", "au"):
                    add(more, "K", rest(i + 1, own, 0))
        return min(found, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(31)
    for _ in range(3000):
        roles = rng.choice(["ua", "uas", "usax"])
        faults = [None] * rng.randint(1, 6) + ["blank", "duplicate", "truncated"]
        turns = [conversation_repair.Turn(rng.choice(roles), rng.choice(faults)) for _ in range(rng.randint(0, 9))]
        assert conversation_repair.cheapest_edits(turns) == cheapest(tuple(turns)), turns


def test_long_conversations_are_repaired(spark):
    rng = random.Random(32)
    rows = [(1, i, "user" if i % 2 == 0 or rng.random() < 0.1 else "assistant", f"turn {i}.") for i in range(5000)]
    row = conversation_repair.repair_conversations(frame(spark, rows)).first()
    roles = [turn.role for turn in row.repaired]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and row.cost <= 3 * row.illegal


def test_faults_and_repairs_of_odd_turns(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 0, "user", "Hi there!"), (1, 2, "assistant", "Hello"), (1, 5, "user", " \n"),
        (2, 3, None, None), (3, 7, "user", "One?"), (3, 7, "user", "One?"), (3, 9, "tool", "Two."),
    ]
    ids = spark.createDataFrame([(1,), (2,), (4,), (4,)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(frame(spark, rows), ids).collect()}
    assert got == {
        1: (3, 1, 0, 1, 0, 7, "KKKD", [("system", "Be kind."), ("user", "Hi there!"), ("assistant", "Hello")]),
        2: (0, 1, 0, 0, 0, 4, "D", []),
        3: (1, 0, 1, 0, 2, 7, "KDR", [("user", "One?"), ("assistant", "Two.")]),  # the tool's turn becomes the assistant's
        4: (0, 0, 0, 0, 0, 0, "", []),
    }
