"""The trie against one built turn by turn, on conversations made up for the test."""

import random

from tickflow.llm.prefix_trie import conversation_trie

COLUMNS = "conv_id bigint, turn int, role string, text string, node string, depth int"


def _trie(conversations):
    """Every prefix with the figures of its node, and each conversation's whole sequence."""
    through = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            through.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for prefix, members in through.items():
        below = [p for p in through if p[:len(prefix)] == prefix]
        children = sum(len(p) == len(prefix) + 1 for p in below)
        leaves = sum(all(q[:-1] != p for q in through if q) for p in below)
        spared = sum((len(through[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        parent = min(through[prefix[:-1]]) if prefix else None
        rows.append((min(members), len(prefix), parent, len(members), children, leaves, spared))
    return rows


def _found(spark, rows):
    trie, ends = conversation_trie(spark.createDataFrame([(*r, "x", 0) for r in rows], COLUMNS))
    got = trie.collect()
    return got, {r.conv_id: r.node for r in ends.collect()}


def test_equals_a_trie_built_turn_by_turn(spark):
    rng = random.Random(4)
    conversations, made = {}, [[]]
    for c in range(60):
        start = rng.choice(made)
        turns = start[:rng.randint(0, len(start))] + [(rng.choice("ua"), rng.choice(["", "é", "xy"])) for _ in range(rng.randint(1, 9))]
        conversations[c * 7 - 50] = turns
        made.append(turns)
    long = [("u", str(i)) for i in range(70)]
    conversations |= {900: long, 901: long, 902: long[:64], 903: long[:33] + [("a", "end")], 904: [("ua", "b")], 905: [("u", "ab")]}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    got, ends = _found(spark, rows)
    assert sorted(map(tuple, [r[1:] for r in got]), key=str) == sorted(_trie(conversations), key=str)
    depth = {r.node: r.depth for r in got}
    assert {c: depth[n] for c, n in ends.items()} == {c: len(t) for c, t in conversations.items()}
    assert ends[900] == ends[901] != ends[902]


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "q"), (1, 0, "u", "q"), (2, 5, "", ""), (2, 9, "u", "q"), (None, 0, "u", "lost")]
    got, _ = _found(spark, rows)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]


def test_empty_table(spark):
    assert _found(spark, []) == ([], {})


def test_deep_conversations_take_no_more_steps(spark):
    jobs = []
    for turns in (3, 200):
        spark.sparkContext.setJobGroup(f"trie of {turns}", "")
        got, _ = _found(spark, [(c, i, "u", str(i)) for c in range(2) for i in range(turns)])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trie of {turns}")))
        assert len(got) == turns + 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
