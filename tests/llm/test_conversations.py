import random
from collections import defaultdict

import pytest

from millrace.llm.conversations import prefix_tree, turn_sequences

SCHEMA = "conv_id bigint, turn int, role string, text string, words string"


def brute(conversations):
    """Every beginning as a key of a dictionary."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(turns[depth - 1])
    leaves, saved = defaultdict(int), defaultdict(int)
    for start in sorted(members, key=len, reverse=True):
        leaves[start] += not children[start]
        if start:
            saved[start] += (len(members[start]) - 1) * len(start[-1][1].split())
            leaves[start[:-1]] += leaves[start]
            saved[start[:-1]] += saved[start]
    rows = []
    for start, convs in members.items():
        ends = [c for c in convs if len(conversations[c]) == len(start)]
        rows.append((
            min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(children[start]),
            leaves[start], saved[start], len(ends), min(ends, default=None),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [20, 300, 2_000_000])
def test_matches_a_dictionary_of_beginnings(spark, shard_turns):
    rng, made = random.Random(shard_turns), {}
    for conv in range(250):
        turns = [("user", rng.choice(["a", "b c", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 70]))]
        made[conv] = made[conv // 2] if conv % 5 == 1 else turns
    rows = [(c, i, *turn, "other") for c, turns in made.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in made], "conv_id bigint")
    nodes = prefix_tree(turn_sequences(spark.createDataFrame(rows, SCHEMA), listed), shard_turns)
    assert sorted(map(tuple, nodes.collect()), key=str) == brute(made)


def test_nulls_ties_and_no_rows(spark):
    # Made-up turns: null numbers come first, null texts are empty, equal numbers keep one order.
    rows = [(1, 0, "user", "b", ""), (1, None, None, None, ""), (2, None, "", "", ""), (2, 0, "user", "b", ""), (None, 0, "u", "c", "")]
    rows += [(3, 5, "user", "x", ""), (3, 5, "user", "y", ""), (4, 5, "user", "y", ""), (4, 5, "user", "x", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree(turn_sequences(turns)).collect()}
    assert found == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
    assert prefix_tree(turn_sequences(turns.limit(0))).count() == 0
