import hashlib
import random
from collections import defaultdict

import pytest

import payrisk.llm.prefix_trie as trie
from payrisk.llm.prefix_trie import TURN, Node, insert, prefix_trie, tree_rows

TURNS = "conv_id long, turn long, role string, text string, name string, depth int"


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every opening with its members listed."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for p, convs in members.items():
        below = [q for q in members if q[: len(p)] == p]
        rows.append((
            convs[0], len(p), members[p[:-1]][0] if p else None, len(convs), sum(len(q) == len(p) + 1 for q in below),
            sum(not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in below) for q in below),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Short chats, made up for the test, that often begin alike."""
    rnd = random.Random(seed)
    return {
        rnd.randrange(10**6): [(rnd.choice(["user", ""]), rnd.choice(["", "hi", "né", "hello there"])) for _ in range(rnd.randint(0, 5))]
        for _ in range(n)
    }


def test_nodes_equal_those_by_hand(spark):
    found = made_up(300, 1)
    rows = [(c, t, r or None, x or None, "x", 1) for c, turns in found.items() for t, (r, x) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in found], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=str) == by_hand(found)


def test_null_turns_come_first_and_equal_turns_have_one_order(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "b", "", 0), (1, None, "user", "a", "", 0), (2, 1, "user", "b", "", 0), (2, 1, "user", "a", "", 0),
            (3, 5, "user", "a", "", 0), (3, 5, "user", "b", "", 0), (None, 0, "user", "c", "", 0)]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert {r.n_convs for r in got if r.depth == 0} == {3}
    (first,) = [r for r in got if r.depth == 1 and r.conv_id == 1]
    assert first.parent_conv_id == 1 and first.n_convs in (1, 3)
    assert all(r.n_convs >= 2 for r in got if r.conv_id == 2)


def test_empty_table_and_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    (root,) = prefix_trie(none, spark.createDataFrame([(7,), (7,), (5,)], "conv_id long")).collect()
    assert tuple(root) == (5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,7").hexdigest())


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_trees_of_any_size_merge_to_the_same_nodes(size):
    def key(turns):
        return b"".join(
            hashlib.sha256(repr(t).encode()).digest()[: trie.DIGEST] + len(t[1]).to_bytes(trie.LENGTH, "big") for t in turns
        )

    found = made_up(200, 2)
    groups = defaultdict(list)
    for c, turns in sorted(found.items()):
        groups[key(turns)].append(c)
    keys = sorted(groups)
    merged, smallest, alone = defaultdict(lambda: [0, 0, 0, 0]), {}, []
    for i in range(0, len(keys), size):
        part = keys[i : i + size]
        values = [(len(groups[k]), groups[k][0], "") for k in part]
        for r in tree_rows(part, values, keys[i - 1] if i else None, keys[i + size] if i + size < len(keys) else None):
            counts = [r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]]
            if r["name"] is None:
                alone.append((r["conv_id"], r["depth"], *counts))
            else:
                node = r["depth"], r["name"]
                smallest[node] = min(smallest.get(node, r["conv_id"]), r["conv_id"])
                merged[node] = [a + b for a, b in zip(merged[node], counts)]
    alone += [(smallest[node], node[0], *counts) for node, counts in merged.items()]
    assert sorted(alone) == sorted((r[0], r[1], *r[3:7]) for r in by_hand(found))


def test_node_layouts_grow_and_find_every_key():
    rnd = random.Random(4)
    root, keys = Node(b""), {bytes(rnd.randrange(256) if i < 2 else rnd.randrange(3) for i in range(TURN)) for _ in range(20_000)}
    for k in keys:
        insert(root, k, k)
    assert root.bytes is None and len(root.children) == 256
    found, nodes = [], [root]
    while nodes:
        node = nodes.pop()
        nodes += reversed(node.in_order())
        found += [node.value] if node.value else []
    assert found == sorted(keys)
