"""The tree of openings that conversations share, from radix trees over their turns."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from payrisk.session import written

#: Bytes of a turn's id: the start of a digest of role and text, then the text's length.
DIGEST, LENGTH = 12, 4
TURN = DIGEST + LENGTH
#: Neighbouring conversation ids whose decimal ids are joined before they are hashed.
BLOCK = 256
#: Distinct conversations whose tree one task builds, about.
IN_TREE = 50_000


class Node:
    """A node of an adaptive radix tree: the bytes that lead to it, its children by their next byte, and a value.

    Up to 16 children lie in order of their bytes. Up to 48 are found through
    a table of 256 places; more have a place of their own.
    """

    __slots__ = ("path", "value", "bytes", "children")

    def __init__(self, path: bytes, value=None) -> None:
        self.path, self.value = path, value
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def find(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        if len(self.children) > 16:
            place = self.bytes[byte]
            return self.children[place] if place < 255 else None
        place = self.bytes.find(byte)
        return self.children[place] if place >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        """Add a child, or replace the one with this byte; the layout grows with their number."""
        if self.bytes is None:
            self.children[byte] = child
        elif len(self.children) > 16:
            if self.bytes[byte] < 255:
                self.children[self.bytes[byte]] = child
            elif len(self.children) < 48:
                self.bytes[byte] = len(self.children)
                self.children.append(child)
            else:
                self.bytes, self.children = None, [self.find(b) for b in range(256)]
                self.children[byte] = child
        else:
            place = self.bytes.find(byte)
            if place >= 0:
                self.children[place] = child
                return
            place = sum(b < byte for b in self.bytes)
            self.bytes.insert(place, byte)
            self.children.insert(place, child)
            if len(self.children) > 16:
                table = bytearray(b"\xff" * 256)
                for i, b in enumerate(self.bytes):
                    table[b] = i
                self.bytes = table

    def in_order(self) -> list[Node]:
        if self.bytes is not None and len(self.children) > 16:
            return [self.children[i] for i in self.bytes if i < 255]
        return [c for c in self.children if c is not None]


def insert(root: Node, key: bytes, value) -> None:
    """Add a key; ``root`` has an empty path. Where a path and the key part, the path is divided."""
    node, at = root, 0
    while at < len(key):
        child = node.find(key[at])
        if child is None:
            node.put(key[at], Node(key[at:], value))
            return
        shared = len(os.path.commonprefix([child.path, key[at : at + len(child.path)]]))
        if shared < len(child.path):
            upper = Node(child.path[:shared])
            child.path = child.path[shared:]
            upper.put(child.path[0], child)
            node.put(key[at], upper)
            child = upper
        node, at = child, at + shared
    node.value = value


def _prefixes(key: bytes, depth: int) -> list[bytes]:
    """A name for each of a key's first turns, from none up to ``depth``."""
    digest, names = hashlib.sha256(), []
    for d in range(depth + 1):
        if d:
            digest.update(key[(d - 1) * TURN : d * TURN])
        names.append(digest.digest())
    return names


def tree_rows(keys: list[bytes], values: list[tuple[int, int, str]], before: bytes | None, after: bytes | None) -> list[dict]:
    """Nodes of the tree of some neighbouring conversations, sorted by key.

    ``values`` are (conversations, smallest id, hash of ids) of each key, and
    ``before`` and ``after`` the keys next to them in other tasks. Only byte
    depths at which a turn ends are nodes. A node that a neighbour has too is
    named; its counts are this task's part, and what exists once is counted
    where it comes first.
    """
    root = Node(b"")
    for key, value in zip(keys, values):
        insert(root, key, value)
    from_before = -1 if before is None else len(os.path.commonprefix([before, keys[0]])) // TURN
    into_after = -1 if after is None else len(os.path.commonprefix([keys[-1], after])) // TURN
    names_before, names_after = _prefixes(keys[0], from_before), _prefixes(keys[-1], into_after)

    rows: list[dict] = []
    done: dict[int, tuple] = {}  # by node: members, smallest id, leaves, saved, rows of the topmost turns
    visits = [(root, -1, 0, True, True, False)]
    while visits:
        node, above, begin, leftmost, rightmost, below_done = visits.pop()
        end, children = begin + len(node.path), node.in_order()
        if not below_done:
            visits.append((node, above, begin, leftmost, rightmost, True))
            visits += [(c, end // TURN, end, leftmost and c is children[0], rightmost and c is children[-1], False) for c in children]
            continue
        parts = [done.pop(id(c)) for c in children]
        own, smallest, ends = node.value or (0, None, None)
        n = own + sum(p[0] for p in parts)
        smallest = min([p[1] for p in parts] + ([smallest] if own else []))
        leaves, saved = sum(p[2] for p in parts), sum(p[3] for p in parts)
        below = [row for p in parts for row in p[4]]
        # Every turn that ends in the path has the same members; a turn's length never lies in two paths.
        for depth in range(end // TURN, above, -1):
            in_before, in_after = leftmost and depth <= from_before, rightmost and depth <= into_after
            name = names_before[depth] if in_before else names_after[depth] if in_after else None
            at = depth * TURN - begin
            chars = int.from_bytes(node.path[at - LENGTH : at], "big") if depth else 0
            leaves += not below and not in_after
            saved += n * chars - (0 if in_before else chars)
            for row in below:
                row["parent_conv_id"], row["parent_name"] = smallest, name
            rows.append({
                "name": name, "conv_id": smallest, "depth": depth, "n_convs": n, "n_leaves": leaves, "saved_tokens": saved,
                "n_children": sum(not row["in_before"] for row in below), "parent_conv_id": None, "parent_name": None,
                "ends_sha256": ends if depth * TURN == end else None, "in_before": in_before,
            })
            below = [rows[-1]]
        done[id(node)] = n, smallest, leaves, saved, below
    return rows


def _hash_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per key of sorted rows (key, n, smallest, ids), with the hash of its ids and the tree it goes to."""
    tree, in_tree = TaskContext.get().partitionId() << 32, 0
    key = None
    for frame in frames:
        out = []
        for next_key, more, least, ids in zip(frame["key"], frame["n"], frame["smallest"], frame["ids"]):
            if next_key == key:
                n += more
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                out.append((tree, key, n, smallest, digest.hexdigest()))
                in_tree += 1
                if in_tree == IN_TREE:
                    tree, in_tree = tree + 1, 0
            key, n, smallest, digest = next_key, more, least, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["tree", "key", "n", "smallest", "ends"])
    if key is not None:
        yield pd.DataFrame([(tree, key, n, smallest, digest.hexdigest())], columns=["tree", "key", "n", "smallest", "ends"])


def _build(paths: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    paths = paths.sort_values("key")
    values = list(zip(paths["n"].tolist(), paths["smallest"].tolist(), paths["ends"]))
    rows = tree_rows(paths["key"].tolist(), values, edges["before"][0], edges["after"][0])
    return pd.DataFrame([[row[c] for c in NODE] for row in rows], columns=list(NODE), dtype=object)


NODE = {
    "name": "binary", "conv_id": "long", "depth": "long", "parent_conv_id": "long", "parent_name": "binary", "n_convs": "long",
    "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string",
}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, from the empty one on.

    ``turns`` has conv_id (whole numbers), turn, role and text; a conversation
    is its rows in order of turn, null first, and of role and text digest where
    turns are equal. A null role or text counts as empty; rows without conv_id
    are ignored. ``conversations`` may name further ids, whose conversations
    have no turns unless ``turns`` has some. Other columns are ignored. Without
    conversations there are no rows.

    Returns conv_id (the smallest of those that begin so), depth (turns),
    parent_conv_id (of the opening one turn shorter), n_convs, n_children,
    n_leaves (openings below it, itself included, that none continues),
    saved_tokens (characters that need not be processed again if each
    opening's last turn, in it and below, is processed once) and ends_sha256
    (of the ids of the conversations that end there, ascending, joined by
    commas).

    Equal conversations are counted before anything else. The others are
    sorted by their turns' ids, and neighbours form radix trees of about
    50,000 conversations; the few nodes that neighbouring trees share are
    merged by name. A single conversation's ids are one value in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turn_id = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 2 * LENGTH, "0"))
    placed = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("has_turn"), "turn", role.alias("role"), turn_id.alias("id")).alias("t"))
    if conversations is not None:
        placed = placed.unionByName(conversations.select("conv_id", F.lit(None).cast(placed.schema["t"].dataType).alias("t")))
    in_order = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["id"])
    keys = placed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("key"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    members = keys.groupBy("key", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").cast("long").alias("smallest"), ids.alias("ids")
    )
    paths = written(
        members.repartitionByRange("key").sortWithinPartitions("key", "block").select("key", "n", "smallest", "ids")
        .mapInPandas(_hash_members, "tree long, key binary, n long, smallest long, ends string")
    )
    by_tree = W.orderBy("tree")  # one row a tree
    edges = paths.groupBy("tree").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "tree", F.lag("last").over(by_tree).alias("before"), F.lead("first").over(by_tree).alias("after")
    )
    nodes = written(
        paths.groupBy("tree").cogroup(edges.groupBy("tree")).applyInPandas(_build, ", ".join(f"{c} {t}" for c, t in NODE.items()))
    )
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = nodes.where("name IS NOT NULL").groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.min("parent_name").alias("parent_name"), *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256"),
    )
    whole = nodes.where("name IS NULL").unionByName(shared)
    parents = shared.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("found"))
    below_shared = whole.where("parent_name IS NOT NULL").join(parents, "parent_name").withColumn("parent_conv_id", F.col("found"))
    return whole.where("parent_name IS NULL").unionByName(below_shared.select(whole.columns)).select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
