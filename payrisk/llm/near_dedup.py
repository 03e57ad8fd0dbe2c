"""Near-duplicate documents by a chosen-path similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from payrisk.llm.components import connected_components
from payrisk.llm.shingles import mixed, shingle_set
from payrisk.session import written

#: Minwise tokens kept of a document; paths choose among them.
TOKENS = 64
#: Tokens on the path to a node.
DEPTH = 3
#: Shingles of the members of a block, each member taken as ``SHORT`` more.
BLOCK, SHORT = 500_000, 200
#: Chance to miss a pair just as similar as asked for.
MISSES = 1e-6
#: Equal tokens, as a part of the similarity asked for, under which a pair is
#: not compared in full: five standard deviations below what is expected.
DOUBT = 0.68
#: Texts whose shingles leave a task together.
TEXTS = 200
#: Ids that are broadcast to pick out documents, at most: 16 MB.
BROADCAST_IDS = 2_000_000

_KEYS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64))[:, None]


def _trees(alike: float) -> int:
    """Trees in which a pair ``alike`` enough, and not ruled out by ``DOUBT``, meets in a node but for a chance of ``MISSES``.

    All trees choose among the same tokens, so the chance is taken over the
    number of tokens that the pair has in common.
    """
    common = range(max(DEPTH, math.ceil(DOUBT * alike * TOKENS)), TOKENS + 1)
    odds = [(math.comb(TOKENS, n) * alike**n * (1 - alike) ** (TOKENS - n), 1 - math.comb(n, DEPTH) / math.comb(TOKENS, DEPTH)) for n in common]
    return next(trees for trees in count(1) if sum(p * apart**trees for p, apart in odds) <= MISSES)


def _minwise(shingles: np.ndarray) -> np.ndarray:
    """The least of the shingles under each of ``TOKENS`` orders, as 32-bit numbers."""
    step = max(1, 1_000_000 // len(shingles))
    parts = [((shingles ^ _KEYS[i : i + step]) * (_KEYS[i : i + step] | np.uint64(1))).min(axis=1) for i in range(0, TOKENS, step)]
    return (np.concatenate(parts) >> np.uint64(32)).astype("<u4")


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                s = shingle_set(text, words)
                if len(s):
                    rows.append((doc_id, len(s), int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64)), _minwise(s).tobytes()))
                else:
                    rows.append((doc_id, 0, 0, 0, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "digest2", "tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, digest long, digest2 long, tokens binary"
    )


def _nodes(sketches: DataFrame, trees: int, depth: int) -> DataFrame:
    """Node of every document in every tree after ``depth`` tokens: id, node, size of its set and a bit of each token."""
    order = np.argsort(mixed(np.arange(trees * TOKENS, dtype=np.uint64)).reshape(trees, TOKENS), axis=1)[:, :depth]

    def branch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                tokens = np.frombuffer(b"".join(frame["tokens"]), "<u4").reshape(-1, TOKENS).astype(np.uint64)
                node = np.broadcast_to(np.arange(trees, dtype=np.uint64), (len(frame), trees))
                for level in range(depth):
                    node = mixed(node * np.uint64(0x9E3779B97F4A7C15) + tokens[:, order[:, level]])
                bits = np.packbits((tokens & np.uint64(1)).astype(bool), axis=1).view(np.int64).ravel()
                yield pd.DataFrame({
                    "id": np.repeat(frame["id"].to_numpy(), trees), "node": node.ravel().view(np.int64),
                    "size": np.repeat(frame["n_shingles"].to_numpy(), trees), "bits": np.repeat(bits, trees),
                })

    return sketches.select("id", "tokens", "n_shingles").mapInPandas(branch, "id long, node long, size long, bits long")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    pairs = written(pairs)
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["doc_id"], "shingles": [shingle_set(t, words).tobytes() for t in frame["text"]]})

    found = written(
        docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("id"), "left_semi").mapInPandas(sets, "id long, shingles binary")
    )
    left = found.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = found.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            similar = []
            for x, y in zip(frame["of_a"], frame["of_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= percent * (len(both) - common))
            yield frame.loc[similar, ["a", "b"]]

    return written(pairs.join(right, "b").join(left, "a").select("a", "b", "of_a", "of_b").mapInPandas(compare, "a long, b long"))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) without those that sizes or minwise tokens rule out."""
    side = lambda name: sketches.select(
        F.col("id").alias(name), F.col("tokens").alias(f"tokens_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    def alike(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x, y = (np.frombuffer(b"".join(frame[c]), "<u4").reshape(-1, TOKENS) for c in ("tokens_a", "tokens_b"))
                yield frame.loc[(x == y).mean(axis=1) >= DOUBT * percent / 100, ["a", "b"]]

    sized = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(sized).mapInPandas(alike, "a long, b long")


def _whole_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames of rows in the order of their cell, cut anew so that no cell is divided."""
    held = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame["cell"].to_numpy() == frame["cell"].iloc[-1]
        if not last.all() or (held and held[-1]["cell"].iloc[-1] != frame["cell"].iloc[-1]):
            yield pd.concat([*held, frame[~last]], ignore_index=True)
            held = []
        held.append(frame[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def _cells(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Members of nodes with several components, dealt into cells that one task can compare.

    A cell takes two blocks of a node; ``x`` marks rows of the first, which
    leaves out the node's largest component, ``y`` those of the second. Every
    pair of different components in a node meets in a cell. Nodes of one block,
    nearly all, make one cell. From larger ones, members without a rare
    shingle in common with another component go first.
    """
    weight = F.col("size") + SHORT
    groups = members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    mixed_nodes = groups.groupBy("node").agg(
        F.count(F.lit(1)).alias("components"), F.max(F.struct("n", "component", "weight")).alias("main"), F.sum("weight").alias("weight"),
    ).where("components > 1").select(
        "node", F.col("main.component").alias("main"), F.ceil(F.col("weight") / BLOCK).alias("ys"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK).alias("xs"),
    )
    placed = written(members.join(mixed_nodes, "node"))
    crowded = placed.where("ys > 1")
    if not crowded.isEmpty():
        rare = _sharing_rare(written(crowded.select("id", "component").distinct()), texts, words, percent)
        placed = written(placed.where("ys = 1").unionByName(crowded.join(rare, "id", "left_semi")))
    other = F.col("component") != F.col("main")
    block = lambda n: F.pmod(F.xxhash64("id"), n)
    one = placed.where("ys = 1").select(F.col("node").alias("cell"), "id", "component", "size", "bits", other.alias("x"), F.lit(True).alias("y"))
    many = placed.where("ys > 1")
    cell = F.xxhash64("node", "i", "j").alias("cell")
    xs = many.where(other).withColumn("i", block(F.col("xs"))).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ys") - 1)))
    ys = many.withColumn("j", block(F.col("ys"))).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("xs") - 1)))
    side = lambda rows, x: rows.select(cell, "id", "component", "size", "bits", F.lit(x).alias("x"), F.lit(not x).alias("y"))
    return one.unionByName(side(xs, True)).unionByName(side(ys, False))


def _doubtful(cells: DataFrame, percent: int) -> DataFrame:
    """Rows of ``cells`` that sizes and bits allow to be similar to one of another component in the cell."""
    alike = percent / 100
    # Bits in which similar sets differ at most: five standard deviations over what is expected.
    differ = TOKENS * (1 - alike) / 2 + 5 * math.sqrt(TOKENS * (1 - alike * alike) / 4)

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_cells(frames):
            cell, component, size, x, y = (frame[c].to_numpy() for c in ("cell", "component", "size", "x", "y"))
            bits = frame["bits"].to_numpy().view(np.uint64)
            near = np.zeros(len(frame), bool)
            edges = np.flatnonzero(np.diff(cell, prepend=~cell[0], append=~cell[-1]))
            for lo, hi in zip(edges, edges[1:]):
                ys = lo + np.flatnonzero(y[lo:hi])
                xs = lo + np.flatnonzero(x[lo:hi])
                step = max(1, 1_000_000 // max(1, len(ys)))
                for i in range(0, len(xs), step):
                    part = xs[i : i + step, None]
                    found = (np.bitwise_count(bits[part] ^ bits[ys]) <= differ) & (component[part] != component[ys])
                    found &= 100 * np.minimum(size[part], size[ys]) >= percent * np.maximum(size[part], size[ys])
                    near[part[found.any(axis=1), 0]] = True
                    near[ys[found.any(axis=0)]] = True
            yield frame.loc[near, ["cell", "id", "component", "x", "y"]]

    return _by_cell(cells).mapInPandas(look, "cell long, id long, component long, x boolean, y boolean")


def _common(sets: list[np.ndarray], xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``xs`` with the sets ``ys``; meaningless for a set with itself."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    place = np.cumsum(shared) - 1
    keep = shared[shingle]
    owner, column = owner[keep], place[shingle[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(xs), len(ys)), np.float32)
    n_shared = int(shared.sum())
    width = min(n_shared, max(1, 4_000_000 // len(sets)))
    for first in range(0, n_shared, max(1, width)):
        lo, hi = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[lo:hi], column[lo:hi] - first] = 1
        common += held[xs] @ held[ys].T
    return common


def _joining(cells: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between components, found by comparing whole sets in every cell.

    A cell gives no more links than it takes to join its components, fewer
    than it has members, however many pairs are similar.
    """

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["doc_id"], "shingles": [shingle_set(t, words).tobytes() for t in frame["text"]]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_cells(frames):
            ids, links = frame["id"].to_numpy(), []
            cell, component, x, y = (frame[c].to_numpy() for c in ("cell", "component", "x", "y"))
            edges = np.flatnonzero(np.diff(cell, prepend=~cell[0], append=~cell[-1]))
            for lo, hi in zip(edges, edges[1:]):
                found = [np.frombuffer(s, np.uint64) for s in frame["shingles"].iloc[lo:hi]]
                size = np.array([len(s) for s in found])
                xs, ys = np.flatnonzero(x[lo:hi]), np.flatnonzero(y[lo:hi])
                if not len(xs) or not len(ys):
                    continue
                common = _common(found, xs, ys).astype(np.int64)
                similar = 100 * common >= percent * (size[xs][:, None] + size[ys] - common)
                of = component[lo:hi]
                i, j = np.nonzero(similar & (of[xs][:, None] != of[ys]))
                group = {}

                def top(c: int) -> int:
                    while c in group:
                        c = group[c]
                    return c

                for a, b in zip(xs[i], ys[j]):
                    of_a, of_b = top(of[a]), top(of[b])
                    if of_a != of_b:
                        group[of_a] = of_b
                        links.append((ids[lo + a], ids[lo + b]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    cells = written(cells)
    wanted = written(cells.select("id").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    found = written(texts.join(wanted, F.col("doc_id") == F.col("id"), "left_semi").mapInPandas(sets, "id long, shingles binary"))
    return written(_by_cell(cells.join(found, "id")).mapInPandas(compare, "a long, b long"))


def _sharing_rare(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Ids of ``members`` (id, component) that may be similar to one of another component.

    Every set is ordered by how few members hold a shingle. The first shingle
    that two similar sets share comes so early in both that enough are left
    for their intersection; whoever shares no such shingle with another
    component is similar to none of it.
    """

    def explode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), TEXTS):
                part = frame.iloc[i : i + TEXTS]
                sets = [shingle_set(t, words) for t in part["text"]]
                yield pd.DataFrame({"id": np.repeat(part["doc_id"].to_numpy(), [len(s) for s in sets]), "shingle": np.concatenate(sets).view(np.int64)})

    chosen = texts.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    held = written(chosen.mapInPandas(explode, "id long, shingle long").distinct())
    of_one = W.partitionBy("id")
    placed = held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")), "shingle").select(
        "id", "shingle", F.count(F.lit(1)).over(of_one).alias("size"),
        F.row_number().over(of_one.orderBy(F.desc("holders"), F.desc("shingle"))).alias("ahead"),
    )
    early = written(placed.where(F.col("ahead") * 100 >= F.col("size") * percent).join(members, "id"))
    between = early.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return early.join(between.select("shingle"), "shingle").select("id").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    A document's set holds the runs of ``words`` words in its whole text, A-Z
    taken as a-z; with fewer words, all of them as one run. Documents are
    linked if their sets' intersection is ``percent`` hundredths of their
    union or more. Returns doc_id, n_shingles, component_id (the least doc_id
    reachable by links) and kept (whether the document is that one).

    Equal sets are first joined into one. Then independent trees branch the
    documents by their minwise tokens, chosen in an order of the tree's own.
    In every node all members are compared with the least. Where that leaves
    more than one component in a node, its members are compared with those of
    other components by their whole sets, within tasks that return only links
    that join components, never a row for each pair. The number of trees
    follows from ``MISSES``. Links count only if the whole sets confirm them.

    One row per row of ``docs``; rows that repeat an id belong together if
    their texts do. Null, empty and blank texts have no shingles and link with
    nothing. Other columns are ignored.
    """
    rows = written(_sketches(docs, words))
    key = ["digest", "digest2", "n_shingles"]
    sketches = written(
        rows.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"))
    )
    texts = docs.select("doc_id", "text")

    # Nodes of one member have nothing to compare.
    nodes = _nodes(sketches, _trees(percent / 100), DEPTH)
    least = nodes.groupBy("node").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    nodes = written(nodes.join(least.drop("most"), "node"))
    stars = nodes.where("id > least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(_possible(stars, sketches, percent), texts, words, percent)

    members = nodes.join(connected_components(links), "id", "left").select("node", "id", "size", "bits", F.coalesce("component", "id").alias("component"))
    cells = _cells(written(members), texts, words, percent)
    links = links.unionByName(_joining(_doubtful(cells, percent), texts, words, percent))

    component = connected_components(links).withColumnRenamed("id", "of")
    groups = sketches.select(*key, "id").join(component, F.col("id") == F.col("of"), "left").select(
        *key, F.coalesce("component", "id").alias("component_id")
    )
    linked = rows.drop("tokens").join(groups, key, "left")
    found = F.coalesce("component_id", "doc_id")
    return linked.select("doc_id", "n_shingles", found.alias("component_id"), (F.col("doc_id") == found).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with their own columns."""
    dropped = written(near_duplicates(docs, words, percent).where("NOT kept").select("doc_id"))
    return docs.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "doc_id", "left_anti").select(*docs.columns)
