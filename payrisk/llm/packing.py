"""Pack tokenized documents into training sequences of one length by best fit."""

from __future__ import annotations

import heapq
import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from payrisk.session import written

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers, at most.
REMEMBERED = 400_000
#: Parts that the pieces of one length are numbered in.
SHARDS = 64

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s\s|^\s|\s$")


class WordIds(dict):
    """Ids of byte-level BPE, as little-endian 32-bit numbers, by word with its leading space.

    No token crosses a single space between other characters, so a text's ids
    are those of its words in turn. Words are merged by tiktoken, several
    times faster than by the tokenizer that the file is for; any with a
    special token's text go to that tokenizer.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        # The vocabulary writes each byte as a printable character: itself, or the next from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self._special}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._exact = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if any(s in word for s in self._special):
            ids = self._exact.encode(word, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(word)
        found = np.array(ids, "<u4").tobytes()
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        parts = _LONE_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        return b"".join([self[parts[0]], *[self[" " + p] for p in parts[1:]]]) if text else b""


def cut(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length and ids_crc32.

    A document is the ids of its whole text and then id 0. One longer than
    ``capacity`` is cut into pieces of that length, the first being shorter
    if need be. Every worker reads the ``tokenizer`` file.
    """

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds(tokenizer)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                data = ids.encode(text or "") + b"\0\0\0\0"
                n = len(data) // 4
                first = n % capacity or capacity
                edges = [0, *range(first, n + 1, capacity)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(memoryview(data)[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(pieces, schema)


def best_fit(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int]]]:
    """Where the pieces of each length go: runs (first rank, first sequence, offset).

    Ranks number the pieces of a length; from a run's first rank on, piece and
    sequence numbers rise together. One superstep per length, longest first:
    its pieces are matched with their successors among the gaps, the smallest
    that hold them; among equal pieces the rank decides; gaps are updated.
    What no gap holds opens sequences. Equal gaps of neighbouring sequences
    are one entry, so the work depends on ``capacity`` and not on the number
    of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by size: first sequence, how many
    sizes: list[int] = []
    placed: dict[int, list[tuple[int, int, int]]] = {}
    opened = 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if not gaps[size]:
                insort(sizes, size)
            heapq.heappush(gaps[size], (first, n))

    for length in sorted(counts, reverse=True):
        rank, total, runs = 0, counts[length], []
        while rank < total:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                # As many new sequences as the rest fills, each holding as many pieces as fit.
                n = -(-(total - rank) // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            size = sizes[at]
            first, n = heapq.heappop(gaps[size])
            if not gaps[size]:
                sizes.pop(at)
            used = min(n, total - rank)
            runs.append((rank, first, capacity - size))
            leave(size, first + used, n - used)
            leave(size - length, first, used)
            rank += used
        placed[length] = runs
    return placed


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset:
    the pieces of ``cut``, and where each lies. The pieces of a sequence
    follow each other without gaps from offset 0. Null and empty texts are one
    piece of length 1. Repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no rows.

    Pieces are sorted by length across the cluster and numbered within each
    length in shards; only the number of pieces of each length, ``capacity``
    rows at most, is brought together to match them with gaps.
    """
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARDS)).cast("int")
    pieces = written(cut(docs, tokenizer, capacity).withColumn("shard", shard))
    in_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("length").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    firsts = in_shard.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed = {k: np.array(runs, np.int64).reshape(-1, 3) for k, runs in best_fit(counts, capacity).items()}

    ranked = pieces.withColumn(
        "rank", F.row_number().over(W.partitionBy("length", "shard").orderBy("doc_id", "piece")) - 1
    ).join(firsts, ["length", "shard"])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = (frame.pop("rank") + frame.pop("first")).to_numpy()
            sequence, offset = np.empty(len(frame), np.int64), np.empty(len(frame), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                runs = placed[length]
                run = runs[np.searchsorted(runs[:, 0], rank[rows], side="right") - 1]
                sequence[rows] = run[:, 1] + rank[rows] - run[:, 0]
                offset[rows] = run[:, 2]
            yield frame.assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{f} {t}" for f, t in pieces.select(columns).dtypes) + ", sequence_id long, offset long"
    return ranked.select(*columns, "rank", "first").mapInPandas(place, schema)
