"""Remove passages that occur more than once in a corpus, found by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.shingles import mixed
from payrisk.llm.suffix_sort import common_prefixes, deep_shallow_order
from payrisk.session import written

#: Rows, with the elements of their arrays, of a table that is broadcast, at most; larger ones are shuffled.
BROADCAST_ROWS = 2_000_000
#: Suffixes sorted at once, unless more share an anchor.
TOGETHER = 20_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_EVEN = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def _sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Least of every ``n`` neighbours, from the minima to both ends of blocks of ``n``."""
    pad = -len(x) % n
    blocks = np.concatenate([x, np.full(pad, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, n)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - n + 1], ahead[n - 1 : len(x)])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the strings of half the ``length`` that are least in some ``length`` bytes.

    Which they are depends on those bytes alone, so equal passages have equal anchors.
    """
    half = length // 2
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    found, hashes = [], []
    # Long texts in overlapping parts, to bound memory.
    for start in range(0, len(data) - length + 1, 1 << 20):
        part = np.frombuffer(data, np.uint8)[start : start + (1 << 20) + length - 1]
        up = np.full(len(part), _ODD)
        up[0] = 1
        down = np.full(len(part), _EVEN)
        down[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * np.multiply.accumulate(up))])
        h = mixed((sums[half:] - sums[:-half]) * np.multiply.accumulate(down)[: len(part) - half + 1])
        least = _sliding_min(h, length - half + 1)
        # The greatest of the minima that a string takes part in is its own hash if it is least somewhere.
        width = length - half + 1
        ends = np.zeros(width - 1, np.uint64)
        reach = ~_sliding_min(~np.concatenate([ends, least, ends]), width)
        at = np.flatnonzero(reach == h)
        found.append(at + start)
        hashes.append(h[at])
    at, first = np.unique(np.concatenate(found), return_index=True)
    return at, np.concatenate(hashes)[first]


def repeated_around(lefts: list[bytes], rights: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings of ``length`` bytes reach to the left and right of each anchor; 0 and 0 if none holds it.

    ``rights`` are the suffixes from the anchors on, ``lefts`` what stands
    before them, reversed. In sorted order, strings that agree in their first
    bytes are neighbours. A string that begins l bytes before the anchor is
    repeated if another anchor agrees in l bytes to the left and the rest to
    the right.
    """
    n, half = len(rights), length // 2
    classes = []
    for strings in (lefts, rights):
        order = deep_shallow_order(strings)
        classes.append((order, common_prefixes(strings, order, length)))
    far, near = np.full(n, -1), np.full(n, -1)
    same = np.empty((2, n), np.int64)
    for left in range(length - half + 1):
        for side, depth in enumerate((left, length - left)):
            order, common = classes[side]
            same[side, order] = np.cumsum(common < depth)
        key = same[0] * (n + 1) + same[1]
        order = np.argsort(key, kind="stable")
        equal = key[order][1:] == key[order][:-1]
        twice = order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]
        far[twice] = left
        near[twice] = np.where(near[twice] < 0, left, near[twice])
    return np.where(far < 0, 0, far), np.where(far < 0, 0, length - near)


def _bounded(df: DataFrame, array: str | None = None) -> DataFrame:
    """A written table of numbers, broadcast if it is known to be small."""
    df = written(df)
    elements = F.sum(F.size(array)) if array else F.lit(0)
    size = df.agg((F.count(F.lit(1)) + F.coalesce(elements, F.lit(0))).alias("n")).first().n
    return F.broadcast(df) if size <= BROADCAST_ROWS else df


def _runs(spans: list) -> list[dict[str, int]]:
    """Overlapping and touching ``spans`` joined, in order."""
    runs: list[dict[str, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1]["end"]:
            runs[-1]["end"] = max(end, runs[-1]["end"])
        else:
            runs.append({"start": start, "end": end})
    return runs


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Runs of bytes in the different ``texts`` (id, text) that repeated strings cover: id and spans."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 200):
                part = frame.iloc[i : i + 200]
                found = [anchors(t.encode("utf-8"), length) for t in part["text"]]
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), [len(a) for a, _ in found]),
                    "at": np.concatenate([a for a, _ in found]), "anchor": np.concatenate([h for _, h in found]).view(np.int64),
                })

    def surround(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row_id, text, places in zip(frame["id"], frame["text"], frame["places"]):
                data = text.encode("utf-8")
                yield pd.DataFrame({
                    "anchor": [p["anchor"] for p in places], "id": row_id, "at": [p["at"] for p in places],
                    "before": [data[max(0, p["at"] - length // 2) : p["at"]][::-1] for p in places],
                    "after": [data[p["at"] : p["at"] + length] for p in places],
                })

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        left, right = repeated_around(frame["before"].tolist(), frame["after"].tolist(), length)
        at, hit = frame["at"].to_numpy(), right > 0
        return pd.DataFrame({"id": frame["id"], "start": at - left, "end": at + right})[hit]

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= TOGETHER:
                rows = pd.concat(held, ignore_index=True)
                whole = rows["anchor"].to_numpy() != rows["anchor"].iloc[-1]  # the last group may go on
                held = [rows[~whole]]
                if whole.any():
                    yield settle(rows[whole].reset_index(drop=True))
        if held and sum(map(len, held)):
            yield settle(pd.concat(held, ignore_index=True))

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "spans": [_runs(s) for s in frame["spans"]]})

    found = written(texts.mapInPandas(find, "id long, at long, anchor long"))
    twice = _bounded(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    places = written(found.join(twice, "anchor").groupBy("id").agg(F.collect_list(F.struct("at", "anchor")).alias("places")))
    suffixes = texts.join(_bounded(places.select("id")), "id", "left_semi").join(places, "id").mapInPandas(surround, "anchor long, id long, at long, before binary, after binary")
    return (
        suffixes.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sort, "id long, start long, end long")
        .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .mapInPandas(join, "id long, spans array<struct<start:long,end:long>>")
    )


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256
    (of the UTF-8 bytes left) and spans (start and end of each run). A string
    is repeated if it also starts anywhere else in any text, the same one
    included; all its occurrences go, judged on the texts as given.

    Texts that occur several times are one to the search and go whole if long
    enough. Anchors, picked by content at about one byte in fifty, lead to
    places where texts may agree; the suffixes there are sorted to tell how far.

    One row per row of ``docs``; null texts count as empty, and ids may repeat
    only with their text. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", _key(F.col("text")))
    long = rows.where(F.octet_length("text") >= length)
    copied = _bounded(long.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("id")).where("n > 1").select("key", "id"))
    single = long.join(copied, "key", "left_anti").select(F.col("doc_id").alias("id"), "text")
    one_each = long.join(copied.withColumnRenamed("id", "doc_id"), ["key", "doc_id"]).groupBy("doc_id").agg(F.first("text").alias("text"))
    spans = _bounded(repeated_spans(single.unionByName(one_each.withColumnRenamed("doc_id", "id")), length), "spans")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc_id, text, whole, spans in zip(frame["doc_id"], frame["text"], frame["whole"], frame["spans"]):
                data = text.encode("utf-8")
                runs = [{"start": 0, "end": len(data)}] if whole else list(spans) if spans is not None else []
                kept, last = hashlib.sha256(), 0
                for run in [*runs, {"start": len(data), "end": len(data)}]:
                    kept.update(data[last : run["start"]])
                    last = run["end"]
                found.append((doc_id, len(data), sum(r["end"] - r["start"] for r in runs), len(runs), kept.hexdigest(), runs))
            yield pd.DataFrame(found, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return (
        rows.join(copied.select("key", F.lit(True).alias("whole")), "key", "left")
        .join(spans.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "text", F.coalesce("whole", F.lit(False)).alias("whole"), "spans")
        .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>")
    )
