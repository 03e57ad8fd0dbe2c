"""Align the tokens of two tokenizers over the same texts and count how often their ids meet."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from payrisk.llm.packing import WordIds
from payrisk.llm.text import collect_rarely
from payrisk.session import written

#: Distinct windows that the documents of one block have, about.
DISTINCT = 250_000
#: Bytes of a block's texts for each of them, about, which bounds a block whatever its words are.
BYTES = 32
#: Windows in a row of a block's list.
LISTED = 20_000
#: Windows of the documents that are measured and returned together, at most, unless it is one document.
AT_ONCE = 200_000
#: Kinds of rows of a block, in the order in which measuring reads them.
PAIRS, LISTS, DOCUMENTS = 0, 1, 2
MEASURES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
#: What the second vocabulary writes for a space.
SPACE = "▁"
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Texts with more than single spaces between other characters, where \s holds the same characters as in Python.
MORE_SPACES = r"\A\s|\s\s|\s\z".replace(r"\s", r"[\t-\r\x1c-\x1f\x{85}\p{Z}]")
#: Words whose ids a task remembers from one block to the next, at most, besides those of the present block.
REMEMBERED = 1_000_000
#: Columns of the rows of a block: its documents as numbers of windows, and the list of these windows.
NUMBERED = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.string()), ("windows", pa.list_(pa.int32())), ("at", pa.int64()), ("a", pa.binary()), ("b", pa.binary()),
    ("n_a", pa.list_(pa.int32())), ("n_b", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
])


class Vocabulary:
    """The bytes of every token: their number, whether a space comes first, and themselves."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])
        self.names = pa.array([str(i) for i in range(len(tokens))])

    def write(self, ids: np.ndarray, counts: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words of a text, cut by their sizes, are written by as many id sequences in a row, cut by their counts."""
        found = np.diff(np.append(0, self.sizes[ids].cumsum())[counts.cumsum()], prepend=0)
        same = found == sizes
        if same.any():
            data = np.frombuffer(self.tokens.take(pa.array(ids)).buffers()[2], np.uint8, found.sum())
            differ = data[np.repeat(same, found)] != text[np.repeat(same, sizes)]
            same[same] = ~np.logical_or.reduceat(differ, sizes[same].cumsum() - sizes[same])
        return same


class PlainWords(WordIds):
    """The byte-level vocabulary, no string standing for a special token."""

    def ids(self, text: str) -> list[int]:
        return self._fast.encode_ordinary(text)

    def tokens(self) -> list[bytes]:
        return [self._fast.decode_single_token_bytes(i) for i in range(self._fast.n_vocab)]


class BothIds(dict):
    """Windows of text, as ids of both tokenizers, by word without the space before it.

    No token of either vocabulary crosses a single space between other
    characters, so the ids of a text are those of its words in turn. No string
    stands for a special token.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece

        super().__init__()
        self._words = PlainWords(byte_file)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.first = Vocabulary(self._words.tokens())
        self.second = Vocabulary([
            bytes([int(p[1:-1], 16)]) if self._pieces.is_byte(i) else b"" if self._pieces.is_control(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(map(self._pieces.id_to_piece, range(self._pieces.get_piece_size())))
        ])

        #: Of ids in the lists of windows.
        self.listed_type = "=u2" if max(len(self.first.sizes), len(self.second.sizes)) <= 1 << 16 else "=u4"

    def listed(self, ids: bytes) -> np.ndarray:
        return np.frombuffer(ids, self.listed_type).astype(np.int64)

    def encode(self, words: list[str], alone: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each side's ids of all words in a row and how many each has, and which words both sides write back.

        Words with a space at their ends have to be ``alone``; the others are encoded as one text.
        """
        ids = [self._words.ids("".join([" " + w for w in words])), *[self._words.ids(" " + w) for w in alone]]
        words = words + alone
        text = np.frombuffer("".join([" " + w for w in words]).encode(), np.uint8)
        sizes = pc.binary_length(pa.array(words, pa.string())).to_numpy().astype(np.int64) + 1
        a = np.concatenate([np.array(i, "=u4") for i in ids])
        n_a = np.diff(np.searchsorted(self.first.sizes[a].cumsum(), sizes.cumsum(), "right"), prepend=0)
        # The pieces' tokenizer adds the leading space itself.
        pieces = self._pieces.encode(words, num_threads=1)
        b, n_b = np.fromiter(chain.from_iterable(pieces), "=u4"), np.fromiter(map(len, pieces), np.int64)
        return a, n_a, b, n_b, self.first.write(a, n_a, text, sizes) & self.second.write(b, n_b, text, sizes)

    def learn(self, words: Iterable[str]) -> None:
        """Remember the windows of new words; None where either side's tokens do not write the word back."""
        new = {w for w in words if w not in self}
        plain = [w for w in new if w and not (w[0].isspace() or w[-1].isspace())]
        others = list(new.difference(plain))
        a, n_a, b, n_b, whole = self.encode(plain, others)
        for word, known, of_a, of_b in zip(plain + others, whole.tolist(), _parts(a.tobytes(), 4 * n_a), _parts(b.tobytes(), 4 * n_b)):
            self[word] = windows(np.frombuffer(of_a, "=u4"), np.frombuffer(of_b, "=u4"), self.first, self.second) if known else None


def _parts(data: bytes, sizes: np.ndarray) -> list[bytes]:
    """``data`` cut into parts of these sizes."""
    ends = sizes.cumsum().tolist()
    return [data[i:j] for i, j in zip([0, *ends], ends)]


def spaced_words(text: str) -> list[str]:
    """What lies between the single spaces of a text, which has a space put before it."""
    first, *others = LONE_SPACE.split(" " + text)
    return [first[1:] if first.startswith(" ") else first, *others]


@lru_cache(maxsize=2)
def both_ids(byte_file: str, piece_file: str) -> BothIds:
    """Both tokenizers, read once by every worker."""
    collect_rarely()
    return BothIds(byte_file, piece_file)


def windows(a: np.ndarray, b: np.ndarray, first: Vocabulary, second: Vocabulary) -> list[tuple[bytes, bytes]]:
    """Ids of each window of a text, which begins where tokens of both sides begin with a space at the same byte."""
    starts_a, starts_b = first.sizes[a].cumsum() - first.sizes[a], second.sizes[b].cumsum() - second.sizes[b]
    marked_a, marked_b = first.spaced[a].nonzero()[0], second.spaced[b].nonzero()[0]
    starts_a, starts_b = starts_a[marked_a], np.append(starts_b[marked_b], -1)
    at_b = np.searchsorted(starts_b[:-1], starts_a)
    shared = starts_b[at_b] == starts_a
    cuts_a, cuts_b = (4 * marked_a[shared]).tolist(), (4 * marked_b[at_b[shared]]).tolist()
    if not cuts_a or cuts_a[0] or cuts_b[0]:
        cuts_a, cuts_b = [0, *cuts_a], [0, *cuts_b]
    bytes_a, bytes_b = a.tobytes(), b.tobytes()
    return [
        (bytes_a[i:j], bytes_b[k:m])
        for i, j, k, m in zip(cuts_a, [*cuts_a[1:], len(bytes_a)], cuts_b, [*cuts_b[1:], len(bytes_b)])
    ]


def _by_size(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Documents in a row, together while their texts have about ``size`` bytes."""
    part, found, total = 0, [], 0
    for batch in batches:
        parts = total + pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().cumsum(dtype=np.int64)
        total = int(parts[-1]) if len(parts) else total
        parts //= size
        cuts = [0, *(np.diff(parts).nonzero()[0] + 1).tolist(), len(parts)]
        for i, j in zip(cuts, cuts[1:]):
            if i < j:
                if found and parts[i] != part:
                    yield pa.concat_batches(found)
                    found = []
                part = parts[i]
                found.append(batch.slice(i, j - i))
    if found:
        yield pa.concat_batches(found)


def _words_of(docs: pa.RecordBatch) -> tuple[pa.Array, pa.ListArray]:
    """The ids of documents and the words of each, those with more than lone spaces last."""
    more = pc.match_substring_regex(docs["text"], MORE_SPACES)
    more = pc.fill_null(pc.or_(more, pc.equal(docs["text"], "")), True)
    plain, others = docs.filter(pc.invert(more)), docs.filter(more)
    words = pc.split_pattern(plain["text"], " ")
    of_others = pa.array([spaced_words(t) if t else [] for t in others["text"].to_pylist()], words.type)
    return pa.concat_arrays([plain["doc_id"], others["doc_id"]]), pa.concat_arrays([words, of_others])


class SingleWindows:
    """Both sides' ids of words that are one window each, remembered from block to block."""

    def __init__(self, both: BothIds) -> None:
        self._both = both
        self._forget()

    def _forget(self) -> None:
        self._words, self._a, self._b = pa.array([], pa.string()), *[pa.array([], pa.list_(pa.uint32()))] * 2

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each side's ids of all words in a row and how many each has: none where a word has other windows or none."""
        if len(self._words) > REMEMBERED:
            self._forget()
        at = pc.index_in(words, self._words)
        is_new = at.is_null()
        new = words.filter(is_new)
        if len(new):
            at = pc.replace_with_mask(at, is_new, pa.array(np.arange(len(self._words), len(self._words) + len(new)), pa.int32()))
            values = new.to_numpy(zero_copy_only=False).tolist()
            single = np.array([bool(w) and " " not in w and not (w[0].isspace() or w[-1].isspace()) for w in values], bool)
            *ids, whole = self._both.encode([w for w, is_single in zip(values, single) if is_single], [])
            self._words = pa.concat_arrays([self._words, new])
            self._a, self._b = (
                pa.concat_arrays([known, self._lists(i, n, whole, single)]) for known, i, n in ((self._a, *ids[:2]), (self._b, *ids[2:]))
            )
        found = [side.take(at) for side in (self._a, self._b)]
        return tuple(x for f in found for x in (f.flatten().to_numpy(), f.value_lengths().to_numpy().astype(np.int64)))

    @staticmethod
    def _lists(ids: np.ndarray, n: np.ndarray, whole: np.ndarray, single: np.ndarray) -> pa.ListArray:
        counts = np.zeros(len(single), np.int64)
        counts[single] = np.where(whole, n, 0)
        return pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()), pa.int32()), pa.array(ids[np.repeat(whole, n)], pa.uint32()))


def _blocks(first_file: str, second_file: str, distinct: int):
    """Documents as numbers of windows, in blocks that each list their distinct windows."""

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in NUMBERED], schema=NUMBERED)

    def one_block(both: BothIds, singles: SingleWindows, block: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_ids, lists = _words_of(docs)
        coded = lists.flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        a, n_a, b, n_b = singles.of(words)
        # The first window of every word and how many it has: none if it cannot be written back.
        count = (n_a > 0).astype(np.int64)
        first = count.cumsum() - count
        others = (count == 0).nonzero()[0]
        n_a, n_b = n_a[count > 0], n_b[count > 0]
        if len(others):
            values = words.take(pa.array(others)).to_pylist()
            both.clear()
            both.learn(values)
            found = [both[w] or [] for w in values]
            count[others] = [len(f) for f in found]
            first[others] = len(n_a) + count[others].cumsum() - count[others]
            if count[others].any():
                (more_a, more_n_a), (more_b, more_n_b) = map(_flat, zip(*chain.from_iterable(found)))
                a, n_a, b, n_b = np.append(a, more_a), np.append(n_a, more_n_a), np.append(b, more_b), np.append(n_b, more_n_b)

        # Documents with a word that cannot be written back have no tokens, and add no windows.
        n_words = pc.list_value_length(lists).to_numpy().astype(np.int64)
        ends = n_words.cumsum()
        unknown = np.append(0, (count[codes] == 0).cumsum())
        known = unknown[ends] == unknown[ends - n_words]
        codes = codes[np.repeat(known, n_words)]
        n = count[codes]
        numbers = np.repeat(first[codes] - n.cumsum() + n, n) + np.arange(n.sum())
        edges = np.append(0, n.cumsum())[np.append(0, np.where(known, n_words, 0).cumsum())]
        yield rows(
            len(doc_ids), block=pa.array(np.full(len(doc_ids), block)), doc_id=doc_ids,
            windows=pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(numbers, pa.int32())),
        )
        times = np.bincount(numbers, minlength=len(n_a))
        edges_a, edges_b = np.append(0, n_a.cumsum()), np.append(0, n_b.cumsum())
        for i in range(0, len(n_a), LISTED):
            j = min(i + LISTED, len(n_a))
            ids = {"a": a[edges_a[i] : edges_a[j]], "b": b[edges_b[i] : edges_b[j]]}
            numbers_of = {"n_a": n_a[i:j], "n_b": n_b[i:j], "times": times[i:j]}
            yield rows(
                1, block=pa.array([block]), at=pa.array([i]), **{k: pa.array([v.astype(both.listed_type).tobytes()]) for k, v in ids.items()},
                **{k: pa.array([v], NUMBERED.field(k).type) for k, v in numbers_of.items()},
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = both_ids(first_file, second_file)
        singles = SingleWindows(both)
        for i, docs in enumerate(_by_size(batches, BYTES * distinct)):
            yield from one_block(both, singles, (TaskContext.get().partitionId() << 32) + i, docs)

    return number


def meetings(a: np.ndarray, b: np.ndarray, first: Vocabulary, second: Vocabulary):
    """Where tokens overlap, for two id sequences that write the same bytes.

    Every byte position at which a token of either side ends closes one
    overlap. Returns the place in ``a`` and in ``b`` of each overlap's tokens,
    and whether both end there.
    """
    ends_a, ends_b = first.sizes[a].cumsum(), second.sizes[b].cumsum()
    ends = np.zeros((2, ends_a[-1] + 1), bool)
    ends[0, ends_a] = ends[1, ends_b] = True
    in_a, in_b = ends[:, ends.any(0)]
    return in_a.cumsum() - in_a, in_b.cumsum() - in_b, in_a & in_b


def _flat(values) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a list of windows in a row, and how many each has."""
    return np.frombuffer(b"".join(values), "=u4"), np.array([len(v) // 4 for v in values], np.int32)


def _joined(texts: pa.StringArray, ends: np.ndarray, separator: str) -> pa.StringArray:
    """Texts in a row joined up to each of ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), texts), separator)


def _aligned(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, ids: np.ndarray, times: np.ndarray, best: np.ndarray, first: Vocabulary, second: Vocabulary):
    """Of each listed window n_a, n_b, n_groups, n_links, n_best and count_sum, and its groups as text."""
    at_a, at_b, both = meetings(a, b, first, second)
    pair = np.searchsorted(ids, a[at_a] << 32 | b[at_b])
    links = np.stack([both, np.ones(len(pair), np.int64), best[pair], times[pair]], 1).astype(np.int64)
    begins = np.searchsorted(at_a, n_a.cumsum() - n_a)
    sides = [_joined(side.names.take(pa.array(ids)), at[both] + 1, ",") for side, ids, at in ((first, a, at_a), (second, b, at_b))]
    groups = _joined(pc.binary_join_element_wise(*sides, "|"), np.add.reduceat(both, begins, dtype=np.int64).cumsum(), ";")
    return np.column_stack([n_a, n_b, np.add.reduceat(links, begins)]), groups


def _measure(first_file: str, second_file: str, at_once: int = AT_ONCE):
    """Measure documents as they are read, after the pairs and the lists of their block."""

    def of_documents(docs: pa.RecordBatch, of_window: np.ndarray, texts: pa.StringArray) -> Iterator[pa.RecordBatch]:
        edges, numbers = docs["windows"].offsets.to_numpy(), docs["windows"].values.to_numpy()
        i = 0
        while i < len(docs):
            j = max(i + 1, int(np.searchsorted(edges, edges[i] + at_once, "right")) - 1)
            some, cuts = numbers[edges[i] : edges[j]], edges[i : j + 1] - edges[i]
            sums = np.concatenate([np.zeros((1, 6), np.int64), of_window[some].cumsum(0)])[cuts]
            groups = _joined(texts.take(pa.array(some)), cuts[1:], ";")
            yield pa.RecordBatch.from_arrays([docs["doc_id"][i:j], *map(pa.array, np.diff(sums, axis=0).T), groups], MEASURES)
            i = j

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = both_ids(first_file, second_file)
        both.clear()  # only the vocabularies are needed here
        block = None
        for batch in batches:
            blocks, kinds = batch["block"].to_numpy(), batch["kind"].to_numpy()
            cuts = (np.diff(blocks).astype(bool) | np.diff(kinds).astype(bool)).nonzero()[0] + 1
            for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if i == j:
                    continue
                if blocks[i] != block:
                    block, met, sums, texts = blocks[i], [], [np.zeros((0, 6), np.int64)], [pa.array([], pa.string())]
                part = batch.slice(i, j - i)
                if kinds[i] == PAIRS:
                    met.append([part[c].to_numpy(zero_copy_only=False) for c in ("at", "n", "best")])
                elif kinds[i] == LISTS:
                    met = [[np.concatenate(c) for c in zip(*met)]]
                    for a, b, n_a, n_b in zip(*[part[c] for c in ("a", "b", "n_a", "n_b")]):
                        counts, groups = _aligned(
                            both.listed(a.as_py()), both.listed(b.as_py()), n_a.values.to_numpy(), n_b.values.to_numpy(),
                            *met[0], both.first, both.second,
                        )
                        sums.append(counts)
                        texts.append(groups)
                else:
                    sums, texts = [np.concatenate(sums)], [pa.concat_arrays(texts)]
                    yield from of_documents(part, sums[0], texts[0])

    return measure


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, distinct: int = DISTINCT) -> DataFrame:
    """How the tokens of two tokenizers lie over every text.

    A text with a space before it is encoded by byte-level merges
    (``byte_file``, read by ``tokenizers``) and by pieces (``piece_file``, read
    by ``sentencepiece``); strings of special tokens are plain text. Returns
    doc_id, n_a and n_b (tokens), n_groups (parts between places where both
    sides end a token), groups (the ids of each, as ``a1,a2|b1;a3|b2,b3``),
    n_links (pairs of overlapping tokens), count_sum (over the links, how
    many links of the whole table have the same two ids) and n_best (links
    whose two ids meet most often for that id of the second side, ties
    included).

    Null and empty texts, and those that either side cannot write back, have
    no tokens: zeros and empty groups. Repeated rows stay; other columns are
    ignored; an empty table gives no rows.

    Texts are divided into windows at spaces that begin a token on both sides.
    Neighbouring documents form blocks of about ``distinct`` distinct windows,
    each of which is aligned once. Only the counts of id pairs of each
    block are joined with those of the whole table. Of a block, a task holds the distinct
    windows; its documents are read and returned a part at a time.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    # As text, ids stay exact in pandas beside nulls.
    numbered = written(docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(
        _blocks(byte_file, piece_file, distinct),
        "block long, doc_id string, windows array<int>, at long, a binary, b binary, n_a array<int>, n_b array<int>, times array<long>",
    ))

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = both_ids(byte_file, piece_file)
        for frame in frames:
            for block, a, b, sizes, times in zip(*[frame[c] for c in ("block", "a", "b", "n_a", "times")]):
                a, b = both.listed(a), both.listed(b)
                at_a, at_b, _ = meetings(a, b, both.first, both.second)
                ids, place = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
                n = np.bincount(place, np.repeat(times, sizes)[at_a])
                yield pd.DataFrame({"block": block, "a": ids >> 32, "b": ids & 0xFFFFFFFF, "n": n.astype(np.int64)})

    lists = numbered.where("at IS NOT NULL").select("block", "a", "b", "n_a", "times")
    in_block = written(lists.mapInPandas(pairs, "block long, a long, b long, n long").groupBy("block", "a", "b").agg(F.sum("n").alias("n")))
    counts = in_block.groupBy("a", "b").agg(F.sum("n").alias("n"))
    # A second-side id meets at most as many ids as the first vocabulary has.
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(W.partitionBy("b")))
    met = in_block.select("block", "a", "b").join(counts, ["a", "b"])

    rows = numbered.select(
        "block", F.when(F.col("at").isNull(), DOCUMENTS).otherwise(LISTS).alias("kind"), "at", "doc_id", "windows", "a", "b", "n_a", "n_b",
    ).unionByName(
        met.select("block", F.lit(PAIRS).alias("kind"), F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("at"), "n", "best"),
        allowMissingColumns=True,
    )
    return rows.repartition("block").sortWithinPartitions("block", "kind", "at").mapInArrow(
        _measure(byte_file, piece_file),
        "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    ).withColumn("doc_id", F.col("doc_id").cast(id_type))
