"""Byte-pair encoding of whole texts by a trie of their words, and back to text."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import collect_rarely

#: What marks a token that ends a word in the vocabulary file.
WORD_END = "</w>"
#: Added to the last character of a word, so that each symbol of a word is one character.
LAST = 0x1000
#: Characters of text that are encoded together, and of the strings whose ids a worker remembers, about.
TOGETHER, REMEMBERED = 1_000_000, 3_000_000
#: Rows that are decoded together.
DECODED = 500
#: Pairs of tokens that a worker remembers, at most.
PAIRS = 1_000_000


class WordTrie:
    """Distinct words as paths of symbols; below the last one that others share lies the whole word."""

    def __init__(self) -> None:
        self.root: dict[str, dict | str] = {}

    def insert(self, word: str) -> None:
        """Add a word that is not the beginning of another."""
        node = self.root
        for i, symbol in enumerate(word, 1):
            below = node.get(symbol)
            if below is None:
                node[symbol] = word
                return
            if isinstance(below, str):
                below = node[symbol] = {below[i]: below}
            node = below


class BytePairs:
    """Token ids of words, each prefix that several words share being encoded once.

    The encoding of a prefix ends in one token; the rest of it is the encoding
    of a shorter prefix. So the last tokens of all prefixes give the encoding
    of a word. A token can follow another if merging the two together leaves
    them as they are, which is remembered by pair.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        self.ids = {self._symbols(t): i.to_bytes(4, "little") for t, i in vocabulary.items()}
        self._ranks = {(self._symbols(a), self._symbols(b)): r for r, (a, b) in enumerate(merges)}
        self._longest = max(map(len, self.ids))
        self._fits: dict[tuple[str, str], bool] = {}

    @staticmethod
    def _symbols(token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        token = token[: -len(WORD_END)]
        return token[:-1] + chr(ord(token[-1]) + LAST)

    def merged(self, symbols: str) -> list[str]:
        """``symbols`` after all merges, the earliest learned and then the leftmost first."""
        parts = list(symbols)
        while len(parts) > 1:
            rank, at = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: str, token: str) -> bool:
        found = self._fits.get((before, token))
        if found is None:
            if len(self._fits) > PAIRS:
                self._fits.clear()
            found = self._fits[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return found

    def _extend(self, last: list[str], recent: str, symbols: str) -> str:
        """Add the last token of each further prefix to ``last``; ``recent`` is the end of the path so far."""
        ids, fits, longest = self.ids, self._fits, self._longest
        for symbol in symbols:
            recent = (recent + symbol)[-longest:]
            # Exactly one token fits; often it is the last one with this symbol.
            token, before = last[-1] + symbol, last[-1 - len(last[-1])]
            if token not in ids or not fits.get((before, token)):
                for start in range(len(recent) - 1, -1, -1):
                    token = recent[start:]
                    if token in ids:
                        before = last[start - len(recent)]
                        fit = fits.get((before, token))
                        if fit or fit is None and self._follows(before, token):
                            break
                else:
                    raise ValueError(f"the vocabulary cannot write {recent!r}")
            last.append(token)
        return recent

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Ids of every word, given without a mark at its end, as little-endian 32-bit numbers."""
        trie = WordTrie()
        for word in words:
            trie.insert(word[:-1] + chr(ord(word[-1]) + LAST))
        found = {}
        last = [""]  # of each prefix on the path from the root
        to_visit = [(1, "", s, b) for s, b in trie.root.items()]
        while to_visit:
            depth, recent, symbol, below = to_visit.pop()
            del last[depth:]
            if isinstance(below, dict):
                recent = self._extend(last, recent, symbol)
                to_visit += [(depth + 1, recent, s, b) for s, b in below.items()]
                continue
            word = below
            self._extend(last, recent, word[depth - 1 :])
            ids, end = [], len(word)
            while end:
                ids.append(self.ids[last[end]])  # from the last token to the first
                end -= len(last[end])
            found[word[:-1] + chr(ord(word[-1]) - LAST)] = b"".join(reversed(ids))
        return found


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit numbers, as the ``tokenizers`` library gives them.

    White space parts texts into strings that do not affect each other. That
    library lower-cases each distinct one and divides it into words; the words
    are encoded here.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._split = Tokenizer.from_file(path)
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self._any_special = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self._special}
        self._pairs = BytePairs(vocabulary, map(tuple, spec["model"]["merges"]))
        self._known: dict[str, bytes] = {"": b""}
        self._ids: dict[str, bytes] = {}  # of words
        self._held = 0

    def _words(self, string: str) -> list[str | bytes]:
        """The words of a string, each byte written as one character, and the ids of special tokens."""
        if string.isascii() and string.isalpha():
            return [string.lower()]
        out: list[str | bytes] = []
        for part in self._any_special.split(string) if self._special else [string]:
            if part in self._special:
                out.append(self._special[part])
            elif part:
                text = self._split.normalizer.normalize_str(part)
                out += [word for word, _ in self._split.pre_tokenizer.pre_tokenize_str(text)]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        if self._held > REMEMBERED:
            self._known, self._ids, self._held = {"": b""}, {}, 0
        known, ids = self._known, self._ids
        divided = [text.replace("\n", " ").split(" ") for text in texts]
        new = {s: self._words(s) for s in set().union(*divided) - known.keys()}
        ids |= self._pairs.encode({w for words in new.values() for w in words if isinstance(w, str)} - ids.keys())
        known |= {s: b"".join([ids[w] if isinstance(w, str) else w for w in words]) for s, words in new.items()}
        self._held += sum(map(len, new))
        return [b"".join([known[s] for s in strings]) for strings in divided]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of a worker share, with the strings it remembers."""
    collect_rarely()
    return TextEncoder(path)


def _groups(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts that together have a bounded length, or single longer ones."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ``ids`` of every row of ``docs``: the tokens of its whole text.

    ``ids`` is binary, each id a little-endian 32-bit number. No tokens are
    added; the text of a special token becomes that token. Null and empty
    texts have no ids. Repeated rows stay; other columns are ignored; an empty
    table gives no rows. Every worker reads the ``tokenizer`` file: byte-pair
    merges of lower-case words with marked ends.
    """

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            for part in _groups(texts):
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[part], "ids": encoder.encode(texts[part])})

    # As text, ids stay exact in pandas beside nulls.
    rows = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, ids binary")
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decode_ids(rows: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and ``decoded`` of every row: the text that its ``ids`` stand for.

    The file names no way to join tokens, so they are parted by spaces and keep
    their marks, as the ``tokenizers`` library does. No ids give empty text,
    null ids null.
    """

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        for frame in frames:
            for at in range(0, len(frame), DECODED):
                part = frame.iloc[at : at + DECODED]
                yield part.assign(decoded=[
                    None if ids is None else " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in part["ids"]
                ])

    kept = rows.select(F.col("doc_id").cast("string"), "ids").mapInPandas(decode, "doc_id string, ids binary, decoded string")
    return kept.withColumn("doc_id", F.col("doc_id").cast(rows.schema["doc_id"].dataType))
