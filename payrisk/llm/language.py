"""Language of a text by cross-parsing against labelled text."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

UNKNOWN = "und"
#: Labelled lines and characters that a language is learned from, at most.
SAMPLE_LINES, SAMPLE_CHARACTERS = 1000, 60_000
#: Words whose phrases a task remembers, at most.
REMEMBERED = 400_000

#: Characters such as fractions and raised digits, which count as parts of words but are no letters.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
_WORDS, _LETTERS = re.compile(r"[^\W\d_]+"), re.compile(rf"[^\W\d_{_NUMERALS}]+")


def _words(text: str) -> list[str]:
    """The runs of letters; the slower pattern is for the rare text that holds such numerals."""
    found = _WORDS.findall(text)
    return found if all(map(str.isalpha, found)) else _LETTERS.findall(text)


def _spelled(text: str) -> str:
    """The words of ``text`` in lower case, letters only, each after a space."""
    return "".join(" " + w for w in _words(text.lower()))


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``; state 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return moves


def phrases(word: str, moves: list[dict[str, int]]) -> int:
    """How many longest matches with the automaton's text, one after the other, make up ``word``."""
    n = i = 0
    while i < len(word):
        state, start = 0, i
        while i < len(word) and (state := moves[state].get(word[i], -1)) >= 0:
            i += 1
        i += i == start  # a letter that the language lacks
        n += 1
    return n


class _Parser(dict):
    """Place of every word in ``table``, which holds its letters and its phrases in each language."""

    def __init__(self, samples: tuple[str, ...]) -> None:
        super().__init__()
        self._languages = [suffix_automaton(s) for s in samples]
        self.table = np.zeros((1024, len(samples) + 1), np.int32)

    def __missing__(self, token: str) -> int:
        words = [" " + w for w in _words(token.lower())]
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = [sum(map(len, words)) - len(words), *[sum(phrases(w, a) for w in words) for a in self._languages]]
        self[token] = at
        return at

    def parse(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        places = [self[t] for t in text.split()]
        return self.table[places].sum(axis=0, dtype=np.int64)


_PARSERS: dict[tuple[str, ...], _Parser] = {}


def learn(labelled: DataFrame) -> dict[str, str]:
    """A sample of text for every ``lang`` in ``labelled``, spelled for parsing.

    At most ``SAMPLE_LINES`` lines, picked by their hash, and
    ``SAMPLE_CHARACTERS`` characters a language reach the driver and the
    workers. Null texts and languages are left out.
    """
    by_hash = W.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    picked = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.explode(F.split("text", "\n")).alias("text"))
        .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_LINES)
        .withColumn("before", F.sum(F.length("text")).over(by_hash) - F.length("text")).where(F.col("before") < SAMPLE_CHARACTERS)
    )
    samples: dict[str, str] = {}
    for r in picked.select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"), "place").orderBy("lang", "place").collect():
        samples[r.lang] = (samples.get(r.lang, "") + _spelled(r.text))[:SAMPLE_CHARACTERS]
    return {lang: s for lang, s in samples.items() if s}


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred and score.

    A text is parsed word by word into the longest phrases that occur in a
    language's sample; the language that needs the fewest phrases a letter
    wins, the first by name among equals. ``score`` falls from 1 as others
    come close: half of it is left to a language that needs as many phrases.
    Texts that are null or have no letter, and all texts if nothing was
    learned, are ``und`` with score 0. One row per row of ``docs``; other
    columns are ignored.
    """
    names = sorted(samples)
    texts = tuple(samples[n] for n in names)

    def identify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = _PARSERS.get(texts)
        if parser is None:
            _PARSERS.clear()
            parser = _PARSERS[texts] = _Parser(texts)
        for frame in frames:
            found = []
            for text in frame["text"]:
                letters, *counts = parser.parse(text or "")
                if letters and counts:
                    best = min(counts)
                    found.append((names[counts.index(best)], 1 / sum(2.0 ** -min(n - best, 1000) for n in counts)))
                else:
                    found.append((UNKNOWN, 0.0))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(identify, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
