import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payrisk.llm.packing import WordIds, best_fit, pack

TEXTS = [
    None, "", " ", "one", "a  b\n c \n\n d", "<|endoftext|> x <|endoftext|>", "don't stop  \t now ok\x1c \x85 end ",
    "naïve \U0001f600\U0001f600 日本語 12 3456 ...!! a", "word " * 3000, " ".join(str(i) for i in range(3000)), "same", "same",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_pieces_are_the_tokenizers_ids_without_gaps(spark, path):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = pack(docs.union(docs.where("doc_id = 9")), path, 512).collect()
    exact, texts = Tokenizer.from_file(path), defaultdict(list)
    filled = defaultdict(list)
    for r in rows:
        texts[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert sorted(texts) == list(range(len(TEXTS)))
    for i, found in texts.items():
        ids = np.array([*exact.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = {(r.piece, r.start, r.length) for r in found}
        assert len(found) == len(pieces) * (2 if i == 9 else 1)
        assert sum(p[2] for p in pieces) == len(ids) and all(p[2] == 512 for p in pieces if p[0])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in found)
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512


@settings(max_examples=30, deadline=None)
@given(st.text())
def test_ids_by_word_equal_the_tokenizers(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, exact = _pair(path)
    text = text.encode("utf-8", "ignore").decode()
    assert np.frombuffer(ids.encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


_PAIRS = {}


def _pair(path):
    return _PAIRS.setdefault(path, (WordIds(path), Tokenizer.from_file(path))) if path not in _PAIRS else _PAIRS[path]


def test_best_fit_by_length_needs_no_more_than_one_by_one():
    rnd = random.Random(5)
    for _ in range(50):
        lengths = sorted((rnd.choice([rnd.randint(1, 100), 30, 51]) for _ in range(300)), reverse=True)
        gaps = []
        for n in lengths:
            fit = min((g for g in gaps if g >= n), default=None)
            if fit is not None:
                gaps.remove(fit)
            gaps.append((100 if fit is None else fit) - n)
        counts = {n: lengths.count(n) for n in set(lengths)}
        used = defaultdict(int)
        for n, runs in best_fit(counts, 100).items():
            for (rank, seq, offset), end in zip(runs, [r[0] for r in runs[1:]] + [counts[n]]):
                for k in range(end - rank):
                    assert used[seq + k] == offset
                    used[seq + k] += n
        assert max(used.values()) <= 100 and sum(used.values()) == sum(lengths)
        assert len(used) <= len(gaps)


def test_empty_table(spark, path):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
