import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from payrisk.llm import token_alignment
from payrisk.llm.token_alignment import DOCUMENTS, LISTS, PAIRS, BothIds, SingleWindows, _measure, align_tokenizers, both_ids

TEXTS = [
    None, "", " ", "Same words here", "same  words\n\n here ", "<|endoftext|> x <s> </s> <0x41>", "a▁b", "naïve 日本語 \U0001f600 12345",
    "x" * 30_000, "The erheithe of theou. " * 300, "internationalisation, uncharacteristically", "Same words here", "\0 \x01", "﻿a  b",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def one_by_one(texts, byte_file, piece_file):
    """Every text's tokens compared byte by byte, without windows."""
    exact = Tokenizer.from_file(byte_file)
    exact.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    linked = []
    for text in texts:
        whole, sides = (" " + (text or "")).encode(), []
        for ids, to_bytes in [
            (exact.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in exact.id_to_token(i))),
            (pieces.encode(text or ""), lambda i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
             else pieces.id_to_piece(i).replace("▁", " ").encode()),
        ]:
            parts = [to_bytes(i) for i in ids]
            sides.append((ids, parts, [n for n, p in enumerate(parts) for _ in p]))
        (a, bytes_a, owner_a), (b, bytes_b, owner_b) = sides
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            linked.append(([], [], [], ""))
            continue
        links = sorted(set(zip(owner_a, owner_b)))
        groups, from_a, from_b = [], 0, 0
        for at in range(len(whole)):
            end_a = at + 1 == len(whole) or owner_a[at + 1] != owner_a[at]
            end_b = at + 1 == len(whole) or owner_b[at + 1] != owner_b[at]
            if end_a and end_b:
                groups.append(",".join(map(str, a[from_a : owner_a[at] + 1])) + "|" + ",".join(map(str, b[from_b : owner_b[at] + 1])))
                from_a, from_b = owner_a[at] + 1, owner_b[at] + 1
        linked.append((a, b, [(a[i], b[j]) for i, j in links], ";".join(groups)))
    counts = Counter(pair for _, _, links, _ in linked for pair in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (i, len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[p] == best[p[1]] for p in links),
         sum(counts[p] for p in links), groups)
        for i, (a, b, links, groups) in enumerate(linked)
    ]


@pytest.mark.parametrize("distinct", [300_000, 3])
def test_alignment_equals_comparing_every_byte(spark, files, distinct):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, windows string")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(tuple, align_tokenizers(docs, *files, distinct=distinct).select(columns).collect())) == one_by_one(TEXTS, *files)


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_texts_without_tokens_alone(spark, files):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "a▁b")], "doc_id long, text string")
    rows = sorted(map(tuple, align_tokenizers(docs, *files).collect()))
    assert rows == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 1, 2)]


def test_documents_of_a_block_are_returned_in_parts(files):
    both = both_ids(*files)
    both.learn(["Same", "words"])
    (a, b), (c, d) = both["Same"][0], both["words"][0]
    listed = [b"".join(np.frombuffer(i, "=u4").astype(both.listed_type).tobytes() for i in side) for side in ((a, c), (b, d))]
    n_a, n_b = [len(a) // 4, len(c) // 4], [len(b) // 4, len(d) // 4]
    met = np.unique([i << 32 | j for x, y in ((a, b), (c, d)) for i in np.frombuffer(x, "=u4").tolist() for j in np.frombuffer(y, "=u4").tolist()])
    rows = [{"block": 7, "kind": PAIRS, "at": int(i), "n": 10, "best": True} for i in met]
    rows.append({"block": 7, "kind": LISTS, "at": 0, "a": listed[0], "b": listed[1], "n_a": n_a, "n_b": n_b})
    rows += [{"block": 7, "kind": DOCUMENTS, "doc_id": str(i), "windows": w} for i, w in enumerate([[0, 1], [], [1], [0, 1, 0], [1, 1]])]
    schema = pa.schema([
        ("block", pa.int64()), ("kind", pa.int32()), ("at", pa.int64()), ("doc_id", pa.string()), ("windows", pa.list_(pa.int32())), ("a", pa.binary()),
        ("b", pa.binary()), ("n_a", pa.list_(pa.int32())), ("n_b", pa.list_(pa.int32())), ("n", pa.int64()), ("best", pa.bool_()),
    ])
    parts = list(_measure(*files, at_once=2)(pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=3)))
    assert [r["doc_id"] for p in parts for r in p.to_pylist()] == ["0", "1", "2", "3", "4"]
    assert [r["n_a"] for p in parts for r in p.to_pylist()] == [sum(n_a), 0, n_a[1], 2 * n_a[0] + n_a[1], 2 * n_a[1]]
    assert len(parts) >= 4
    assert not both  # words are remembered only while texts are encoded


@pytest.mark.parametrize("remembered, times", [(1_000_000, 1), (2, 2)])
def test_words_are_encoded_once_while_they_are_remembered(files, monkeypatch, remembered, times):
    both, encoded = both_ids(*files), []
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    monkeypatch.setattr(both, "encode", lambda words, alone: encoded.extend(words) or BothIds.encode(both, words, alone))
    singles = SingleWindows(both)
    for words in (["uncharacteristically", "Same", "a▁b"], ["here", "Same", "two  spaces", "a▁b"]):
        a, n_a, b, n_b = singles.of(pa.array(words))
        kept = [w for w in words if "▁" not in w and " " not in w]
        assert a.tolist() == [i for w in kept for i in both._words.ids(" " + w)]
        assert b.tolist() == [i for w in kept for i in both._pieces.encode(w)]
        assert [n > 0 for n in n_a] == [n > 0 for n in n_b] == [w in kept for w in words]
    assert encoded.count("Same") == times
