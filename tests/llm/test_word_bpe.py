import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payrisk.llm.word_bpe import BytePairs, TextEncoder, decode_ids, encode_texts

TEXTS = [
    None, "", " \n\t ", "One  two\nthree's", "<|endoftext|>x <|startoftext|>", "ΑΣ Σας ǅ İ é é", "a\x1cb\x85c d",
    "日本語 \U0001f600\U0001f600 12345 !!??", "a" * 50_000, "word " * 5_000, "same", "same",
]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_and_decoded_text_are_the_tokenizers(spark, path):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, decoded string")
    exact = Tokenizer.from_file(path)
    rows = decode_ids(encode_texts(docs.union(docs.where("doc_id = 3")), path), path).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(TEXTS)), 3])
    for r in rows:
        ids = exact.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == exact.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(empty, path), path).count() == 0


_ENCODERS = {}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aab 'tTé<|"), max_size=5))
def test_any_texts_encode_as_by_the_tokenizer(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, exact = _ENCODERS.setdefault(path, None) or (TextEncoder(path), Tokenizer.from_file(path))
    _ENCODERS[path] = ours, exact
    found = [np.frombuffer(ids, "<u4").tolist() for ids in ours.encode(texts)]
    assert found == [e.ids for e in exact.encode_batch(texts, add_special_tokens=False)]


def test_shared_prefixes_encode_as_merging_each_word_does():
    rnd = random.Random(3)
    for _ in range(30):
        vocabulary, merges = [*"abc", "a</w>", "b</w>", "c</w>"], []
        while len(merges) < 12:
            left, right = rnd.choice([t for t in vocabulary if not t.endswith("</w>")]), rnd.choice(vocabulary)
            if left + right not in vocabulary:
                merges.append((left, right))
                vocabulary.append(left + right)
        pairs = BytePairs({t: i for i, t in enumerate(vocabulary)}, merges)
        words = {"".join(rnd.choices("aabc", k=rnd.randint(1, 12))) for _ in range(200)}
        found = pairs.encode(words)
        assert found.keys() == words
        for word in words:
            assert found[word] == b"".join(pairs.ids[t] for t in pairs.merged(pairs._symbols(word + "</w>")))
