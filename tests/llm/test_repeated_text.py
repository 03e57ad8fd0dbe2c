import hashlib
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from payrisk.llm.repeated_text import remove_repeated
from payrisk.llm.suffix_sort import deep_shallow_order, trie_order


@given(st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=80), st.integers(0, 30))
def test_sorted_like_sorted(strings, shared):
    strings = [b"a" * shared + s for s in strings]
    assert [strings[i] for i in deep_shallow_order(strings)] == sorted(strings)
    assert [strings[i] for i in trie_order(strings, list(range(len(strings))))] == sorted(strings)


def expected(docs, n):
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(b[i : i + n] for b in data.values() for i in range(len(b) - n + 1))
    out = {}
    for k, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - n + 1):
            if seen[b[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[k] = (len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest())
    return out


def test_removed_bytes_match_a_count_of_all_strings(spark):
    rnd = random.Random(8)
    some = lambda n: "".join(rnd.choices("abcdefgh é", k=n))
    passages = [some(n) for n in (30, 49, 50, 51, 60, 75, 99, 120, 300)]
    docs = [None, "", "short", "x" * 49, "y" * 50, "z" * 51, "ab" * 100, some(400)]
    for _ in range(120):
        parts = [some(rnd.randint(0, 60))]
        for _ in range(rnd.randint(0, 4)):
            p = rnd.choice(passages)
            a = rnd.randint(0, len(p) // 3)
            parts += [p[a : len(p) - rnd.randint(0, len(p) // 3)], some(rnd.randint(0, 60))]
        docs.append("".join(parts))
    docs += [docs[20], docs[20], docs[21], docs[7][:200] + "!" + docs[7][201:]]
    rows = list(enumerate(docs))
    want = expected(rows, 50)
    got = remove_repeated(spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, key string, id int"), 50).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
