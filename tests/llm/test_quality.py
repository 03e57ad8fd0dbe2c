import random
import re
from collections import Counter

from payrisk.llm.quality import judge_quality, keep_quality

SCHEMA = "doc_id long, text string, n_words string"
PROSE = " ".join(f"word{i} and{i} the text{i}" for i in range(30))
TEXTS = [
    None, "", " \t\n ", "one", "one two three", "a b c a b c a b c", "a a a a a", "x # $ y\n\n x # $ y \nz\nz\n \n ",
    PROSE, PROSE + "\n" + PROSE, "é ü \x0b \U0001f600 <b>|&|</b>\x85end", "a b c d\na b c d\nq a b c",
    " ".join(str(i % 97) for i in range(5000)), " ".join(f"{i}###" for i in range(400)),
]


def expected(text):
    text = text or ""
    w = re.findall("[^\x20\x09-\x0d]+", text)
    grams = Counter(zip(w, w[1:], w[2:]))
    inside = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    failed = len(w) < 50 or 100 * len(inside) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def labels(spark, ids):
    return spark.createDataFrame([(i, 1) for i in ids] + [(None, 1), (999, None), (998, 1)], "doc_id long, quality int")


def test_counts_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    rows = judge_quality(docs.union(docs), labels(spark, [8])).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(TEXTS[r.doc_id]), r.doc_id
        assert not (r.kept and r.base_failed)


def test_junk_is_rejected_and_prose_kept(spark):
    vocabulary = [a + b for a in "bcdfghklm" for b in ("an", "ely", "ing", "or", "ast", "um", "ille")]
    rows = [random.Random(i).sample(vocabulary, 60) for i in range(30)]
    prose, junk = [" ".join(r) for r in rows[:20]], [" ".join(w + "###" for w in r) for r in rows[20:]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(prose + junk)], SCHEMA)
    kept = keep_quality(docs, labels(spark, range(10)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, PROSE, "x")], SCHEMA)
    assert judge_quality(docs, labels(spark, [])).first().kept
    assert judge_quality(docs.limit(0), labels(spark, [1])).count() == 0
