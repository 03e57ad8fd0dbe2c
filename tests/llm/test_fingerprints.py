import random
import time

import pytest
from pyspark.sql import functions as F

from payrisk.llm.fingerprints import compare_versions, likeness


def test_likeness_is_that_of_the_paragraph_sets(spark):
    rnd, rows = random.Random(4), []
    for i in range(60):
        base = [f"line {i} {k}" for k in range(rnd.choice([1, 3, 10, 40, 300]))]
        new = [x if rnd.random() > 0.3 else x + "!" for x in base] + ["more"] * rnd.randint(0, 2)
        rows.append((i, "\n".join(base), "\n \n".join(new), None))
    rows += [(100, None, "", "a"), (101, "a\na\nb", "b\na", None), (102, "a", None, ""), (103, "x" * 100_000, "x" * 100_000, "y")]
    df = spark.createDataFrame(rows, "doc_id long, old string, new string, other string")
    got = compare_versions(df, "old", "new", "other")
    assert got.columns[:4] == df.columns
    lines = lambda t: {x for x in (t or "").split("\n") if x.strip()}
    for r in got.collect():
        for side in ("new", "other"):
            a, b = lines(r.old), lines(r[side])
            assert r[f"{side}_likeness"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert lines(r.old) != lines(r.new) or r.old_fingerprint == r.new_fingerprint
        assert lines(r.old) == lines(r.new) or r.old_fingerprint != r.new_fingerprint


def test_an_edit_leaves_the_rest_of_a_long_line_alike(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choices("etaoinshrdlucmg", k=rnd.randint(2, 8)))
    texts = [" ".join(word() for _ in range(400)), "".join(rnd.choices("0123456789abcdef", k=3000))]
    rows = [(t, t[: len(t) // 2] + t[: len(t) // 2][::-1], "new " + t) for t in texts]
    for r in compare_versions(spark.createDataFrame(rows, "old string, half string, moved string"), "old", "half", "moved").collect():
        assert 0.2 < r.half_likeness < 0.5
        assert 0.6 < r.moved_likeness < 1


def test_empty_table(spark):
    assert compare_versions(spark.createDataFrame([], "old string, new string"), "old", "new").count() == 0


def test_work_grows_with_the_number_of_paragraphs(spark):
    def seconds(paragraphs: int, texts: int) -> float:
        digests = lambda seed: F.transform(F.sequence(F.lit(1), F.lit(paragraphs)), lambda i: F.xxhash64("id", i, F.lit(seed)))
        start = time.perf_counter()
        assert spark.range(0, texts, 1, 4).select(likeness(digests(1), digests(2)).alias("x")).agg(F.max("x")).first()[0] == 0
        return time.perf_counter() - start

    short, long = (min(seconds(n, 12_000 // n) for _ in range(2)) for n in (30, 600))
    assert long < 2 * short
