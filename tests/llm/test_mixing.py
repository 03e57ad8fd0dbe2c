import math
from collections import defaultdict

import pytest

from payrisk.llm.mixing import fit_exponent, mix_sources

SCHEMA = "doc_id long, text string, source string, block int, `mix_pass` string"


def corpus(spark):
    rows = [(i, "w " * 10, "big", i, "old") for i in range(600)] + [(1000 + i, "w " * 20, "mid", i, None) for i in range(100)]
    rows += [(2000 + i, "w " * 10, None, i, None) for i in range(100)] + [(3000, "", "void", 1, None), (3001, None, "void", 1, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_reach_their_weights_and_lose_no_document(spark):
    rows = mix_sources(corpus(spark), repetitions=3.0).collect()
    assert {r.doc_id for r in rows if r.mix_pass == 0} == {r.doc_id for r in corpus(spark).collect()}
    assert len({(r.doc_id, r.mix_pass) for r in rows}) == len(rows)
    tokens, weight = defaultdict(int), {}
    for r in rows:
        tokens[r.source] += len((r.text or "").split())
        weight[r.source] = r.mix_weight
        assert 0 <= r.mix_place <= 1
    assert tokens["big"] == 6000 and tokens[None] <= 3000
    exponent = 1 - math.log(3) / math.log(6)
    z = sum(p**exponent for p in (6, 2, 1))
    for source, p in (("big", 6), ("mid", 2), (None, 1)):
        assert weight[source] == pytest.approx(p**exponent / z, abs=1e-3)
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight[source], abs=0.02)
    assert weight["void"] == 0


def test_exponent_meets_the_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    df = spark.createDataFrame([(s,) for s in shares], "share double")
    a = fit_exponent(df, entropy=1.4)
    z = sum(s**a for s in shares)
    assert -sum(s**a / z * math.log2(s**a / z) for s in shares) == pytest.approx(1.4, abs=1e-4)
    assert fit_exponent(df, entropy=9.0) == 0.0
    assert fit_exponent(df, repetitions=1.0) == 1.0


def test_one_source_and_empty_table(spark):
    docs = corpus(spark)
    assert mix_sources(docs.where("source = 'big'")).count() == 600
    assert mix_sources(docs.where("source = 'void'")).count() == 2
    assert mix_sources(docs.limit(0)).count() == 0
