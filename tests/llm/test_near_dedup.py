import random
import re

import numpy as np
import pandas as pd

from payrisk.llm import near_dedup
from payrisk.llm.components import connected_components
from payrisk.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, id string, node int"


def expected(docs, words, percent):
    sets = {}
    for i, text in docs:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {i: (len(sets[i]), group[i]) for i in ids}


def corpus(seed=3):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    common = rnd.sample(vocabulary, 40)
    docs = []
    for _ in range(60):
        base = rnd.sample(vocabulary, rnd.randint(30, 200))
        for _ in range(rnd.choice([1, 1, 2, 4, 12])):
            text = list(base)
            for _ in range(rnd.randint(0, len(text) // 25)):
                text[rnd.randrange(len(text))] = rnd.choice(vocabulary)
            docs.append(" ".join(text))
    docs += [" ".join(common + rnd.sample(vocabulary, 9)) for _ in range(150)]  # much in common, yet apart or nearly so
    docs += [None, "", " \n", "One", "one", "a b", "A  B", "b a", "É x y z", "é x y z", docs[0], docs[0].upper()]
    rnd.shuffle(docs)
    return list(enumerate(docs))


def test_groups_match_all_pairs(spark):
    docs = corpus()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA)
    for words, percent in ((4, 80), (5, 80)):
        want = expected(docs, words, percent)
        rows = near_duplicates(table, words, percent).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert (r.n_shingles, r.component_id) == want[r.doc_id]
            assert r.kept == (r.doc_id == r.component_id)


def test_large_nodes_lose_no_link(spark, monkeypatch):
    # Blocks of a few members, so that nodes are divided and rare shingles thin them out.
    monkeypatch.setattr(near_dedup, "BLOCK", 1500)
    docs = corpus(5)
    want = expected(docs, 4, 80)
    rows = near_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want


def test_links_within_common_boilerplate_are_found(spark):
    # Sets are 0.71 alike through their common text; each pair shares a little more and is just over the limit.
    rnd, docs = random.Random(8), []
    common = [f"c{i}" for i in range(400)]
    for pair in range(200):
        shared = [f"p{pair}.{i}" for i in range(28)]
        docs += [" ".join(common + shared + [f"o{pair}.{side}.{i}" for i in range(52)]) for side in range(2)]
    rnd.shuffle(docs)
    docs = list(enumerate(docs))
    partner = {}
    for i, text in docs:
        partner.setdefault(text.split()[400], []).append(i)
    rows = near_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA), 4, 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: min(pair) for pair in partner.values() for i in pair}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (8, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
    assert len(rows) == 71


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intersections_and_undivided_cells():
    rnd = np.random.default_rng(2)
    sets = [np.unique(rnd.integers(0, 60, n).astype(np.uint64)) for n in (1, 5, 30, 80, 80)]
    xs, ys = np.array([0, 3]), np.arange(5)
    common = near_dedup._common(sets, xs, ys)
    assert all(common[i, y] == len(np.intersect1d(sets[x], sets[y])) for i, x in enumerate(xs) for y in ys if x != y)
    cells = [1, 1, 2, 3, 3, 3, 3, 4]
    frames = [pd.DataFrame({"cell": cells[i:j]}) for i, j in ((0, 1), (1, 4), (4, 4), (4, 6), (6, 8))]
    cut = [f["cell"].tolist() for f in near_dedup._whole_cells(iter(frames))]
    assert sum(cut, []) == cells
    assert all(a[-1] != b[0] for a, b in zip(cut, cut[1:]))
