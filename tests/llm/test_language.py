import random

from hypothesis import given
from hypothesis import strategies as st

from payrisk.llm.language import identify_languages, learn, phrases, suffix_automaton
from payrisk.llm.jobs import document_languages

SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "ou"], "yb": ["sch", "ung", "ein", "ber", "ö"], "zc": ["ción", "os", "ll", "ñe", "ka"]}


def text(lang, seed, n=40):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 3))) for _ in range(n))


@given(st.text("abc", max_size=30), st.text("abcd", max_size=12))
def test_phrases_are_the_longest_substrings(sample, word):
    n = i = 0
    while i < len(word):
        k = max([k for k in range(1, len(word) - i + 1) if word[i : i + k] in sample], default=1)
        i, n = i + k, n + 1
    assert phrases(word, suffix_automaton(sample)) == n


def test_held_out_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    labelled = spark.createDataFrame(
        [(i, text(lang, i), lang, "") for lang in SYLLABLES for i in range(20)] + [(1, None, "xa", ""), (2, "123", "num", ""), (3, "x", None, "")], schema
    )
    samples = learn(labelled)
    assert sorted(samples) == ["xa", "yb", "zc"]
    docs = [(i, text(lang, 1000 + i), lang, "") for lang in SYLLABLES for i in range(30)]
    docs += [(i, t, "und", "") for i, t in enumerate([None, "", "12 34 -- _", "\U0001f600", "½ ②", "5² 10³ Ⅷ"])]
    rows = identify_languages(spark.createDataFrame([(i, *d[1:]) for i, d in enumerate(docs)], schema), samples).collect()
    assert [r.lang_pred for r in sorted(rows)] == [d[2] for d in docs]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in identify_languages(labelled, {}).collect()} == {"und"}


def test_accuracy_on_held_out_documents(spark, sf_small):
    truth = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang IS NOT NULL AND length(text) > 40")
    right = document_languages(spark, sf_small).where("held_out").join(truth, "doc_id").selectExpr("avg(cast(lang = lang_pred AS int))")
    assert right.first()[0] > 0.97
