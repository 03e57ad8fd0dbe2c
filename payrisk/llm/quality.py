"""Quality rules: counts that betray junk, and likeness to trusted text."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import SPACES, let, words

SYMBOLS = "#*$%&|<>"
#: Hash buckets of the two multinomials.
BUCKETS = 4096
#: Trusted documents that the target multinomial is fitted on, at most. It
#: bounds the broadcast of their ids; corpus counts cover every document.
TRUSTED = 50_000
#: N-grams with corpus shares that are added to the trusted ones, so that a
#: bucket they lack has a finite weight.
PRIOR = 100
#: Documents whose mean log-likelihood ratio is lower are rejected.
THRESHOLD = -0.25


def _count_of(text: Column, characters: str) -> Column:
    """How many of the ASCII ``characters`` are in ``text``; a replacement
    each, as ``translate`` looks up every character of the text."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def _features(tokens: Column) -> Column:
    """A hashed n-gram a word: its last two characters with those of the next
    word, which tell shouting, tables and stray symbols from prose whatever
    the vocabulary."""
    ending = lambda w: F.substring(w, -2, 2)
    return F.transform(tokens, lambda w, i: _bucket(ending(w), ending(F.get(tokens, i + 1))))


def _repeated_words(tokens: Column) -> Column:
    """Words in three-word windows that occur at least twice among ``tokens``."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
    )

    def covered(hashes: Column) -> Column:
        # Hash and position share one long, so that one sort brings equal windows together.
        bits = F.ceil(F.log2(F.size(hashes) + 1)).cast("int")
        high = lambda x: F.call_function("shiftrightunsigned", x, bits)
        packed = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))

        def repeats(p: Column) -> Column:
            again = F.filter(p, lambda x, k: F.coalesce(
                (high(x) == high(F.get(p, k + 1))), F.lit(False)) | F.coalesce(high(x) == high(F.get(p, k - 1)), F.lit(False)))
            low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low)))

        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            let(packed, repeats), start,
            lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), p - s["last"])).alias("n")),
            lambda s: s["n"],
        )

    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(tokens) > 3, some).otherwise(F.lit(0).cast("long"))


def fit_weights(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Log-likelihood ratio of every bucket: its share among the n-grams of
    trusted documents (quality 1 in ``labels``) over its share in all ``docs``.

    Counts of all documents are summed in Spark; ``BUCKETS`` rows reach the
    driver. Without trusted documents every weight is 0.
    """
    trusted = (
        labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED).select(F.col("doc_id").alias("trusted_id"))
    )
    counts = (
        docs.select("doc_id", "text").join(F.broadcast(trusted), F.col("doc_id") == F.col("trusted_id"), "left")
        .select(
            F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
            F.explode(let(words(F.col("text")), _features)).alias("bucket"),
        )
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("trusted").alias("n_trusted")).collect()
    )
    total, total_trusted = sum(r.n for r in counts), sum(r.n_trusted for r in counts)
    weights = [0.0] * BUCKETS
    if total_trusted:
        for r in counts:
            share = r.n / total
            weights[r.bucket] = round(math.log((r.n_trusted + PRIOR * share) / (total_trusted + PRIOR) / share), 3)
    return weights


def quality(text: Column, weights: list[float], threshold: float = THRESHOLD) -> Column:
    """Struct of the counts, the mean log-likelihood ratio and the verdict for ``text``."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def judged(tokens: Column) -> Column:
        n = F.size(tokens).cast("long")
        ratio = F.aggregate(_features(tokens), F.lit(0.0), lambda total, b: total + F.get(table, b)) / n
        counts = F.struct(
            n.alias("n_words"),
            (F.char_length(text) - _count_of(text, SPACES)).alias("word_chars"),
            _count_of(text, SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(tokens).alias("n_repeat_words"),
            F.when(n > 0, ratio).otherwise(F.lit(0.0)).alias("likeness"),
        )

        def verdict(c: Column) -> Column:
            failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
            return F.struct(
                *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                failed.alias("base_failed"), (~failed & (c["likeness"] >= threshold)).alias("kept"), c["likeness"].alias("likeness"),
            )

        return let(counts, verdict)

    return let(words(text), judged)


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (non-blank lines equal to an earlier one), n_repeat_words
    (words in three-word windows found at least twice), base_failed (under 50
    words, or more than half of them repeated), kept and likeness. A document
    that passes the base rules is kept if the n-grams of its whole text are
    about as likely under the trusted documents' multinomial as under the
    corpus's: the log-likelihood ratio per n-gram is ``threshold`` or more.

    One row per row of ``docs``, repeated rows included; null and empty texts
    have zero counts and fail. Labels without a document, null labels and
    other columns have no effect.
    """
    weights = fit_weights(docs, labels)
    return docs.select("doc_id", quality(F.col("text"), weights, threshold).alias("q")).select("doc_id", "q.*")


def keep_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns."""
    return docs.where(quality(F.col("text"), fit_weights(docs, labels), threshold)["kept"])
