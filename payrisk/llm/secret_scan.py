"""Find credentials in texts by their form and by the entropy of sliding windows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import let

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that may hold a random part; one without a digit is a word.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+"
#: Candidates that look random and are no secrets: UUIDs and stand-ins in documentation.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|placeholder|dummy|changeme|0123456789|abcdefgh",
)


@dataclass(frozen=True)
class CharClass:
    """Characters judged together and the bits a character from which a window of them is random."""

    characters: str
    bits: float


#: Of random windows of 20 characters about one in a hundred has fewer bits than
#: its class asks for. Only the last class asks for more: with its signs, paths
#: and joined names come close to random strings.
CLASSES = (
    CharClass("0123456789ABCDEFabcdef", 3.2),
    CharClass("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.3),
    CharClass("abcdefghijklmnopqrstuvwxyz0123456789", 3.3),
    CharClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 3.6),
    CharClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.9),
)

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _located(text: Column, found: Column, rank: int, keep=None) -> Column:
    """Spans of the strings ``found`` in ``text``, in order. Each is sought
    from the end of the one before: its first occurrence there is the match."""

    def step(state: Column, match: Column) -> Column:
        at = F.call_function("locate", match, text, state["next"])
        end = at - 1 + F.length(match)
        span = F.array(F.struct((at - 1).alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        added = F.concat(state["spans"], span)
        if keep is not None:
            added = F.when(keep(match), added).otherwise(state["spans"])
        return F.struct((end + 1).alias("next"), added.alias("spans"))

    start = F.struct(F.lit(1).alias("next"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(found, start, step, lambda state: state["spans"])


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def random_window(candidate: Column, chars: CharClass, window: int) -> Column:
    """Whether some ``window`` neighbouring characters of ``candidate`` all
    belong to the class and hold its bits a character or more.

    The counts of the window's characters move by one character in and one
    out; with them moves the sum of n log n from which the entropy follows.
    """
    size = len(chars.characters)
    codes = F.transform(
        F.sequence(F.lit(1), F.length(candidate)),
        lambda i: F.instr(F.lit(chars.characters), F.substring(candidate, i, F.lit(1))) - 1,
    )
    zeros = F.array_repeat(F.lit(0), size)
    enough = (math.log2(window) - chars.bits) * window

    def step(state: Column, code: Column) -> Column:
        full = state["run"] >= window
        gone = F.when(full, F.get(codes, state["at"] - window)).otherwise(F.lit(-1))
        counts, same = state["counts"], gone == code
        came_n, gone_n = F.get(counts, code), F.when(full, F.get(counts, gone)).otherwise(F.lit(0))
        moved = (
            state["sum"] + _weight(came_n + 1) - _weight(came_n)
            + F.when(full, _weight(gone_n - 1) - _weight(gone_n)).otherwise(F.lit(0.0))
        )
        total = F.when(same, state["sum"]).otherwise(moved)
        updated = F.transform(counts, lambda n, k: n + (k == code).cast("int") - (k == gone).cast("int"))
        inside = code >= 0
        run = F.when(inside, state["run"] + 1).otherwise(F.lit(0))
        total = F.when(inside, total).otherwise(F.lit(0.0))
        return F.struct(
            (state["at"] + 1).alias("at"), run.alias("run"), total.alias("sum"),
            F.when(inside, updated).otherwise(zeros).alias("counts"),
            (state["random"] | ((run >= window) & (total <= enough + 1e-9))).alias("random"),
        )

    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"), zeros.alias("counts"), F.lit(False).alias("random")
    )
    return F.aggregate(codes, start, step, lambda state: state["random"])


def secret_spans(
    text: Column, window: int = 20, classes: Sequence[CharClass] = CLASSES, allowed: Sequence[str] = ALLOWED
) -> Column:
    """Array of (start, rank, end) of the secrets in ``text``, by start and kind.

    Positions count characters from 0, the end excluded; ``rank`` is the place
    in ``KINDS``. By form: values of six characters or more assigned to a
    password, secret, token or key; access key ids; hexadecimal strings of 24
    characters or more. By entropy: strings of 20 characters or more with a
    digit, where a window of one character class is random, unless ``allowed``
    matches the string or a span found by form overlaps it. Null and empty
    texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    value = F.length
    by_form = F.concat(
        _located(text, _matches(text, ASSIGN), 0, lambda m: value(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        _located(text, _matches(text, ACCESS), 1),
        _located(text, _matches(text, HEX), 2),
    )
    candidates = F.filter(_matches(text, CANDIDATE), lambda s: s.rlike("[0-9]"))

    def is_random(candidate: Column) -> Column:
        hit = F.lit(False)
        for chars in classes:
            hit = hit | random_window(candidate, chars, window)
        for pattern in allowed:
            hit = ~candidate.rlike(pattern) & hit
        return hit

    by_entropy = F.filter(
        _located(text, candidates, 3, is_random),
        lambda s: ~F.exists(by_form, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    return F.sort_array(F.concat(by_form, by_entropy))


def _names(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: doc_id, n_assign, n_access, n_hex, n_entropy,
    base_sha256 (of the spans found by form) and spans, as ``kind:start:end``
    joined by commas.

    One row per row of ``docs``, repeated rows included; a null or empty text
    has no spans. Columns other than doc_id and text are ignored.
    """
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    n = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *[n(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)],
        F.sha2(_names(F.filter("found", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        _names(F.col("found")).alias("spans"),
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``, overlapping spans by one; null stays null."""

    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["next"]
        before = F.substring(text, state["next"] + 1, F.greatest(span["start"] - state["next"], F.lit(0)))
        parts = F.when(new, F.concat(state["parts"], F.array(before, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["next"], span["end"]).alias("next"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(
        spans, start, step,
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["next"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mark``; every other column as it is."""
    return docs.withColumn("text", let(secret_spans(F.col("text")), lambda spans: redact(F.col("text"), spans, mark)))
