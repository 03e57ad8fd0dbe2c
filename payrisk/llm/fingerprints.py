"""Document fingerprints that tell how much of two versions differs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import SPACES, let

#: Cells in a fingerprint; a table that can't be peeled is made anew with the next size.
CELLS, LARGER = 24, (96, 384, 1536)
#: Least digests of two versions that foretell how many differ.
FORETELL = 16
#: Cells that a digest is entered in, one in each third of the table.
HASHES = 3
#: A paragraph: a line, or a piece of a long one. A piece of 48 characters or
#: more ends with a sentence or after one of some pairs of characters, so that
#: pieces away from an edit stay as they are; the pairs occur in strings
#: without spaces too.
PARAGRAPH = r"[^\n]{48,}?(?:[.!?;\u3002\uff01\uff1f\uff1b\uff0c\u3001]|[dgk048BFJNRVZ][\x20aceiou159DHLPTX])|[^\n]+"


def paragraph_digests(text: Column) -> Column:
    """Sorted distinct digests of the paragraphs of ``text`` that have more than white space."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    lines = F.filter(found, lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.sort_array(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _entries(digests: Column, cells: int, n: int | Column) -> Column:
    """Every digest in its cells, counted as ``n``: structs of cell, n, digests and checks."""
    size = cells // HASHES
    return F.flatten(F.transform(digests, lambda d: F.array(*[
        F.struct(
            (F.pmod(F.xxhash64(d, F.lit(part)), F.lit(size)) + part * size).alias("cell"),
            (F.lit(n) if isinstance(n, int) else n).cast("long").alias("n"), d.alias("digests"), _check(d).alias("checks"),
        ) for part in range(HASHES)
    ])))


def _table(entries: Column) -> Column:
    """Entries of the same cell in one: numbers are added, digests and checks combined by exclusive or.

    Entered twice with opposite numbers, a digest is gone; empty cells are left out.
    """
    def add(x: Column, y: Column) -> Column:
        return F.struct(
            x["cell"].alias("cell"), (x["n"] + y["n"]).alias("n"), x["digests"].bitwiseXOR(y["digests"]).alias("digests"),
            x["checks"].bitwiseXOR(y["checks"]).alias("checks"),
        )

    def cells(e: Column) -> Column:
        # Entries are taken by their places: a list that grows cell by cell would be copied for every cell.
        starts = F.filter(F.sequence(F.lit(0), F.size(e) - 1), lambda i: (i == 0) | (F.get(e, i)["cell"] != F.get(e, i - 1)["cell"]))
        return let(starts, lambda first: F.transform(first, lambda i, k: let(
            F.coalesce(F.get(first, k + 1), F.size(e)) - i,
            lambda n: F.when(n == 1, F.get(e, i)).otherwise(F.aggregate(F.slice(e, i + 2, n - 1), F.get(e, i), add)),
        )))

    return let(F.sort_array(entries), lambda e: F.when(F.size(e) == 0, e).otherwise(
        F.filter(cells(e), lambda c: (c["n"] != 0) | (c["digests"] != 0) | (c["checks"] != 0))
    ))


def _peeled(table: Column, cells: int, rounds: int = 12) -> Column:
    """Number of digests that only one side has; null if some can't be recovered.

    A cell with one digest left gives it away. Each round takes all such
    digests out of their other cells, which may leave more cells with one.
    """

    def step(state: Column, _: Column) -> Column:
        def alone(n: int) -> Column:
            cells_of_one = F.filter(state["cells"], lambda c: (c["n"] == n) & (c["checks"] == _check(c["digests"])))
            return F.array_distinct(F.transform(cells_of_one, lambda c: c["digests"]))

        def without(found: Column) -> Column:
            old, new, number = found["old"], found["new"], F.size(found["old"]) + F.size(found["new"])
            return F.when(number > 0, F.struct(
                _table(F.concat(state["cells"], _entries(old, cells, -1), _entries(new, cells, 1))).alias("cells"),
                (state["found"] + number).alias("found"),
            )).otherwise(state)

        return let(F.struct(alone(1).alias("old"), alone(-1).alias("new")), without)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), F.struct(table.alias("cells"), F.lit(0).alias("found")), step,
        lambda s: F.when(F.size(s["cells"]) == 0, s["found"]),
    )


def fingerprint(digests: Column) -> Column:
    """The table of at most ``CELLS`` cells as text: cell, number and digests in hexadecimal. Equal for equal texts."""
    return F.array_join(F.transform(
        _table(_entries(digests, CELLS, 1)), lambda c: F.concat_ws(".", F.hex(c["cell"]), F.hex(c["n"]), F.hex(c["digests"]))
    ), "-")


def likeness(a: Column, b: Column) -> Column:
    """Share of the paragraphs of two versions that both have, 0 to 1, from their digests.

    The versions' tables are subtracted, so that common paragraphs cancel, and
    peeled to recover the differing ones. The least digests of both foretell
    how many differ and so the first size; if that fails, the table is made
    anew larger; beyond the largest the digests themselves are compared. Two
    versions without paragraphs are alike.
    """
    most = F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(F.slice(a, 1, FORETELL), F.slice(b, 1, FORETELL)))
    expected = (F.size(a) + F.size(b)) * (1 - common / F.greatest(F.least(most, F.lit(FORETELL)), F.lit(1)))
    differ = F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
    for cells in reversed((CELLS, *LARGER)):
        room = expected <= 0.8 * cells
        differ = F.coalesce(F.when(room, _peeled(_table(F.concat(_entries(a, cells, 1), _entries(b, cells, -1))), cells)), differ)
    total = F.size(a) + F.size(b)
    return let(differ, lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))


def compare_versions(versions: DataFrame, old: str, *new: str) -> DataFrame:
    """``versions`` with the fingerprint of text column ``old`` and of each ``new`` one, and their likeness.

    Adds ``{column}_fingerprint`` for every named column and ``{column}_likeness``
    for the new ones, replacing columns so named. Null and empty texts have no
    paragraphs. One row per row of ``versions``.
    """
    digests = {c: f"__digests_{i}" for i, c in enumerate((old, *new))}
    found = versions.withColumns({d: paragraph_digests(F.col(c)) for c, d in digests.items()})
    added = {f"{c}_fingerprint": fingerprint(F.col(d)) for c, d in digests.items()}
    added |= {f"{c}_likeness": likeness(F.col(digests[old]), F.col(digests[c])) for c in new}
    return found.withColumns(added).drop(*digests.values())
