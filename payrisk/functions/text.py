"""Text rules: card-holder tokens, name-in-email matching and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space as Python's str.split() sees them: Unicode White_Space
# plus the four ASCII information separators (0x1C-0x1F).
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# The missing-value tokens of the common CSV reader (pandas' defaults), matched
# exactly and case-sensitively with no trimming.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holder_tokens(holder: Column | str, min_length: int = 3) -> Column:
    """Lower-cased white-space tokens of a holder name with at least ``min_length`` characters.

    Lower-casing follows Unicode rules. Repeated tokens are kept. Null gives null.
    """
    parts = F.split(F.lower(_col(holder)), WHITESPACE_RUN)
    return F.filter(parts, lambda t: F.length(t) >= min_length)


def name_in_email(holder: Column | str, email: Column | str, min_length: int = 3) -> Column:
    """True if some holder token is a substring of the lower-cased email.

    The whole address is searched, domain included, and punctuation is kept.
    A null holder or email, or no token long enough, gives false.
    """
    mail = F.lower(_col(email))
    found = F.exists(holder_tokens(holder, min_length), lambda t: F.contains(mail, t))
    return F.coalesce(found, F.lit(False))


def null_tokens(c: Column | str, tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> Column:
    """Null where the text equals one of ``tokens`` exactly, else the text."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def nan_to_null(c: Column | str) -> Column:
    """Null where a double is NaN, else the value."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
