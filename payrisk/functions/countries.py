"""Country comparison under the three null policies used by features and reports.

``a`` is the card or payment country of a transaction, ``b`` the user's
registration country. Comparison is exact, case-sensitive text.

=============  ========  ========  =========
policy         a null    b null    both null
=============  ========  ========  =========
left_known     false     true      false
null_differs   true      true      true
both_known     false     false     false
=============  ========  ========  =========
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLICIES = ("left_known", "null_differs", "both_known")


def country_differs(a: Column, b: Column, policy: str = "left_known") -> Column:
    """Boolean, never null, under the named policy."""
    if policy == "left_known":
        return a.isNotNull() & ~a.eqNullSafe(b)
    if policy == "null_differs":
        return F.coalesce(a != b, F.lit(True))
    if policy == "both_known":
        return F.coalesce(a != b, F.lit(False))
    raise ValueError(f"unknown country policy {policy!r}; expected one of {POLICIES}")
