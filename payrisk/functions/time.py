"""ISO 8601 instants and calendar fields, independent of the session time zone.

All calendar fields are computed from microseconds since the epoch, so hours
and weekdays are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full calendar date, 'T' or a space, a time of day to the minute or finer
# and an explicit offset ('Z' or +hh:mm / -hh:mm).
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Lenient parse: the UTC instant of a full ISO 8601 date-time, else null.

    Words, bare numbers, dates without a time or offset, and impossible dates
    or times (month 13, 30 February, hour 25) all give null. Each value is
    judged on its own.
    """
    t = _col(text)
    # Spark's cast wants seconds. Without them, the offset follows the minutes, after 16 characters.
    minutes_only = F.substring(t, 17, 1) != ":"
    to_cast = F.when(minutes_only, F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substr(t, F.lit(17)))).otherwise(t)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), to_cast.try_cast("timestamp"))


def parse_instant_strict(text: Column | str, name: str) -> Column:
    """Strict parse: like ``parse_instant`` but a non-null unreadable value
    fails the task (and so the job) with a message naming the column."""
    t = _col(text)
    parsed = parse_instant(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("timestamp"))
        .when(
            parsed.isNull(),
            F.raise_error(
                F.concat(
                    F.lit(f"column {name}: not an ISO 8601 instant: '"),
                    t,
                    F.lit("'"),
                )
            ),
        )
        .otherwise(parsed)
    )


def unreadable_instant(text: Column | str) -> Column:
    """True where the text is present but not a readable instant."""
    t = _col(text)
    return t.isNotNull() & parse_instant(t).isNull()


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC; null for a null instant."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(float(MICROS_PER_HOUR))), 24).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Day of week in UTC, 0 for Monday to 6 for Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(epoch_micros(ts) / F.lit(float(MICROS_PER_DAY)))
    return F.pmod(days + 3, 7).cast("int")


def elapsed_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Signed seconds from ``earlier`` to ``later`` with microsecond fractions."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def is_night(ts: Column | str, first_hour: int = 0, last_hour: int = 5) -> Column:
    """Hour (UTC) between ``first_hour`` and ``last_hour`` inclusive; null is false."""
    return F.coalesce(utc_hour(ts).between(first_hour, last_hour), F.lit(False))


def calendar_columns(ts: Column | str, prefix: str) -> list[Column]:
    """``{prefix}_hour``, ``{prefix}_dayofweek`` (Monday 0) and ``{prefix}_is_weekend``.

    A null instant gives null, null and 0.
    """
    dow = utc_weekday(ts)
    return [
        utc_hour(ts).alias(f"{prefix}_hour"),
        dow.alias(f"{prefix}_dayofweek"),
        F.when(dow >= 5, 1).otherwise(0).cast("int").alias(f"{prefix}_is_weekend"),
    ]
