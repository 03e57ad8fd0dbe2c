"""Readable and unreadable instants."""

import datetime as dt

import pytest

from payrisk.functions.time import parse_instant, unreadable_instant

UTC = dt.timezone.utc
TEXTS = {
    "2024-01-01T10:00Z": dt.datetime(2024, 1, 1, 10, tzinfo=UTC),
    "2024-01-01 10:00+02:00": dt.datetime(2024, 1, 1, 8, tzinfo=UTC),
    "2024-01-01T10:00:05.25-05:00": dt.datetime(2024, 1, 1, 15, 0, 5, 250_000, tzinfo=UTC),
    "2024-02-29 23:59:59Z": dt.datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
    **dict.fromkeys(["2023-02-29T00:00:00Z", "2024-13-01T00:00Z", "2024-01-01T25:00Z", "2024-01-01T10:60Z", "2024-01-01", "2024-01-01T10:00",
                     "2024-01-01T10Z", "10:00Z", "", "bad", "1704067200", "2024-01-01T10:00:00Z\n", " 2024-01-01T10:00:00Z"]),
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_instants_are_read_one_by_one(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "t string")
        got = {r.t: r for r in df.select("t", parse_instant("t").alias("at"), unreadable_instant("t").alias("unreadable")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.pop(None).unreadable is False
    for text, at in TEXTS.items():
        assert (got[text].at and got[text].at.astimezone(UTC)) == at and got[text].unreadable == (at is None), text
