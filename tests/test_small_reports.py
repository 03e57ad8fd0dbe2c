from pyspark.sql import functions as F

from payrisk.functions.time import parse_instant
from payrisk.plans.reports import approx_unique_cards


def test_card_estimates_are_close(spark, sf_small):
    exact = spark.read.parquet(f"{sf_small}/train_transactions.parquet").groupBy("id_user").agg(F.countDistinct("card_mask_hash").alias("n"))
    rows = approx_unique_cards(spark, sf_small).join(exact, "id_user", "full").collect()
    off = [abs(r.cards_est - r.n) for r in rows]
    assert all(d <= 0.15 * r.n + 1 for d, r in zip(off, rows))
    assert sum(d <= -(-r.n // 20) for d, r in zip(off, rows)) >= 0.95 * len(rows)


def test_a_final_line_end_is_no_part_of_an_instant(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00Z\n",), ("2024-01-01T10:00:00Z",)], "t string")
    assert [r[0] for r in df.select(parse_instant("t").isNull()).collect()] == [True, False]
