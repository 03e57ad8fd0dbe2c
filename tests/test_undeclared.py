"""Types found for CSV that nobody declared."""

import csv
import random

from payrisk.plans.undeclared import load_undeclared_csv

COLUMNS = {
    "whole": ["1", "-2", "+3", "0007", "9223372036854775807"],
    "big": ["1", "9223372036854775808"],
    "number": ["1", "2.5", ".5", "1e3", "-1.E-2"],
    "flag": ["true", "FALSE", "True"],
    "mixed": ["true", "1"],
    "spaced": ["1", " 2"],
    "text, odd `name`": ['a "quoted", one', "back\\slash\\", "line\nbreak", "x,y", "\\"],
    "country": ["UA", "NA", "US"],
    "nothing": ["", "NA", "null"],
    "time": ["2024-01-01T00:00:00Z"],
}
MISSING = ["", "NA", "N/A", "null", "None", "nan", "NaN", "#N/A", "<NA>"]


def test_types_hold_for_all_records_in_any_order(spark, tmp_path):
    rnd = random.Random(2)
    rows = [[rnd.choice(values) if rnd.random() < 0.7 else rnd.choice(MISSING) for values in COLUMNS.values()] for _ in range(200)]
    rows += [[values[i % len(values)] for values in COLUMNS.values()] for i in range(5)]
    described = []
    for order in (1, -1):
        path = tmp_path / f"in{order}.csv"
        with open(path, "w", newline="", encoding="utf-8") as f:
            csv.writer(f).writerows([list(COLUMNS), *rows[::order]])
        described.append([tuple(r) for r in load_undeclared_csv(spark, str(path), str(tmp_path / f"out{order}")).collect()])
    assert described[0] == described[1]
    kinds = ["bigint", "double", "double", "boolean", "string", "string", "string", "string", "double", "string"]
    present = [sum(r[i] not in MISSING for r in rows) for i in range(len(COLUMNS))]
    assert described[0] == [(name, i, kind, n) for i, (name, kind, n) in enumerate(zip(COLUMNS, kinds, present), 1)]
    table = spark.read.parquet(str(tmp_path / "out1"))
    assert [t for _, t in table.dtypes] == kinds
    assert sorted(map(str, (r[6] for r in table.collect()))) == sorted(str(None if r[6] in MISSING else r[6]) for r in rows)
