from payrisk.llm.licenses import scan_licenses

MIT, GPL = "Released under the MIT License.", "// This work is licensed under the GNU General Public License, version 3."
FILES = [
    ("LICENSE", "Licensed under the Apache License, Version 2.0.", "Apache-2.0", None),
    ("a.py", "x = 1", "Apache-2.0", ""),
    ("a/b.py", None, "Apache-2.0", ""),
    ("a/own.py", f"import x\n{MIT}\ncode", "MIT", None),
    ("lib/COPYING.txt", f"{GPL}\nmore", "GPL-3.0", None),
    ("lib/x/y/z.c", "", "GPL-3.0", "lib"),
    ("library/x.c", "driver's licence needed", "Apache-2.0", ""),
    ("lib/x/LICENSE", "nothing of use", "GPL-3.0", "lib"),
    ("lib/n.c", "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
    ("lib/n.c", "a second file at the same path", "GPL-3.0", "lib"),
    (None, "no path", None, None),
    (None, MIT, "MIT", None),
]


def test_own_and_inherited_licences(spark):
    df = spark.createDataFrame([(p, t, "x", 1) for p, t, _, _ in FILES], "path string, text string, license string, above int")
    got = sorted((str(r.path), str(r.license), str(r.inherited_from)) for r in scan_licenses(df).collect())
    assert got == sorted((str(p), str(lic), str(src)) for p, _, lic, src in FILES)


def test_reserved_rights_are_not_overruled_from_above(spark):
    rows = [("LICENSE", MIT), ("a.c", "Copyright 2020 Some Company. All rights reserved."), ("b.c", f"All rights reserved.\n{GPL}"), ("c.c", "")]
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"LICENSE": ("MIT", None), "a.c": ("All-Rights-Reserved", None), "b.c": ("GPL-3.0", None), "c.c": ("MIT", "")}


def test_notice_among_other_words_of_its_line(spark):
    around = " ".join(f"word{i}" for i in range(300))
    rows = [("a.js", f"{around} {MIT} {around}"), ("b.js", f"{around} {GPL}"), ("c.js", f"{MIT} {around}")]
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a.js": "MIT", "b.js": "GPL-3.0", "c.js": "MIT"}


def test_no_licence_anywhere_and_empty_table(spark):
    df = spark.createDataFrame([("a/b", "text")], "path string, text string")
    assert scan_licenses(df).first().license is None
    assert scan_licenses(df.limit(0)).count() == 0
