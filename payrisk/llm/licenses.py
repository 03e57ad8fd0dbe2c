"""Licences of files: from their own notices, or from the nearest directory above that has one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import ascii_lower, let, words
from payrisk.session import written

#: What files state that keep all rights; any licence stated beside it holds instead.
RESERVED = "All-Rights-Reserved"
#: Usual notices by licence. A bounded table: it is broadcast.
TEMPLATES: dict[str, tuple[str, ...]] = {
    RESERVED: ("All rights reserved.",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. http://www.apache.org/licenses/LICENSE-2.0"),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."),
    "CC-BY-NC-4.0": ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
#: Lines that may state a licence.
NOTICE = r"(?i)licen[cs]e|spdx|redistribut|permission is hereby|free software|rights\s+reserved"
#: Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
#: Cosine from which a notice counts as a template's.
SIMILAR = 0.6


def _terms(notices: DataFrame, key: str) -> DataFrame:
    """Words of every notice with how often it has them: key, term and tf."""
    cleaned = F.regexp_replace(ascii_lower(F.col("notice")), r"[^a-z0-9.\x80-￿]+|\.(?![0-9])", " ")
    return notices.select(key, F.explode(words(cleaned)).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def match_notices(notices: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """The licence whose template is most like each distinct ``notice``, if its cosine is ``similar`` or more.

    Words weigh by their number in the notice times the logarithm of how rare
    they are among the distinct notices. Columns notice, license and cosine;
    of equals the first by name. Null notices are left out.
    """
    spark = notices.sparkSession
    distinct = written(notices.where("notice IS NOT NULL").select("notice").distinct().withColumn("id", F.xxhash64("notice")))
    known = spark.createDataFrame([(f"{name}/{i}", name, t) for name, texts in templates.items() for i, t in enumerate(texts)],
                                  "template string, license string, notice string")
    terms = written(_terms(distinct, "id"))
    total = distinct.count()
    rarity = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = lambda df: F.log((1.0 + total) / (1.0 + F.coalesce(df, F.lit(0)))) + 1.0
    ours = terms.join(rarity, "term").select("id", "term", (F.col("tf") * weight(F.col("df"))).alias("w"))
    norms = ours.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))

    wanted = F.broadcast(_terms(known, "template"))
    theirs = wanted.join(rarity, "term", "left").select("template", "term", (F.col("tf") * weight(F.col("df"))).alias("v"))
    template_norms = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("template_norm"))
    theirs = theirs.join(template_norms, "template").join(known.drop("notice"), "template")

    dots = ours.join(F.broadcast(theirs), "term").groupBy("id", "license", "template").agg(
        (F.sum(F.col("w") * F.col("v")) / F.first("template_norm")).alias("dot"))
    best = (
        dots.join(norms, "id").withColumn("cosine", F.least(F.col("dot") / F.col("norm"), F.lit(1.0))).where(F.col("cosine") >= similar)
        .groupBy("id").agg(F.min(F.struct((-F.round("cosine", 9)).alias("c"), "license")).alias("best"))
    )
    return distinct.join(best, "id").select("notice", F.col("best.license").alias("license"), (-F.col("best.c")).alias("cosine"))


def _passages(line: Column, lengths: list[int]) -> Column:
    """``line`` and its overlapping runs of so many words that may state a licence."""

    def runs(parts: Column) -> Column:
        def of(n: int) -> Column:
            step = max(1, n // 4)
            starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - n + step, F.lit(1)), F.lit(step))
            return F.transform(starts, lambda i: F.array_join(F.slice(parts, i, F.lit(n)), " "))

        return F.filter(F.flatten(F.array(*map(of, lengths))), lambda run: run.rlike(NOTICE))

    return F.concat(F.array(line), let(F.split(F.trim(line), r"\s+"), runs))


def _directory(path: Column) -> Column:
    """``path`` without its last part; empty at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, similar: float = SIMILAR) -> DataFrame:
    """Licence of every file: path, license, cosine and inherited_from.

    ``files`` has ``path``, parts separated by ``/``, and ``text``. A file's
    licence is that of its notice most like a template; every line of the
    whole text that speaks of licences is a notice, and so is every run of
    words in it as long as a template. Equal notices are matched once. That
    all rights are reserved counts only where no licence is stated. A file without one takes the licence of the nearest
    directory above it that holds a licence file, and ``inherited_from`` names
    that directory (empty for the top); without any, its licence is null.

    One row per row of ``files``; rows that repeat a path are files of their
    own. Of several licence files in a directory the best match counts. Null
    texts have no notice, and a file without a path inherits nothing. Other
    columns are ignored.
    """
    files = files.select("path", "text").withColumn("directory", _directory(F.col("path")))
    lengths = sorted({len(t.split()) for texts in templates.values() for t in texts})
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(NOTICE))
    lines = F.array_distinct(F.flatten(F.transform(lines, lambda line: _passages(line, lengths))))
    # A file is known by its path and the notices that it holds; few files hold any.
    rows = written(files.select("path", "directory", lines.alias("notices")))
    stated = rows.where(F.size("notices") > 0).select("path", "directory", "notices").distinct()
    each = stated.select("path", "directory", "notices", F.explode("notices").alias("notice"))
    matched = match_notices(each.select("notice"), templates, similar)
    own = written(
        each.join(matched, "notice").groupBy("path", "directory", "notices")
        .agg(F.min(F.struct((F.col("license") == RESERVED).alias("reserved"), (-F.col("cosine")).alias("c"), "license")).alias("best"))
        .select("path", "directory", "notices", F.col("best.license").alias("own"), (-F.col("best.c")).alias("cosine"))
    )
    licensed = (
        own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE)).groupBy("directory")
        .agg(F.min(F.struct((F.col("own") == RESERVED).alias("reserved"), (-F.col("cosine")).alias("c"), F.col("own").alias("license"))).alias("best"))
        .select(F.col("directory").alias("above"), F.col("best.license").alias("license"))
    )
    # Directories, not files, are joined to all that is above them.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (
        rows.select("directory").where("directory IS NOT NULL").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above").groupBy("directory").agg(F.max(F.struct(F.length("above").alias("n"), "above", "license")).alias("near"))
    )
    found = rows.where(F.size("notices") > 0).join(
        own.select(F.col("path").alias("p"), F.col("notices").alias("n"), "own", "cosine"),
        F.col("path").eqNullSafe(F.col("p")) & (F.col("notices") == F.col("n")), "left",
    ).select("path", "directory", "own", "cosine").unionByName(
        rows.where(F.size("notices") == 0).select("path", "directory", F.lit(None).cast("string").alias("own"), F.lit(None).cast("double").alias("cosine"))
    )
    return found.join(nearest, "directory", "left").select(
        "path", F.coalesce("own", "near.license").alias("license"), "cosine",
        F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from"),
    )
