"""Licences of files from their headers, or from the nearest licence file above them.

Lines, paragraphs and comments that speak of licences, and whole licence files, are compared
with known headers and full licence texts as sparse TF-IDF vectors by their cosine.  An SPDX line
states its licence outright.  A file without a licence of its own takes that of the closest
directory above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tables import stored

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Licence identifiers with wordings by which files name or state them.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007. Everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("Apache-2.0", 'Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("GPL-2.0", "This program is free software; " + _GNU.format("General Public", "2")),
    ("GPL-3.0", "This program is free software: " + _GNU.format("General Public", "3")),
    ("AGPL-3.0", "This program is free software: " + _GNU.format("Affero General Public", "3")),
    ("LGPL-2.1", "This library is free software; " + _GNU.format("Lesser General Public", "2.1")),
    ("LGPL-3.0", "This library is free software: " + _GNU.format("Lesser General Public", "3")),
]
#: Every wording has a word of this kind, so other lines cannot match one.
TELLING = "(?i)licen[cs]e|permission|permitted|redistribution"
LICENCE_FILE = "(?i)^(licen[cs]e|copying)([.-].*)?$"
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"


def full_texts() -> list[tuple[str, str]]:
    """Licence identifiers with the whole official text of each licence."""
    return sorted((path.name.removesuffix(".txt"), path.read_text("utf-8")) for path in (Path(__file__).parent / "licence_texts").glob("*.txt"))


def wordings(spark: SparkSession) -> DataFrame:
    # The first paragraph that grants rights stands alone in many files.
    grants = [(i, part) for i, text in full_texts() if i in ("MIT", "ISC") for part in text.split("\n\n") if part.startswith("Permission")]
    rows = F.explode(F.array(*(F.struct(F.lit(i).alias("licence"), F.lit(t).alias("wording")) for i, t in [*WORDINGS, *grants, *full_texts()])))
    return stored(spark.range(1).select(rows.alias("w")).select("w.*"), "licence-wordings")


def statements(text: Column) -> Column:
    """Every line, paragraph and comment of a text that speaks of licences.

    Lines that name a copyright holder part paragraphs, as does the end of a comment.
    """
    parted = F.regexp_replace(text, r"\r|(?im)^[^\p{L}\n]*(?:copyright[^\n]*(?:\d{4}|\(c\)|©)|\(c\)|©)[^\n]*$", "")
    parted = F.regexp_replace(parted, r"\*/|-->", "\n\n")
    parted = F.regexp_replace(parted, r"(?m)^([ \t]*(//|#|--|;|%)[^\n]*\n)(?![ \t]*\2)", "$1\n")
    bare = F.regexp_replace(parted, r"(?m)^[^\p{L}\p{N}\n]+", "")
    gap = r"\n[ \t]*\n"
    parts = F.concat(F.split(text, "\n"), F.split(parted, gap), F.split(bare, gap))
    return F.filter(F.array_distinct(parts), lambda part: part.rlike(TELLING))


def terms(text: Column) -> Column:
    """Lower-case words of letters and digits; a version such as 2.0 or a name such as by-nc is one."""
    return F.regexp_extract_all(F.lower(text), F.lit("[\\p{L}\\p{N}]+(?:[.-][\\p{L}\\p{N}]+)*"), F.lit(0))


def closest_wording(parts: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``(path, whole, licence, similarity)``: the best wording of each part of a file, if any is close."""
    n = known.count()
    known = known.withColumn("wording_id", F.xxhash64("licence", "wording"))
    tf = known.select("licence", "wording_id", F.explode(terms(F.col("wording"))).alias("term")).groupBy("licence", "wording_id", "term").agg(F.count("*").alias("n"))
    idf = tf.groupBy("term").agg((F.log((F.lit(n) + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    weighted = tf.join(idf, "term").withColumn("w", F.col("n") * F.col("idf"))
    norms = weighted.groupBy("wording_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    weighted = weighted.join(norms, "wording_id").select("term", "licence", "wording_id", (F.col("w") / F.col("norm")).alias("known_w"))
    own = parts.select("path", "whole", "part", F.explode(terms(F.col("text"))).alias("term")).groupBy("path", "whole", "part", "term").agg(F.count("*").alias("n"))
    # A term that no wording has weighs as much as one that is in none.
    own = own.join(F.broadcast(idf), "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.log(F.lit(n + 1.0)) + 1))
    size = own.groupBy("path", "whole", "part").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    product = own.join(F.broadcast(weighted), "term").groupBy("path", "whole", "part", "licence", "wording_id").agg(F.sum(F.col("w") * F.col("known_w")).alias("product"))
    close = product.join(size, ["path", "whole", "part"]).withColumn("similarity", F.col("product") / F.col("size")).where(F.col("similarity") >= least)
    return best_licence(close)


def best_licence(close: DataFrame) -> DataFrame:
    """The licence that most of a file's words speak for, so that a full text outweighs its first paragraph."""
    best = Window.partitionBy("path", "whole").orderBy(F.desc(F.round("product", 6)), F.desc("similarity"), "licence")
    return close.withColumn("r", F.row_number().over(best)).where("r = 1").select("path", "whole", "licence", "similarity")


def directory(path: Column) -> Column:
    """Everything before the last slash; empty at the top."""
    return F.regexp_replace(F.regexp_replace(path, "[^/]*$", ""), "/$", "")


def scan_licences(files: DataFrame, known: DataFrame | None = None, path_col: str = "path", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``(path, licence, similarity, licence_from)`` for every path.

    ``licence`` is an SPDX identifier without "-only" or "-or-later", or an expression of them.
    ``licence_from`` is the path itself if the file names or states a licence, or that of the licence
    file it inherits from; all three are null where neither exists.  The wording with most
    in common counts, and among equals the first licence by name.  Paths are separated by slashes; a
    repeated path counts as one file, null paths are left out, null texts are empty.  ``known`` is a
    small table of ``licence`` and ``wording``.
    """
    files = files.select(F.col(path_col).alias("path"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("path is not null")
    known = wordings(files.sparkSession) if known is None else known
    is_licence = F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)
    # Few texts speak of licences; they are kept, so that all texts are read once.
    telling = stored(files.where(F.col("text").rlike(TELLING)).withColumn("whole", is_licence), "licence-statements")
    split = F.when(F.col("whole"), F.array("text")).otherwise(statements(F.col("text")))
    parts = telling.select("path", "whole", F.explode(split).alias("text")).withColumn("part", F.xxhash64("text")).dropDuplicates(["path", "part"])
    stated = telling.select("path", "whole", F.regexp_extract("text", SPDX, 1).alias("licence")).where("licence <> ''")
    stated = stated.select("path", "whole", F.regexp_replace("licence", r"-only\b|-or-later\b|\+", "").alias("licence"), F.lit(1.0).alias("similarity"), F.lit(1.0).alias("product"))
    stated = best_licence(stated)
    found = stated.union(closest_wording(parts, known, least).join(stated, ["path", "whole"], "left_anti").select(stated.columns))
    own = found.select("path", "licence", "similarity")
    above = found.where("whole").select(directory(F.col("path")).alias("above"), F.struct("licence", "similarity", F.col("path").alias("licence_from")).alias("given"))
    above = above.groupBy("above").agg(F.min_by("given", F.col("given.licence_from")).alias("given"))
    # Each directory looks up its ancestors once, however many files it holds.
    folders = files.select(directory(F.col("path")).alias("folder")).distinct()
    names = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    inherited = folders.select("folder", F.explode(F.array_distinct(ancestors)).alias("above")).join(above, "above")
    inherited = inherited.groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    paths = files.select("path").distinct().withColumn("folder", directory(F.col("path")))
    out = paths.join(own, "path", "left").join(inherited, "folder", "left")
    mine = F.col("licence").isNotNull()
    return out.select(
        "path",
        F.coalesce("licence", "given.licence").alias("licence"),
        F.when(mine, F.col("similarity")).otherwise(F.col("given.similarity")).alias("similarity"),
        F.when(mine, F.col("path")).otherwise(F.col("given.licence_from")).alias("licence_from"),
    )
