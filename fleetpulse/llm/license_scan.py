"""Find known license notices in documents by MinHash over text windows.

Notices differ in length, so each is searched with windows about as long as itself, that
start every quarter of their length. A window and a notice are compared by bands of one
MinHash value each. A window that holds at least ``LEAST_SHARE`` of a notice has a
similarity of 0.4 or more to it, so with 16 bands it is missed less than once in 3,000
times. Windows that share no shingle with any notice can't share a value either and are
passed over before any MinHash is computed. Retrieved notices are verified exactly: the
share of their shingles that stand around the window. Notices of related licenses differ in
a word or two, so the words that name the license and its version must stand there unbroken.

All work is done by column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.native_words import bound, runs, word_hashes
from fleetpulse.llm.tables import broadcast_if_small, stored, text_key

SHINGLE_WORDS = 3  # the shortest notice has three words
BANDS = 16
LEAST_SHARE = 0.8

# License, a notice by which documents state it, and the words of it that tell the license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0",
     "the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", None),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", None),
    ("CC-BY-4.0", "Licensed under CC BY 4.0",
     "CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0",
     "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0",
     "CC BY-SA 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3",
     "GNU General Public License, version 3"),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation",
     "GNU General Public License as published"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     "GNU Lesser General Public License as published"),
    ("MIT", "Released under the MIT License",
     "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", None),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "Mozilla Public License, v. 2.0"),
    ("proprietary", "All rights reserved", None),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies", None),
    ("Unlicense", "This is free and unencumbered software released into the public domain", None),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
     "GNU Affero General Public License as published"),
]

# Licenses by their identifier, and the titles by which documents refer to them.
TITLES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0"],
}
GNU_LICENSES = {"GPL-2.0": "General", "GPL-3.0": "General", "LGPL-2.1": "Lesser General", "LGPL-3.0": "Lesser General", "AGPL-3.0": "Affero General"}
GNU_WORDINGS = ["GNU {} Public License, version {}", "GNU {} Public License v{}",
                "GNU {} Public License as published by the Free Software Foundation, version {}",
                "GNU {} Public License as published by the Free Software Foundation, either version {} of the License"]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def references() -> list[tuple[str, str, str]]:
    """Short references to licenses, which must stand unbroken: by title, and by identifier in source files."""
    titles = {name: list(known) for name, known in TITLES.items()}
    for name, kind in GNU_LICENSES.items():
        version = name.split("-")[1].removesuffix(".0")
        titles[name] = [wording.format(kind, version) for wording in GNU_WORDINGS]
    for version in ("3.0", "4.0"):
        titles |= {f"CC-{short}-{version}": [f"Creative Commons {long} {version}"] for short, long in CREATIVE_COMMONS.items()}
    # Titles of one or two words also stand in other senses.
    texts = [(name, title if len(title.split()) > 2 else f"under the {title}") for name, known in titles.items() for title in known]
    return [(name, text, text) for name, text in texts + [(name, f"SPDX-License-Identifier: {name}") for name in titles]]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as a table (license, text, name)."""
    return spark.createDataFrame(NOTICES + references(), "license string, text string, name string")


def _shingles(text: Column) -> Column:
    """Hashes of the word triples of a text."""
    return bound(word_hashes(text), lambda h: runs(h, list(range(SHINGLE_WORDS)), SHINGLE_WORDS))


def _bands(shingles: Column) -> Column:
    """The MinHash value of each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s)))))


def scan(docs: DataFrame, known: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, text_key, license, notice, start, share) for each notice found in a document.

    ``docs`` has doc_id and text, ``known`` license and text. It can also have ``name``, three
    or more words of the notice that must stand in the document unbroken. A notice is found if at least
    ``least_share`` of its distinct word triples stand together; letters are compared in
    lower case and punctuation is ignored. ``share`` is the largest such share and
    ``start`` the index of the first word of a window that has it. Notices of fewer than
    three words, null texts and rows without an id match nothing; repeated rows of either
    table count once. ``text_key`` is ``xxhash64(text)``. Other columns are not read.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    key = ["doc_id", "text_key"]
    name = F.col("name") if "name" in known.columns else F.lit(None).cast("string")
    known = stored(
        known.select("license", F.col("text").alias("notice"), _shingles(name).alias("name"))
        .dropna(subset=["license", "notice"]).distinct()
        .withColumn("known", F.array_distinct(_shingles(F.col("notice")))).where("size(known) > 0")
        .withColumn("length", F.expr("int(power(2, ceil(log2(size(known)))))")), "notices")
    triples = stored(known.select("length", F.explode("known").alias("shingle")).distinct(), "notice-triples")
    step = F.expr("greatest(1, length div 4)")

    hits = (texts.select(*key, F.posexplode(_shingles(F.col("text"))).alias("at", "shingle"))
            .join(broadcast_if_small(triples, 32), "shingle"))
    first = F.greatest(F.lit(0), F.ceil((F.col("at") - F.col("length") + 1) / step)) * step
    windows = stored(hits.select(*key, "length", F.explode(F.sequence(first, F.col("at").cast("long"), step)).alias("start"))
                     .distinct(), "license-windows")
    found = stored(windows.select(*key).distinct(), "documents-hit")
    shingles = stored(texts.join(broadcast_if_small(found, 32), key)
                      .select(*key, _shingles(F.col("text")).alias("shingles")), "shingles-hit")
    around = F.slice("shingles", F.greatest(F.lit(1), F.col("start") + 1 - F.col("length")).cast("int"),
                     3 * F.col("length"))
    held = F.slice("shingles", (F.col("start") + 1).cast("int"), F.col("length"))
    bands = (windows.join(shingles, key)
             .select(*key, "length", "start", around.alias("around"), F.explode(_bands(held)).alias("band")))
    index = known.select("license", "notice", "name", "known", "length", F.explode(_bands(F.col("known"))).alias("band"))
    named = (F.size("name") == 0) | (F.size(F.filter("around", lambda shingle, i: (shingle == F.get("name", F.lit(0))) & (
        F.slice("around", i + 1, F.size("name")) == F.col("name")))) > 0)
    share = F.size(F.array_intersect("known", "around")) / F.size("known")
    return (bands.join(broadcast_if_small(stored(index, "notice-bands"), 64 + 8 * (F.size("known") + F.size("name")) + F.length("notice")),
                       ["length", "band"])
            .select(*key, "license", "notice", "start", share.alias("share"), F.when(share >= least_share, named).alias("named"))
            .where("named")
            .groupBy(*key, "license", "notice")
            .agg(F.max(F.struct("share", (-F.col("start")).alias("before"))).alias("best"))
            .select(*key, "license", "notice", (-F.col("best.before")).alias("start"), "best.share"))
