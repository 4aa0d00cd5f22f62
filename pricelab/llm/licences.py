"""Licence notices in texts, by the Dice coefficient over word bigrams, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelab.llm.text import bind

#: Notices by SPDX identifier, as licensors write them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
LEAST_DICE = 0.8


def _bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words, without case and punctuation."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return bind(words, lambda w: F.array_distinct(F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
                                                             lambda a, b: F.concat_ws(" ", a, b))))


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """(doc_id, licence, line, dice): the best template for every line that is like one.

    Only lines whose size allows a coefficient of ``least`` are compared with a
    template. Equal coefficients go to the first identifier. Null and empty texts
    have no lines; repeated rows repeat their results.
    """
    spark = docs.sparkSession
    known = [(name, row[0]) for name, text in templates for row in [spark.range(1).select(_bigrams(F.lit(text))).first()]]
    sizes = [len(pairs) for _, pairs in known]
    low, high = min(sizes) * least / (2 - least), max(sizes) * (2 - least) / least
    lines = (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
             .where(F.length("line") <= int(high + 2) * 60).select("doc_id", "line", _bigrams(F.col("line")).alias("pairs"))
             .where(F.size("pairs").between(low, high)))

    def dice(pairs: list[str]) -> Column:
        n = len(pairs)
        fits = F.size("pairs").between(n * least / (2 - least), n * (2 - least) / least)
        return F.when(fits, 2.0 * F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs)))) / (F.size("pairs") + n)).otherwise(0.0)

    best = F.array_max(F.array(*(F.struct(dice(pairs).alias("dice"), F.lit(-i).alias("order"), F.lit(name).alias("licence"))
                                 for i, (name, pairs) in enumerate(known))))
    return lines.select("doc_id", "line", best.alias("best")).where(F.col("best.dice") >= least).select("doc_id", "best.licence", "line", "best.dice")
