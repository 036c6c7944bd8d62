"""Licence notices in documents, by word bigrams shared with known notices.

Each line, sentence and paragraph and the whole of a text are compared with the
templates, so a notice may stand among other sentences of a line.  A passage matches a template when the Dice coefficient of their sets
of word bigrams, twice the common bigrams over the sum of both sizes, reaches the
threshold.  The sizes alone bound the coefficient, so a passage is compared only
with templates of a size that can reach it, and most passages with none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.tables import read_table

PERCENT = 80
#: A sentence ends at one of these marks before white space, unless a digit follows, as in "v. 2.0".
SENTENCE_END = r"(?<=[.!?;])\s+(?!\d)"

#: Licence identifiers and the wording of their usual notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _bigrams(words: Column) -> Column:
    return F.array_distinct(
        F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(F.get(words, i), w))
    )


def licence_matches(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, percent: int = PERCENT, text_col: str = "text", name: str = "licences"
) -> DataFrame:
    """The input rows with ``licences``: for each licence found, ``(licence, similarity, passage)`` of its best passage.

    Letter case, punctuation and line breaks within a passage do not count.  A
    passage that several templates fit goes to the most similar one, and to the
    earlier in the list when they tie.  Null and empty texts match nothing.  An
    existing column of the new name is replaced.
    """
    spark = docs.sparkSession
    row = spark.range(1).select(*[_bigrams(_words(F.lit(text))).alias(f"t{i}") for i, (_, text) in enumerate(templates)]).first()
    known = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(licence).alias("licence"), F.lit(len(row[i])).alias("n"), F.array(*map(F.lit, row[i])).alias("bigrams"))
        for i, (licence, _) in enumerate(templates)
    ])
    sizes = sorted({len(bigrams) for bigrams in row})
    # 2 * min(n, m) / (n + m) >= p bounds the sizes that can match a template of size m
    fits = lambda n, m: 200 * F.least(n, m) >= percent * (n + m)
    # a passage of n distinct bigrams has more than n words; repeated ones only add words, so only the lower bound holds for words
    least_words = min(m * percent // (200 - percent) for m in sizes)
    separators = r"\n[ \t\r]*\n"
    text = F.col(text_col)
    passages = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, SENTENCE_END), F.split(text, separators), F.array(text)))
    passages = F.transform(passages, lambda p: F.struct(p.alias("passage"), _words(p).alias("words")))
    passages = F.filter(passages, lambda p: F.size(p["words"]) > least_words)
    passages = F.transform(passages, lambda p: F.struct(p["passage"].alias("passage"), _bigrams(p["words"]).alias("bigrams")))
    possible = F.lit(False)
    fitting = lambda p: [fits(F.size(p["bigrams"]), F.lit(m)) for m in sizes]

    def any_fits(p: Column) -> Column:
        out = possible
        for one in fitting(p):
            out = out | one
        return out

    passages = F.filter(passages, any_fits)

    def scored(p: Column) -> Column:
        near = F.filter(known, lambda t: fits(F.size(p["bigrams"]), t["n"]))
        return F.transform(near, lambda t: F.struct(
            (F.lit(2.0) * F.size(F.array_intersect(p["bigrams"], t["bigrams"])) / (F.size(p["bigrams"]) + t["n"])).alias("similarity"),
            (-t["i"]).alias("first"), t["licence"].alias("licence"), p["passage"].alias("passage"),
        ))

    best = F.filter(F.transform(passages, lambda p: F.array_max(scored(p))), lambda m: m["similarity"] * 100 >= percent)
    found = F.array_distinct(F.transform(best, lambda m: m["licence"]))
    top = F.transform(found, lambda licence: F.array_max(F.filter(best, lambda m: m["licence"] == licence)))
    matches = F.transform(top, lambda m: F.struct(m["licence"].alias("licence"), m["similarity"].alias("similarity"), m["passage"].alias("passage")))
    empty = F.array().cast("array<struct<licence:string,similarity:double,passage:string>>")
    return docs.drop(name).withColumn("_found", matches).withColumn(name, F.coalesce("_found", empty)).drop("_found")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, with the passage that names each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licence_matches(docs).select("doc_id", "licences", F.size("licences").cast("long").alias("n_licences"))
