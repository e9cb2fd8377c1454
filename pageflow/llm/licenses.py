"""Licence notices in texts, recognised by the word runs they share with known templates.

A text is read in overlapping windows of words. A window's three-word shingles are hashed, and dealt
over bands by the upper bits of their hashes; of each band the smallest hash counts. A template is
retrieved by every window that agrees with it on a band. Then the template's shingles are counted
exactly, in the stretch of text around such a window that could hold the whole template.

There are so many bands that a single shared shingle is enough: another shingle of the window takes
its band less than once in a million. That holds for the shortest notices, which have one shingle.

All steps are column expressions: texts are scanned where they lie, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.columns import once

#: Common notices, the opening words of licence texts, and whole texts.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT (terms)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (terms)": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL (terms)": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "BSD (terms)": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "ISC (terms)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MPL-2.0 (terms)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
    "MIT (whole)": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC (whole)": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
}
SHINGLE_WORDS = 3
WINDOW_WORDS = 16
WINDOW_SHINGLES = WINDOW_WORDS - SHINGLE_WORDS + 1
STEP = WINDOW_WORDS // 2
#: The upper 24 of a hash's 64 bits are the number of its band.
BAND_SHIFT = 40
#: Share of a template's shingles that a stretch of text must contain.
LEAST_CONTAINED = 0.8


def with_shingles(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the hash of every run of three words (a-z and digits, in lower case) of ``text``."""
    own = rows.columns
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", -1), lambda w: w != "")
    rows = once(rows, _words=words)
    runs = F.transform("_words", lambda x, i: F.xxhash64(x, F.get("_words", i + 1), F.get("_words", i + 2)))
    runs = F.slice(runs, 1, F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(0)))
    return once(rows, **{name: runs}).select(*own, name)


def _least_of_band(ordered: Column, x: Column, i: Column) -> Column:
    """Whether ``x``, at ``i`` of the sorted hashes ``ordered``, is the smallest of its band."""
    return (i == 0) | (F.shiftright(x, BAND_SHIFT) != F.shiftright(F.get(ordered, i - 1), BAND_SHIFT))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per document: doc_id, licenses (names of the templates found, sorted), n_licenses.

    A template is found where a stretch of text, its own length around a window that shares a
    shingle with it, contains ``LEAST_CONTAINED`` of its different shingles. Templates of fewer than
    three words are never found. Null and empty texts have no licences. Repeated rows each give a
    row; other columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list((TEMPLATES if templates is None else templates).items()), "name string, text string")
    known = with_shingles(known, "text", "_all").filter(F.size("_all") > 0)
    known = once(known, shingles=F.sort_array(F.array_distinct("_all")))
    bands = F.filter("shingles", lambda x, i: _least_of_band(F.col("shingles"), x, i))
    # One row per template, given by the caller.
    known = known.select("name", "shingles", F.size("_all").alias("length"), bands.alias("bands")).collect()
    rows = docs.select("doc_id", "text")
    if not known:
        return rows.select("doc_id", F.array().cast("array<string>").alias("licenses"), F.lit(0).cast("long").alias("n_licenses"))
    rows = with_shingles(rows, "text", "_shingles").drop("text")
    numbers = F.sequence(F.lit(0), F.floor((F.size("_shingles") - 1) / STEP).cast("int"))
    windows = F.transform(numbers, lambda n: F.sort_array(F.slice("_shingles", n * STEP + 1, WINDOW_SHINGLES)))
    rows = once(rows, _windows=F.when(F.size("_shingles") > 0, windows).otherwise(F.array().cast("array<array<long>>")))

    # The bands on which a window agrees with any template, each with the window's number.
    of_templates = sorted({x for t in known for x in t["bands"]})

    def agreed(window: Column, n: Column) -> Column:
        shared = F.filter(window, lambda x, i: x.isin(of_templates) & _least_of_band(window, x, i))
        return F.transform(shared, lambda x: F.struct(x.alias("band"), n.alias("window")))

    rows = once(rows, _agreed=F.flatten(F.transform("_windows", agreed))).drop("_windows")

    def contained(template) -> Column:
        shingles, length = F.lit(template["shingles"]), template["length"]

        def around(window: Column) -> Column:
            first = window * STEP - length
            start = F.greatest(first, F.lit(0))
            stretch = F.slice("_shingles", start + 1, first + 2 * length + WINDOW_SHINGLES - start)
            return F.size(F.array_intersect(shingles, stretch)) >= LEAST_CONTAINED * len(template["shingles"])

        found = F.exists("_agreed", lambda a: a["band"].isin(template["bands"]) & around(a["window"]))
        return F.when(found, F.lit(template["name"]))

    found = F.array_sort(F.array_compact(F.array(*[contained(t) for t in known])))
    return once(rows, licenses=found).select("doc_id", "licenses", F.size("licenses").cast("long").alias("n_licenses"))
