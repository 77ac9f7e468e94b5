"""Licence scans by canonical digests.

A text is brought to a canonical form (case, punctuation, white space, copyright
lines and equivalent spellings don't count) and hashed as a whole; the digest is
looked up among those of known licence texts and notices. The whole text of a document,
each of its lines and each run of lines as long as a known text are looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.staging import with_columns_once

#: Spellings that mean the same in a licence, after punctuation is gone: regular expression and canonical form.
EQUIVALENT = [
    ("licen[cs]e(d|s)?", "license$1"), ("sub license", "sublicense"), ("(released|distributed|available|provided) under", "licensed under"),
    ("copyright (holders?|owners?)", "copyright holder"), ("non commercial", "noncommercial"), ("(version|v) ([0-9])", "$2"), ("v([0-9])", "$1"),
    ("([0-9]+) 0", "$1"), ("gnu general public license", "gpl"), ("gnu gpl", "gpl"), ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"), ("creative commons attribution noncommercial", "cc by nc"), ("creative commons attribution", "cc by"),
    ("(this|the) (work|software|project|file|code|text|document|program) is ", ""), ("the ", ""), ("international ", ""), ("license (gpl|lgpl|agpl|cc|apache|mit|bsd)", "$1"),
]

#: One-line notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Licensed under the MIT License", "MIT License", "SPDX-License-Identifier: MIT"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "ISC": ["Licensed under the ISC License", "SPDX-License-Identifier: ISC"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-only"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-only"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
}

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
"""
BSD_NOTICES = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licence texts, without their copyright lines.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": f"""{BSD_GRANT}
{BSD_NOTICES}

{BSD_DISCLAIMER}""",
    "BSD-3-Clause": f"""{BSD_GRANT}
{BSD_NOTICES}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission.

{BSD_DISCLAIMER}""",
}

#: Title lines that often precede a whole text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"],
}

#: A line that names a holder: it has a year or a copyright sign. Lines that only begin with the word belong to a text.
COPYRIGHT_LINE = r"(?m)^[^\w\n]*(copyright\b[^\n]*([0-9]{4}|\(c\)|©)|\(c\)|©)[^\n]*$"

#: Every text above contains one of these, so other texts needn't be normalised.
TELLING = "(?i)licen[cs]e|permission|warrant"


def canonical(text: Column) -> Column:
    """The form in which two texts are equal if only case, punctuation, copyright lines or equivalent spellings differ."""
    bare = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    bare = F.concat(F.lit(" "), F.trim(F.regexp_replace(bare, "[^\\p{L}\\p{N}]+", " ")), F.lit(" "))
    return F.trim(reduce(lambda t, e: F.regexp_replace(t, rf"\b{e[0]}" + ("" if e[0].endswith(" ") else r"\b"), e[1]), EQUIVALENT, bare))


def canonical_words(text: Column) -> Column:
    """The words of the canonical form; the first word of each line has a line feed before it."""
    bare = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    bare = F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(bare, "[^\\p{L}\\p{N}\n]+", " "), " *\n[ \n]*", "\n"), F.lit(" "))
    for spelling, form in EQUIVALENT:
        # A phrase may go on in the next line, but a name after the word licence may begin a notice there.
        phrase = spelling.rstrip(" ") if spelling.startswith("license (") else spelling.rstrip(" ").replace(" ", "[ \n]")
        bare = F.regexp_replace(bare, rf"\b{phrase}" + ("(?: |(?=\n))" if spelling.endswith(" ") else r"\b"), form)
    return F.split(F.regexp_replace(F.trim(F.regexp_replace(bare, "^[ \n]+|[ \n]+$", "")), " *\n[ \n]*", " \n"), " ")


def line_runs(texts: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id and digest of each run of whole lines that has as many canonical words as a text in ``known``."""
    lengths = F.broadcast(known.agg(F.collect_set("n_words").alias("lengths")))
    worded = with_columns_once(texts.select("doc_id", "text"), {"words": canonical_words(F.col("text"))}).drop("text")
    begins = F.filter(F.transform("words", lambda w, i: F.when(w.startswith("\n"), i)), lambda i: i.isNotNull())
    edges = F.concat(F.array(F.lit(0)), begins, F.array(F.size("words")))
    edged = with_columns_once(worded, {"edges": edges}).crossJoin(lengths)

    def digests(n):
        ends = F.array_intersect("edges", F.transform("edges", lambda begin: begin + n))
        return F.transform(ends, lambda end: F.md5(F.replace(F.array_join(F.slice("words", end - n + 1, n), " "), F.lit("\n"), F.lit(""))))

    return edged.select("doc_id", F.explode(F.flatten(F.transform("lengths", digests))).alias("digest"))


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest``, ``licence`` and ``n_words`` (of the canonical form) of the notices and texts above."""
    rows = [(k, t) for k, texts in NOTICES.items() for t in texts]
    rows += [(k, f"{title}\n\n{t}") for k, t in TEXTS.items() for title in ("", *TITLES[k])]
    known = spark.createDataFrame(rows, "licence string, text string").select("licence", canonical(F.col("text")).alias("form"))
    return known.select(F.md5("form").alias("digest"), "licence", F.size(F.split("form", " ")).alias("n_words")).distinct()


def find_licences(documents: DataFrame, known: DataFrame, telling: str = TELLING) -> DataFrame:
    """doc_id, licences and whole_text for every document (doc_id, text).

    ``licences`` lists the licences that the whole text, one of its lines or, if ``known``
    has ``n_words``, several lines in a row equal in canonical form, in alphabetical order;
    so a licence within a longer text counts. ``whole_text`` says that the document is
    nothing but a licence. Documents without any, NULL texts included, have an empty
    list. Rows that repeat a doc_id count as one document and give one row. ``telling`` is
    a pattern that each text in ``known`` matches; '' looks at all texts and lines.
    """
    likely = documents.where(F.col("text").rlike(telling)).select("doc_id", "text")
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(telling)), lambda x: F.struct(x.alias("part"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(F.col("text").alias("part"), F.lit(True).alias("whole")))
    parts = likely.select("doc_id", F.explode(F.concat(whole, lines)).alias("p"))
    digests = parts.select("doc_id", "p.whole", F.md5(canonical(F.col("p.part"))).alias("digest"))
    if "n_words" in known.columns:
        digests = digests.union(line_runs(likely, known).select("doc_id", F.lit(False), "digest"))
    found = digests.join(known, "digest")
    every = documents.select("doc_id", F.lit(None).cast("string").alias("licence"), F.lit(False).alias("whole"))
    return (
        every.union(found.select("doc_id", "licence", "whole"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text"))
    )
