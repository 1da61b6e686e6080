"""Licence notices in documents by word-bigram overlap with licence templates.

Text is lower-cased, punctuation dropped and "licence" spelt "license".  Every line, every block of lines
between blank ones and every sentence of a block, also one that a semicolon ends, is a passage.  Its similarity to
a template is the Dice coefficient of their sets of word bigrams: twice the shared ones over the sum of both sizes.

Each paragraph of a template is a template of its own too, since licence files put blank lines between them.
Long licences are known by the paragraphs that no other licence has.

A passage at ``least`` similarity or more has between ``least / (2 - least)`` times and its inverse times as
many bigrams as the template, and at least that share of its own bigrams occurs in templates at all.  Both
bounds prune exactly; only few passages are compared in full.  Templates are a small literal in the plan,
so the scan runs as column expressions on the row that holds the text, without any shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navline.llm.common import let

#: Notices, licence texts and telling paragraphs of long licences by identifier; blank lines part paragraphs.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at

        http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/""",
        """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1
        through 9 of this document.""",
        """2. Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby grants
        to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce,
        prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such
        Derivative Works in Source or Object form.""",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
        version.""",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
        version.""",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met:

        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer.

        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.""",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "all-rights-reserved": ("All rights reserved.",),
}

BLANK_LINES = r"\n[ \t\r]*\n"
SENTENCE_END = r"(?<=[.;!?])\s+"


def bigrams(text: Column) -> Column:
    """The set of hashes of two words in a row in ``text``, normalised."""
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    found = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    none = F.array().cast("array<long>")
    pairs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.xxhash64(w[i - 1], w[i]))
    return F.array_distinct(let(found, lambda w: F.when(F.size(w) > 1, pairs(w)).otherwise(none)))


def template_bigrams(spark: SparkSession, templates: Mapping[str, tuple[str, ...]]) -> list[tuple[str, list[int]]]:
    """(licence, bigrams) of every template and of each of its paragraphs; a web address alone is none."""
    rows = sorted({
        (name, part) for name, texts in templates.items() for text in texts for part in (text, *re.split(BLANK_LINES, text))
        if len(part.split()) > 1
    })
    return [tuple(r) for r in spark.createDataFrame(rows, "name string, text string").select("name", bigrams(F.col("text"))).collect()]


def find_licences(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = 0.8,
) -> DataFrame:
    """(doc_id, licence, similarity, passage): one row for every passage at ``least`` similarity or more to a template.

    A passage goes to its most similar template, of equal ones to the last by name.  A line that is a block
    or sentence by itself is one passage; a notice inside a longer one is reported beside it.  NULL, empty and licence-free texts give no rows; repeated rows are reported each.
    """
    known = template_bigrams(docs.sparkSession, templates)
    share = least / (2 - least) - 1e-9  # so that rounding loses no passage at the limit itself
    sizes = [len(grams) for _, grams in known]
    every = sorted({g for _, grams in known for g in grams})
    table = ", ".join(f"named_struct('name', '{n}', 'grams', array({', '.join(f'{g}L' for g in grams)}))" for n, grams in known)
    blocks = F.split(F.col("t"), BLANK_LINES)
    sentences = F.flatten(F.transform(blocks, lambda b: F.split(b, SENTENCE_END)))
    passages = F.array_distinct(F.concat(F.split(F.col("t"), "\n"), blocks, sentences))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("t")).select("doc_id", F.explode(passages).alias("passage"))
    rows = rows.withColumn("grams", bigrams(F.col("passage"))).withColumn("n", F.size("grams"))
    shared = F.size(F.filter("grams", lambda g: g.isin(*every)))
    rows = rows.where(F.col("n").between(share * min(sizes), max(sizes) / share) & (shared >= share * F.col("n")))
    scored = F.expr(
        f"array_max(transform(filter(array({table}), t -> size(t.grams) BETWEEN {share} * n AND n / {share}), t -> "
        "struct(2 * size(array_intersect(grams, t.grams)) / (n + size(t.grams)) AS similarity, t.name AS licence)))"
    )
    return rows.withColumn("best", scored).where(F.col("best.similarity") >= least).select(
        "doc_id", "best.licence", "best.similarity", "passage"
    )
