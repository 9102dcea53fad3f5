"""Licences of files: their licensing texts matched to templates, then inherited along directories.

Templates are whole licence texts, the headers that licences ask for in source
files, usual one-line notices and SPDX tags.  They and the passages of a file
that speak of a licence are compared by the cosine of sparse TF-IDF vectors,
which a join on terms computes.  A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.llm.corpus import saved, sized

TEXTS = Path(__file__).with_name("license_texts")  # whole texts, named by SPDX identifier

# Usual notices of common licences, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": "licensed under the GNU Affero General Public License version 3",
    "Apache-2.0": "licensed under the Apache License Version 2.0",
    "Artistic-1.0-Perl": "licensed under the Artistic License",
    "BSD-2-Clause": "licensed under the BSD 2-Clause Simplified License",
    "BSD-3-Clause": "licensed under the BSD 3-Clause New License",
    "BSL-1.0": "distributed under the Boost Software License Version 1.0",
    "CC-BY-4.0": "licensed under the Creative Commons Attribution CC BY 4.0 International License",
    "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "licensed under CC BY-SA 4.0",
    "CC0-1.0": "dedicated to the public domain under CC0 1.0 Universal",
    "GFDL-1.3": "licensed under the GNU Free Documentation License version 1.3",
    "GPL-1.0": "licensed under the GNU General Public License version 1",
    "GPL-2.0": "licensed under the GNU General Public License version 2",
    "GPL-3.0": "licensed under the GNU General Public License version 3",
    "ISC": "licensed under the ISC License",
    "LGPL-2.0": "licensed under the GNU Library General Public License version 2",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License version 3",
    "MIT": "released under the MIT License",
    "MPL-1.1": "subject to the terms of the Mozilla Public License version 1.1",
    "MPL-2.0": "subject to the terms of the Mozilla Public License version 2.0",
    "Unlicense": "released into the public domain under the Unlicense",
}
GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public
License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.
You should have received a copy of the GNU {0} Public License along with this program; if not, """
GNU_ENDS = ("see <https://www.gnu.org/licenses/>.",
            "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
CREATIVE_COMMONS = {"CC-BY-4.0": "Attribution", "CC-BY-NC-4.0": "Attribution-NonCommercial", "CC-BY-SA-4.0": "Attribution-ShareAlike"}
CREATIVE_COMMONS_OPENING = """Creative Commons {0} 4.0 International Public License. By exercising the Licensed Rights (defined
below), You accept and agree to be bound by the terms and conditions of this Creative Commons {0} 4.0 International Public License
("Public License"). To the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in
consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights in consideration of
benefits the Licensor receives from making the Licensed Material available under these terms and conditions."""

NOTICE = r"(?i)licen[cs]e|public domain|copyright|SPDX"
LEGAL = NOTICE + r"|permission|permitted|redistribut|warrant|liab(?:le|ility)|free software|merchantab"
TERM = r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:[.][0-9]+)*"
VERSION = r"\bv(?:ersion)?[.,]?[\s*#/]*([0-9]+(?:[.][0-9]+)*)"  # also wrapped in a comment
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
LEAST_COSINE = 0.5
AROUND = 2  # lines kept before and after those with legal words, for wrapped sentences


def templates() -> list[tuple[str, str]]:
    """``license, text`` of every template."""
    found = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    found += [*NOTICES.items(), *HEADERS.items()]
    found += [(name, GNU_HEADER.format(*form) + end) for name, form in GNU.items() for end in GNU_ENDS]
    for name, form in CREATIVE_COMMONS.items():
        found += [(name, CREATIVE_COMMONS_OPENING.format(form)), (name, f"licensed under a Creative Commons {form} 4.0 International License")]
    return found + [(name, f"SPDX-License-Identifier: {name}{end}") for name in NOTICES
                    for end in (("", "-only", "-or-later") if name in GNU or name == "GFDL-1.3" else ("",))]


def template_vocabulary(text: str) -> set[str]:
    """The same terms as ``terms_of``, for a template."""
    return {*re.findall(TERM, text.lower()), *("v" + number for number in re.findall(VERSION, text.lower()))}


def template_terms() -> tuple[list[tuple], float]:
    """``term, parts`` of each term of the templates, and the squared weight of all other terms.

    The weight is the inverse document frequency, where all templates of a
    licence count as one document.  ``parts`` has ``template, license, share``
    of each template with the term: its squared weight over the vector's length.
    Template -1 has all terms, with their squared weights.
    """
    found = [(name, template_vocabulary(text)) for name, text in templates()]
    users: dict[str, set[str]] = {}
    for name, terms in found:
        for term in terms:
            users.setdefault(term, set()).add(name)
    licenses = len({name for name, _ in found})
    squares = {term: (math.log((1 + licenses) / (1 + len(names))) + 1) ** 2 for term, names in users.items()}
    parts = {term: [(-1, "", square)] for term, square in squares.items()}
    for k, (name, terms) in enumerate(found):
        length = math.sqrt(sum(squares[term] for term in sorted(terms)))
        for term in terms:
            parts[term].append((k, name, squares[term] / length))
    return [(term, parts[term]) for term in sorted(parts)], (math.log(1 + licenses) + 1) ** 2


def terms_of(text: Column) -> Column:
    """The terms of a text: words, numbers and, apart from other numbers, versions.  Each counts once."""
    versions = F.regexp_extract_all(F.lower(text), F.lit(VERSION), F.lit(1))
    return F.array_distinct(F.concat(F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), F.lit(1)),
                                     F.transform(versions, lambda number: F.concat(F.lit("v"), number))))


def legal_part(paragraph: Column) -> Column:
    """The lines of a paragraph from its first to its last legal word, and ``AROUND`` lines on both sides."""
    lines = F.split(paragraph, "\n")
    legal = F.filter(F.transform(lines, lambda line, k: F.when(line.rlike(LEGAL), k)), lambda k: k.isNotNull())
    first = F.greatest(F.array_min(legal) - AROUND, F.lit(0))
    return F.array_join(F.slice(lines, first + 1, F.array_max(legal) + AROUND + 1 - first), "\n")


def license_passages(texts: DataFrame) -> DataFrame:
    """``_text, width, terms`` of the passages of ``texts (_text, text, whole)`` that may name a licence.

    From wide to narrow: 3 is a whole licence file, 2 all legal paragraphs
    together (a header or licence text, wherever it stands), 1 each of them, and
    0 each line with a notice.
    """
    def passage(width: int, text: Column) -> Column:
        return F.struct(F.lit(width).alias("width"), text.alias("passage"))

    legal = F.transform(F.filter(F.split("text", r"\n\s*\n"), lambda p: p.rlike(LEGAL)), legal_part)
    notices = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE))
    return (texts.where(F.col("text").rlike(NOTICE)).withColumn("legal", legal)
            .select("_text", F.inline(F.concat(
                F.filter(F.array(passage(3, F.col("text"))), lambda _: F.col("whole")),
                F.array(passage(2, F.array_join("legal", "\n"))),
                F.transform(F.filter("legal", lambda p: p.rlike(NOTICE)), lambda p: passage(1, p)),
                F.transform(notices, lambda line: passage(0, line)))))
            .select("_text", "width", terms_of(F.col("passage")).alias("terms")))


def nearest_templates(passages: DataFrame) -> DataFrame:
    """``passage, cosine, license``: the template nearest to each of ``passages (passage, terms)``."""
    rows, unknown = template_terms()
    known = passages.sparkSession.createDataFrame(
        rows, "term string, parts array<struct<template: int, license: string, share: double>>")
    sums = (passages.select("passage", F.size("terms").alias("n"), F.explode("terms").alias("term"))
            .join(F.broadcast(known), "term").select("passage", "n", F.inline("parts"))
            .groupBy("passage", "n", "template", "license").agg(F.sum("share").alias("share"), F.count(F.lit(1)).alias("known")))
    every = F.col("template") == -1
    square = F.max(F.when(every, F.col("share") + (F.col("n") - F.col("known")) * unknown))
    best = F.max(F.when(~every, F.struct(F.round("share", 9).alias("share"), "license")))
    return (sums.groupBy("passage").agg(square.alias("square"), best.alias("best"))
            .select("passage", (F.col("best.share") / F.sqrt("square")).alias("cosine"), "best.license"))


def find_notices(texts: DataFrame) -> DataFrame:
    """``_text, _notice``: cosine and licence of each of ``texts (_text, text, whole)`` that has a notice.

    The widest passages that reach ``LEAST_COSINE`` decide, because a line of a
    licence text may leave out the version or name another licence.
    """
    passages = saved(license_passages(texts).withColumn("passage", F.xxhash64("terms")), "passages")
    nearest = saved(nearest_templates(passages.select("passage", "terms").dropDuplicates(["passage"]))
                    .where(F.col("cosine") >= LEAST_COSINE), "nearest")
    best = F.max(F.struct("width", "cosine", "license"))
    return (passages.select("_text", "width", "passage").join(sized(nearest), "passage").groupBy("_text").agg(best.alias("best"))
            .select("_text", F.struct("best.cosine", "best.license").alias("_notice")))


def find_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file of ``files (path, text)``.

    Adds ``license`` (an SPDX identifier, or null), ``cosine`` (of the file's own
    best notice, if it has one) and ``licensed_by``: ``notice``, or the directory
    that the licence comes from.  If a directory has several licence files, the
    best match counts, then the last identifier in order.  A null or empty text
    has no notice; a file without a path inherits nothing.  Repeated rows are
    taken each.  Columns of those names are replaced; all others are kept.
    """
    kept = [c for c in files.columns if c not in ("license", "cosine", "licensed_by")]
    whole = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    own_text = F.xxhash64("text", whole)
    notices = saved(find_notices(files.select(own_text.alias("_text"), "text", whole.alias("whole"))), "notices")
    noticed = (files.select(*kept).withColumns({"_text": own_text, "_folder": F.regexp_extract("path", "^(.*)/", 1)})
               .join(sized(notices), "_text", "left"))

    granted = saved(noticed.where(F.col("path").rlike(LICENSE_FILE) & F.col("_notice").isNotNull())
                    .groupBy(F.col("_folder").alias("above")).agg(F.max("_notice").alias("granted")), "granted")
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    inherited = saved(noticed.where("path is not null").select("_folder").distinct()
                      .withColumn("above", F.explode(F.array_distinct(above))).join(sized(granted), "above")
                      .groupBy("_folder").agg(F.max_by(F.struct("above", "granted.license"), F.length("above")).alias("_from")), "inherited")
    own = F.col("_notice").isNotNull()
    return noticed.join(sized(inherited), "_folder", "left").select(
        *kept, F.when(own, F.col("_notice.license")).otherwise(F.col("_from.license")).alias("license"),
        F.col("_notice.cosine").alias("cosine"),
        F.when(own, F.lit("notice")).otherwise(F.col("_from.above")).alias("licensed_by"))
