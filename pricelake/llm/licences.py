"""Find the licence of every file of a source tree.

Licence files and the notices in other files become sparse TF-IDF vectors and
are compared by cosine with whole licence texts, the standard file headers and
common short notices.  An SPDX identifier names the licence itself.  A file
without a notice of its own takes the licence of the nearest directory above it
that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.storage import quoted, written

#: Whole licence texts, each in a file of its SPDX name.
TEXTS = Path(__file__).with_name("licence_texts")
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received
a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_LICENCES = [
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
CREATIVE_COMMONS = [
    ("CC-BY-4.0", "CC BY 4.0", "Attribution"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "Attribution-ShareAlike"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "Attribution-NonCommercial"),
]
#: What licences are called for short, by SPDX name.
SHORT_NAMES = [
    ("MIT", "MIT"),
    ("ISC", "ISC"),
    ("Apache-2.0", "Apache 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    ("BSD-2-Clause", "2-clause BSD"),
    ("BSD-3-Clause", "3-clause BSD"),
    *((spdx, spdx) for spdx in ("Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", *(gnu[0] for gnu in GNU_LICENCES))),
    *((spdx, f"{spdx.split('-')[0]}{blank}v{version}") for spdx, _, version in GNU_LICENCES for blank in ("", " ")),
]
#: Standard file headers and the usual wording of short notices, by SPDX name.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    ),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    *((spdx, f"Licensed under the GNU {name}, version {version}") for spdx, name, version in GNU_LICENCES),
    *((spdx, GNU_HEADER.format(name=name, version=version)) for spdx, name, version in GNU_LICENCES),
    *((spdx, (GNU_HEADER + GNU_REST).format(name=name, version=version)) for spdx, name, version in GNU_LICENCES),
    *((spdx, f"license {short}") for spdx, short in SHORT_NAMES),
    *((spdx, f"Licensed under the {short}") for spdx, short in SHORT_NAMES),
    *((spdx, f"Licensed under the terms of the {short} license") for spdx, short in SHORT_NAMES),
    *((spdx, f"Licensed under {short}") for spdx, short, _ in CREATIVE_COMMONS),
    *((spdx, f"This work is licensed under a Creative Commons {name} 4.0 International License") for spdx, _, name in CREATIVE_COMMONS),
]
NOTICE = r"(?i)licen[cs]e|spdx|permission is hereby|permission to use|redistribution and use"
#: Names such as LICENSE, COPYING.LESSER, LICENSE-MIT and MIT-LICENSE.txt, but no program about licences.
LICENCE_FILE = (
    r"(?i)^(?:(?:mit|isc|apache|bsd|mpl|cc|[al]?gpl)[\w.+-]*[-_.])?(?:licen[cs]e|copying|notice)"
    r"(?:[-_.](?:mit|isc|apache|bsd|mpl|cc|[al]?gpl|lesser|lib)[\w+-]*(?:\.\d+)*)?(?:\.(?:txt|text|md|markdown|rst|html?|adoc|org))?$"
)
#: The licence expression after an SPDX tag.
SPDX = r"(?i:SPDX-License-Identifier:)[ \t]*(\(*\w[\w.+-]*(?<=[\w+])\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+-]*(?<=[\w+])\)*)*)"
#: A comment's last line and the line after it, if that is none; and the marks around comments of several lines.
COMMENT_LINE = r"[ \t]*(?:#|//|;|--|%|\*)"
COMMENT_END = rf"(?md)^({COMMENT_LINE}.*)\n(?!{COMMENT_LINE})|/\*|\*/|<!--|-->"
BLANK_LINE = r"\n[ \t\r#*/;%-]*\n"


def templates_known() -> list[tuple[str, str]]:
    """SPDX names with the texts and notices that stand for them."""
    return [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))] + NOTICES


def notices(text: Column) -> Column:
    """The passages of a text that speak of a licence: whole comments, paragraphs and single lines."""
    comments = F.split(F.regexp_replace(text, COMMENT_END, "$1\f"), "\f")
    passages = [comments, F.flatten(F.transform(comments, lambda c: F.split(c, BLANK_LINE))), F.split(text, "\n")]
    return F.array_distinct(F.filter(F.concat(*passages), lambda passage: passage.rlike(NOTICE)))


def all_of(licences: Column) -> Column:
    """One expression for several licences that hold together."""
    names = F.array_sort(F.array_distinct(licences))
    several = F.transform(names, lambda name: F.when(name.contains(" OR "), F.concat(F.lit("("), name, F.lit(")"))).otherwise(name))
    return F.array_join(F.when(F.size(names) > 1, several).otherwise(names), " AND ")


def declared(text: Column) -> Column:
    """The licence that a text's SPDX tags name, without what they say of later versions; empty if it has none."""
    return F.regexp_replace(all_of(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1))), r"(?:-only|-or-later|\+)(?=$|[ )])", "")


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def counted(passages: DataFrame, *names: str) -> DataFrame:
    """How often each term stands in each passage."""
    return passages.select(*names, F.explode(terms(F.col("text"))).alias("term")).groupBy(*names, "term").count()


def best_templates(passages: DataFrame, templates: DataFrame, least_cosine: float) -> DataFrame:
    """The licence and cosine of the most similar template of each ``passage``, a digest of its ``text``.

    A term weighs more the fewer templates hold it.  One that no template holds,
    such as the name of a program or its owner, tells no licences apart and
    weighs least.
    """
    number = templates.count()
    frequency = counted(templates, "licence", "passage").groupBy("term").agg(F.count("*").alias("templates"))
    weight = F.log((1 + F.lit(number)) / (1 + F.coalesce("templates", F.lit(number)))) + 1

    def weighted(rows: DataFrame, *names: str) -> DataFrame:
        return counted(rows, *names).join(F.broadcast(frequency), "term", "left").select(
            *names, "term", ((1 + F.log("count")) * weight).alias("w")
        )

    known = weighted(templates, "licence", "passage").withColumnRenamed("passage", "template")
    length = known.groupBy("licence", "template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    known = known.join(length, ["licence", "template"]).select("term", "licence", "template", (F.col("w") / F.col("size")).alias("share"))
    found = weighted(passages.dropDuplicates(["passage"]), "passage")
    lengths = found.groupBy("passage").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("size"))
    products = found.join(F.broadcast(known), "term").groupBy("passage", "licence", "template").agg(F.sum(F.col("w") * F.col("share")).alias("product"))
    cosine = products.join(lengths, "passage").withColumn("cosine", F.least(F.col("product") / F.col("size"), F.lit(1.0)))
    best = cosine.where(F.col("cosine") >= least_cosine).groupBy("passage").agg(F.max(F.struct("cosine", "licence")).alias("best"))
    return best.select("passage", "best.*")


def scan(files: DataFrame, templates: list[tuple[str, str]] | None = None, least_cosine: float = 0.7) -> DataFrame:
    """Add ``licence``, ``cosine`` and ``origin`` to every file (columns ``path`` and ``text``).

    An SPDX tag counts before any wording, with the cosine 1.  ``origin`` is
    ``own`` for a licence found in the file and ``inherited`` for those of the
    licence files in the nearest directory above it that has any, joined by
    ``AND`` (``cosine`` is then the lowest of theirs).  A file with neither, with
    NULL or empty text in a tree without licence files, or with a NULL path has
    NULLs.  Of equally similar templates the last by name counts.
    Repeated rows and all other columns are kept; ``text`` is left out, and
    columns with the names of the new ones are replaced.
    """
    spark: SparkSession = files.sparkSession
    known = spark.createDataFrame(templates or templates_known(), "licence string, text string").withColumn("passage", F.md5("text"))
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", r"(^|/)[^/]*$", "")
    is_licence = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    found = F.when(F.col("text").rlike(NOTICE), notices(F.col("text"))).otherwise(F.array().cast("array<string>"))
    passages = F.when(is_licence, F.concat(F.array("text"), found)).otherwise(found)
    # Texts are read once; what speaks of licences is a small part of them.
    speaking = files.where("path is not null and text is not null").select("path", declared(F.col("text")).alias("licence"), passages.alias("passages"))
    speaking = written(speaking.where("licence <> '' or size(passages) > 0"), "licence-notices")
    parts = speaking.select("path", F.explode("passages").alias("text")).withColumn("passage", F.md5("text"))
    best = best_templates(parts.select("passage", "text"), known, least_cosine)
    similar = parts.select("path", "passage").distinct().join(best, "passage").select("path", F.lit(False).alias("named"), "cosine", "licence")
    named = speaking.where("licence <> ''").select("path", F.lit(True).alias("named"), F.lit(1.0).alias("cosine"), "licence")
    own = similar.unionByName(named).groupBy("path").agg(F.max(F.struct("named", "cosine", "licence")).alias("own"))
    own = written(own.select("path", "own.cosine", "own.licence"), "own-licences")
    # Each directory is looked up once, however many files it holds.
    granted = own.where(is_licence).groupBy(folder.alias("above"))
    granted = granted.agg(F.struct(F.min("cosine").alias("cosine"), all_of(F.collect_set("licence")).alias("licence")).alias("granted"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    folders = files.select(folder.alias("folder")).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(granted, "above").groupBy("folder").agg(F.max_by("granted", F.length("above")).alias("granted"))
    others = [c for c in files.columns if c.lower() not in ("text", "licence", "cosine", "origin")]
    rows = files.select(F.struct(*[F.col(quoted(c)) for c in others]).alias("row"), "path", folder.alias("folder"))
    rows = rows.join(own.select("path", F.struct("cosine", "licence").alias("own")), "path", "left").join(nearest, "folder", "left")
    chosen = F.coalesce("own", "granted")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("granted").isNotNull(), "inherited")
    kept = [F.col(f"row.{quoted(c)}") for c in others]
    return rows.select(*kept, chosen["licence"].alias("licence"), chosen["cosine"].alias("cosine"), origin.alias("origin"))
