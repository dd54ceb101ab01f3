"""Licence notices in texts, by similarity to templates.

A notice may stand anywhere: alone, inside a longer line, or wrapped in a
comment block. Texts are normalised to words, and runs of words as long as a
template are compared with it by the Dice coefficient over distinct word
bigrams: twice the shared ones, divided by the sizes of both.

The coefficient bounds how much the sizes may differ, and so how many of a
template's bigrams a notice can lack. One more than that number are the
template's anchors: every notice has one of them, so only runs around anchors
are compared. Everything is made of Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _named(identifier: str, *names: str) -> tuple[str, ...]:
    """Short notices: a tag with the licence's identifier, and sentences or fields with one of its names."""
    fields = (f"License: {name.removesuffix(' License')}" for name in names)
    return f"License-Identifier: {identifier}", *fields, *(f"under the {name}" for name in names)


def _gnu(name: str, version: str, *subjects: str) -> tuple[str, ...]:
    """The usual wordings of a GNU licence; versions and names differ in few words, so each needs its own."""
    short = "".join(word[0] for word in name.split())
    texts = [
        f"This work is licensed under the GNU {name}, version {version}.",
        *_named(f"{short}-{version if '.' in version else version + '.0'}", f"GNU {name} v{version}", f"GNU {name} version {version}"),
        f"License: {short}v{version}",
    ]
    for subject in subjects:
        terms = f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        texts += [
            f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option)"
            " any later version.",
            f"{terms} as published by the Free Software Foundation, version {version} of the License.",
            f"{terms} version {version} as published by the Free Software Foundation.",
        ]
    return tuple(texts)


def _creative_commons(short: str, name: str) -> tuple[str, ...]:
    return (
        *_named(f"CC-{short}-4.0", f"CC {short} 4.0 License"),
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
_BSD_CONDITIONS = (
    f"{_BSD_TERMS} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
#: Notices by licence, as projects and documents commonly word them. "BSD" is the sentence that all BSD licences begin
#: with; the conditions after it tell which one it is.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        *_named("Apache-2.0", "Apache 2.0 License", "Apache License, Version 2.0", "Apache License 2.0"),
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
        ' on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for'
        " the specific language governing permissions and limitations under the License.",
    ),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "program"),
    "BSD": (_BSD_TERMS,),
    "BSD-2-Clause": (*_named("BSD-2-Clause", "BSD 2-Clause License"), "Licensed under the BSD 2-Clause License.", _BSD_CONDITIONS),
    "BSD-3-Clause": (
        *_named("BSD-3-Clause", "BSD 3-Clause License"),
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        f"{_BSD_CONDITIONS} 3. {_BSD_NAMES}",
        _BSD_NAMES,
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu("General Public License", "2", "program"),
    "GPL-3.0": _gnu("General Public License", "3", "program"),
    "ISC": (
        *_named("ISC", "ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library", "program"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library", "program"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library", "program"),
    "MIT": (
        *_named("MIT", "MIT License"),
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        *_named("MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
#: Words that all templates together may have; a third of them are sent to every task as anchors.
MAX_TEMPLATE_WORDS = 100_000
#: Words so common that a bigram with one of them makes a poor anchor; so do words of one or two letters.
_COMMON = {"and", "any", "for", "from", "not", "that", "the", "this", "under", "with", "you"}

_WORDS = r"filter(split(lower({}), '[^\\p{{L}}\\p{{N}}]+'), w -> w <> '')"
_PAIRED = "slice(run, {}, greatest(size(run) - 1, 0))"
_BIGRAMS = f"array_distinct(zip_with({_PAIRED.format(1)}, {_PAIRED.format(2)}, (a, b) -> concat(a, ' ', b)))"


def _anchors(template: list[str], ratio: float) -> tuple[list[str], list[tuple[int, str]]]:
    """A template's distinct bigrams, and its anchors with their places: as many as make every notice have one."""
    placed = [" ".join(pair) for pair in zip(template, template[1:])]
    pairs = list(dict.fromkeys(placed))

    def commonness(pair: str) -> tuple[int, int, str]:
        return sum(len(word) < 3 or word in _COMMON for word in pair.split(" ")), -len(pair), pair

    # The small number keeps rounding from taking one anchor too few.
    chosen = set(sorted(pairs, key=commonness)[: len(pairs) - math.ceil(len(pairs) * ratio - 1e-9) + 1])
    return pairs, [(at, pair) for at, pair in enumerate(placed) if pair in chosen]


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> DataFrame:
    """Licence notices of each text: doc_id, notice_no, license_id, similarity and notice.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A run of
    words that shares an anchor with a template, is aligned with it there and
    lies within the text is compared with it, and matches at ``least`` or
    above. Matching runs that overlap are one notice; its licence is that of
    the run with most shared bigrams, then of the most similar one, then the
    smaller license_id. notice is that run's words; notice_no counts a text's
    notices from 1. Texts without notice, null and empty ones give no row;
    repeated rows give their rows once; templates of one word match nothing.
    """
    templates = TEMPLATES if templates is None else templates
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    if sum(len(text.split()) for _, text in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates can have {MAX_TEMPLATE_WORDS} words at most")
    ratio = least / (2 - least)
    spark = docs.sparkSession
    found = spark.createDataFrame(rows, "license_id string, template string").select("license_id", F.expr(_WORDS.format("template")).alias("words"))
    table = []
    for license_id, words in found.distinct().collect():
        if len(words) > 1:
            pairs, anchors = _anchors(words, ratio)
            table += [(license_id, len(words), pairs, at, pair) for at, pair in anchors]
    longest = max((row[1] for row in table), default=0)
    anchored = F.broadcast(spark.createDataFrame(table, "license_id string, length int, template array<string>, at int, anchor string"))
    known = {row[4] for row in table}

    def pair_at(place: Column) -> Column:
        return F.concat(F.get("words", place), F.lit(" "), F.get("words", place + 1))

    def around(place: Column) -> Column:
        """The words in reach of a template's run at this place, so that rows need not carry whole texts."""
        first = F.greatest(place - longest, F.lit(0))
        near = F.slice("words", first + 1, F.lit(2 * longest))
        return F.struct(place.alias("place"), pair_at(place).alias("anchor"), first.alias("first"), near.alias("near"))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 2), lambda place: pair_at(place).isin(known))
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("n_words") - F.col("length")))
    text_key = ("doc_id", "text_hash")
    runs = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.expr(f"explode(array({_WORDS.format('text')}))").alias("words"))
        .where(F.size("words") > 1)
        # Exploding an array of one binds the value; otherwise each use would compute it again.
        .withColumn("places", F.explode(F.array(places)))
        .where(F.size("places") > 0)
        .select(*text_key, F.size("words").alias("n_words"), F.inline(F.transform("places", around)))
        .join(anchored, "anchor")
        .withColumn("start", start)
        .withColumn("run", F.explode(F.array(F.slice("near", F.col("start") - F.col("first") + 1, F.col("length")))))
        .withColumn("pairs", F.explode(F.array(F.expr(_BIGRAMS))))
        .where(F.size("pairs") >= ratio * F.size("template"))
        .withColumn("shared", F.explode(F.array(F.size(F.array_intersect("pairs", "template")))))
        .withColumn("similarity", 2 * F.col("shared") / (F.size("pairs") + F.size("template")))
        .where(F.col("similarity") >= least)
        .select(*text_key, "start", (F.col("start") + F.size("run")).alias("end"), "shared", "similarity", "license_id", F.array_join("run", " ").alias("notice"))
        .distinct()
    )
    in_order = Window.partitionBy(*text_key).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") < reached, 0).otherwise(1)
    best = F.min(F.struct((-F.col("shared")).alias("few"), (-F.col("similarity")).alias("far"), "license_id", "start", "notice"))
    return (
        runs.withColumn("opens", opens)
        .withColumn("notice_no", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*text_key, "notice_no")
        .agg(best.alias("best"))
        .select("doc_id", "notice_no", "best.license_id", (-F.col("best.far")).alias("similarity"), "best.notice")
    )
