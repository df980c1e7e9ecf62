"""Licence notices in texts, by Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words. Compared are lines,
paragraphs and, for notices within running text, runs of words around the
bigrams that tell a template. Everything here is a column expression or a
DataFrame operation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:")
_BSD_CLAUSES = (" 1. Redistributions of source code must retain the above copyright notice, this "
                "list of conditions and the following disclaimer. 2. Redistributions in binary "
                "form must reproduce the above copyright notice, this list of conditions and the "
                "following disclaimer in the documentation and/or other materials provided with "
                "the distribution.")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU {} as published by the Free Software Foundation, either version {} of the "
        "License, or (at your option) any later version.")
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Words and word pairs that tell a licence from its relatives: its kind and its version.
TELLING = ("^(nc|sa|nd|noncommercial|sharealike|noderivatives|noderivs|lesser|library|affero"
           "|version [0-9]|[0-9] [0-9])$")

#: Notices that texts carry, by SPDX identifier; public wording of the licences.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + " 3. Neither the name of the copyright holder nor the "
                     "names of its contributors may be used to endorse or promote products derived "
                     "from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    *(notice for kind, title in _CREATIVE_COMMONS.items()
      for version, ported in (("4.0", "International"), ("3.0", "Unported")) for notice in (
          (f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."),
          (f"CC-{kind}-{version}", "This work is licensed under a Creative Commons "
                                   f"{title} {version} {ported} License."))),
]


def _pairs(text: str) -> list[str]:
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _bigrams(text: str) -> list[str]:
    return sorted(set(_pairs(text)))


def _telling(text: str) -> str:
    parts = {*_pairs(text), *(word for pair in _pairs(text) for word in pair.split())}
    return ",".join(sorted(part for part in parts if re.match(TELLING, part)))


def normalised(text: Column) -> Column:
    """Lower-case ASCII words and numbers with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), "[^a-z0-9]+", " ")


def _must_have(bigrams: list[str], common: dict[str, int], least: float,
               chosen: Collection[str] = ()) -> list[str]:
    """Bigrams of which every text similar to the template has at least one.

    A Dice coefficient of t takes t / (2 - t) of the template's bigrams, so a
    text may lack the others but no more. Those ``chosen`` for other templates come
    first, then the rarest and longest.
    """
    needed = math.ceil(least / (2 - least) * len(bigrams) - 1e-9)
    return sorted(bigrams, key=lambda b: (
        b not in chosen, common[b], -len(b), b))[:len(bigrams) - needed + 1]


def _runs(text: Column, anchors: dict[str, set[tuple[int, int]]]) -> Column:
    """Runs of words that may be a notice, in the text's own wording.

    ``anchors`` has for each bigram the number of words before it in a template
    and of the template. Words may be missing or added, so a run also starts
    earlier or ends later by an eighth.
    """
    spans = {bigram: sorted({(before + more, size + more + after) for before, size in places
                             for more, after in ((0, 0), (size // 8, 0), (0, size // 8))})
             for bigram, places in anchors.items()}
    known = F.create_map(*(part for bigram, places in spans.items() for part in (
        F.lit(bigram), F.array(*(F.struct(F.lit(before).alias("before"), F.lit(size).alias("size"))
                                 for before, size in places)))))

    def cut(pieces: Column, at: Column, span: Column) -> Column:
        start = F.greatest(F.lit(1), at - span["before"])
        return F.trim(F.array_join(F.slice(
            pieces, start, at - span["before"] + span["size"] - start), ""))

    def of_pieces(pieces: Column) -> Column:  # a lambda's argument is computed only once
        words = F.transform(pieces, lambda p: F.regexp_replace(F.lower(p), "[^a-z0-9]+", ""))
        pairs = F.transform(F.array(words), lambda w: F.zip_with(
            w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))[0]
        found = F.filter(F.transform(pairs, lambda pair, i: F.struct(
            pair.alias("pair"), (i + 1).alias("at"))), lambda x: x["pair"].isin(*spans))
        return F.flatten(F.transform(found, lambda x: F.transform(
            F.element_at(known, x["pair"]), lambda span: cut(pieces, x["at"], span))))

    pieces = F.split(text, "(?<=[A-Za-z0-9])(?![A-Za-z0-9])")  # a word and the signs before it
    return F.flatten(F.transform(F.array(pieces), of_pieces))


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """Licence notices in documents: ``doc_id``, ``licence``, ``dice``, ``notice``.

    One row per document and licence, with its best match; a document without
    a notice, or with a null text, has none. A passage names the licence it
    resembles most, and none if it is part of a longer notice of another one. Kind and
    version must be the template's own, however similar the rest is. A template is compared
    only with passages whose number of bigrams allows a coefficient of ``least``.
    """
    pairs = [(name, _bigrams(text)) for name, text in templates or TEMPLATES]
    common: dict[str, int] = {}
    for bigram in (b for _, bigrams in pairs for b in bigrams):
        common[bigram] = common.get(bigram, 0) + 1
    anchors: dict[str, set[tuple[int, int]]] = {}
    for (_, text), (_, bigrams) in zip(templates or TEMPLATES, pairs):
        places = _pairs(text)
        for bigram in _must_have(bigrams, common, least, anchors):
            anchors.setdefault(bigram, set()).add((places.index(bigram), len(places) + 1))
    keys = sorted(anchors)
    whole = normalised(F.col("text"))
    likely = docs.select("doc_id", "text").where(F.exists(
        F.array(whole), lambda text: F.greatest(
            F.lit(False), *(F.contains(text, F.lit(f" {key} ")) for key in keys))))
    passages = F.array_distinct(F.concat(F.split("text", r"\n"), F.split("text", r"\n\s*\n"),
                                          _runs(F.col("text"), anchors)))
    words = F.split(F.trim(normalised(F.col("notice"))), " ")
    found = (likely.select("doc_id", F.explode(passages).alias("notice"))
             .withColumn("words", words).where(F.size("words") > 1)
             .withColumn("bigrams", F.array_distinct(F.zip_with(
                 F.slice("words", F.lit(1), F.size("words") - 1),
                 F.slice("words", F.lit(2), F.size("words") - 1),
                 lambda a, b: F.concat_ws(" ", a, b)))))
    known = F.array(*(F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, bigrams))
                               .alias("bigrams"), F.lit(_telling(text)).alias("telling"))
                      for (name, bigrams), (_, text) in zip(pairs, templates or TEMPLATES)))
    size, bound = F.size("bigrams"), least / (2 - least)
    fitting = F.filter(known, lambda t: (F.size(t["bigrams"]) >= size * bound)
                       & (size >= F.size(t["bigrams"]) * bound))
    template = F.col("template.bigrams")
    dice = 2 * F.size(F.array_intersect("bigrams", template)) / (size + F.size(template))
    matches = (found.withColumn("template", F.explode(fitting))
               .withColumn("dice", dice).where(F.col("dice") >= least)
               .where(F.array_join(F.array_sort(F.array_distinct(F.filter(
                   F.concat("words", "bigrams"), lambda part: part.rlike(TELLING)))), ",")
                      == F.col("template.telling"))
               .groupBy("doc_id", "notice").agg(F.max_by(F.struct(
                   F.col("template.licence").alias("licence"), "dice", "notice",
                   F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("plain")),
                   F.struct("dice", size)).alias("match"))
               .groupBy("doc_id").agg(F.collect_list("match").alias("matches")))
    own = F.filter("matches", lambda one: ~F.exists("matches", lambda other: (
        other["licence"] != one["licence"]) & (F.length(other["plain"]) > F.length(one["plain"]))
        & F.contains(other["plain"], one["plain"])))
    return (matches.select("doc_id", F.explode(own).alias("match"))
            .groupBy("doc_id", F.col("match.licence").alias("licence"))
            .agg(F.max("match.dice").alias("dice"), F.max_by("match.notice", F.struct(
                "match.dice", "match.notice")).alias("notice")))
