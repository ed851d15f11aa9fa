"""Licences of files: notices compared with templates, then inheritance from the nearest directory.

Every line and every paragraph of a whole text is compared with the templates
by the cosine of sparse TF-IDF vectors. Which licence a notice grants is read
from the name and version it gives, because relatives (GPL and LGPL, CC BY-SA and
CC BY-NC-SA) differ in a word or a digit that hardly moves the cosine. Licence
files (``LICENSE``, ``COPYING``) speak for their directory; a file without a
notice of its own takes the licence of the nearest directory above it that has
one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written
from devpulse.llm.text_arrays import text_slices

#: Stands for the name of any licence in ``NAMES``, with its version if that follows.
NAME = "licencename"
#: Notices and the SPDX identifier of each; None where the notice itself names the licence.
TEMPLATES = [
    (None, f"Licensed under the {NAME}."),
    (None, f"Released under the {NAME}."),
    (None, f"This work is licensed under the {NAME}."),
    (None, f"This project is licensed under the terms of the {NAME}."),
    (None, f"Distributed under the {NAME}. See LICENSE for more information."),
    (None, f"Use of this source code is governed by a {NAME} that can be found in the LICENSE file."),
    (None, f"SPDX-License-Identifier: {NAME}"),
    (None, f"SPDX-License-Identifier: {NAME} or later"),
    (None, f"{NAME}"),
    (None, f"The {NAME} ({NAME})"),
    (None, f"{NAME}, February 1989"),
    (None, f"{NAME}, June 1991"),
    (None, f"{NAME}, February 1999"),
    (None, f"{NAME}, 29 June 2007"),
    (None, f"{NAME}, 19 November 2007"),
    (None, f"{NAME}, January 2004 http://www.apache.org/licenses/"),
    (None, f"{NAME}, August 17th, 2003"),
    (None, f"{NAME}, November 2002"),
    (None, f"{NAME}, 3 November 2008"),
    (None, f"{NAME} International Public License"),
    (None, f"{NAME} Unported"),
    (None, f"{NAME} Universal"),
    (None, f"This work is licensed under a {NAME} International License."),
    (None, f"Licensed under the {NAME} (the \"License\"); you may not use this file except in compliance with the License."),
    (None, f"Licensed under the {NAME} (the \"License\"); you may not use this file except in compliance with the License. "
           "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    (None, f"This program is free software: you can redistribute it and/or modify it under the terms of the {NAME}"),
    (None, f"This program is free software; you can redistribute it and/or modify it under the terms of the {NAME} as published by the "
           "Free Software Foundation; either version of the License, or (at your option) any later version."),
    (None, f"This Source Code Form is subject to the terms of the {NAME}."),
    (None, f"This Source Code Form is subject to the terms of the {NAME}. If a copy of the MPL was not distributed with this file, "
           "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                     "conditions are met:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions:"),
]
#: Clauses elsewhere in a text that make its licence another one; the first that is there decides.
CLAUSES = {"BSD-2-Clause": [(r"advertising\s+materials\s+mentioning", "BSD-4-Clause"), (r"endorse\s+or\s+promote", "BSD-3-Clause")]}
_GNU = r"(?:gnu\s+)?%s\s*general\s+public\s+licen[cs]e"
_CC_TERM = r"non-?\s?commercial|nc|share-?\s?alike|sa|no-?\s?deriv(?:ative)?s?(?:\s+works)?|nd"
#: How licences are called in lower case. Longer names come first.
NAMES = [
    ("AGPL", _GNU % "affero" + r"|(?:gnu\s+)?agpl"), ("LGPL", _GNU % "(?:lesser|library)" + r"|(?:gnu\s+)?lgpl"), ("GPL", _GNU % "" + r"|(?:gnu\s+)?gpl"),
    ("GFDL", r"(?:gnu\s+)?free\s+documentation\s+licen[cs]e|(?:gnu\s+)?gfdl"),
    ("Apache", r"apache(?:\s+software)?\s+licen[cs]e|apache(?=[\s-]*v?\d)"), ("MPL", r"mozilla\s+public\s+licen[cs]e|mpl(?=[\s-]*v?\d)"),
    ("EPL", r"eclipse\s+public\s+licen[cs]e|epl(?=[\s-]*v?\d)"), ("BSL", r"boost\s+software\s+licen[cs]e|bsl(?=[\s-]*v?\d)"),
    ("BSD-3-Clause", r"(?:bsd[\s-]+3[\s-]+clause|3[\s-]clause\s+bsd|(?:new|modified|revised)\s+bsd)(?:\s+licen[cs]e)?"),
    ("BSD-2-Clause", r"(?:bsd[\s-]+2[\s-]+clause|2[\s-]clause\s+bsd|simplified\s+bsd)(?:\s+licen[cs]e)?"), ("BSD", r"bsd(?:-style)?\s+licen[cs]e"),
    ("MIT", r"mit\s+licen[cs]e|(?<=identifier: )mit|(?<=under )mit|(?<=\()mit(?=\))"), ("ISC", r"isc\s+licen[cs]e|(?<=identifier: )isc"),
    ("CC0", r"cc0|creative\s+commons\s+zero"),
    ("CC-BY", rf"(?:(?:creative\s+commons|cc)[\s-]+(?:attribution|by)|attribution(?=[\s-]+(?:non|share|no|\d)))(?P<terms>(?:[\s-]+(?:{_CC_TERM})\b)*)"),
]
#: Licences that have no versions.
UNVERSIONED = {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"}
_VERSION = r"v?(?:ersion|\.)?\s*(?P<version>\d+(?:\.\d+)?)"
_NAMED = re.compile(r"\b(?:" + "|".join(f"(?P<n{k}>{pattern})" for k, (_, pattern) in enumerate(NAMES))
                    + rf")(?:\s+licen[cs]e\b)?(?:[\s,(-]*{_VERSION}(?![\w]))?")
_LATER_VERSION = re.compile(r"\bversion\s+(\d+(?:\.\d+)?)(?=\s+of\s+the\s+licen[cs]e(?:name)?|,?\s+or\b)")
#: What tells a grant from a mere mention of a licence.
_GRANT = re.compile(r"\b(?:licen[cs]ed|released|distributed|available|redistribute|subject to|governed by|identifier)\b")
#: Every notice has one of these; other passages need no comparison.
_SIGN = re.compile(r"licen[cs]e|permission|redistribution|public domain|creative commons|attribution|\bcc|gpl")
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
_WORD = re.compile(r"[a-z]+|\d+")


def read_names(passage: str) -> tuple[str, set[str]]:
    """The passage with ``NAME`` for each licence name, and the identifiers of the licences it names.

    A name whose version is nowhere in the passage is given without one.
    """
    found: set[tuple[str, str | None]] = set()

    def replace(match: re.Match[str]) -> str:
        name = next(n for k, (n, _) in enumerate(NAMES) if match[f"n{k}"])
        if name == "CC-BY":
            terms = match["terms"]
            name += "".join(f"-{short}" for short, form in (("NC", r"nc|commercial"), ("ND", r"nd|deriv"), ("SA", r"sa|alike")) if re.search(form, terms))
        found.add((name, match["version"]))
        return f" {NAME} "

    rest = _NAMED.sub(replace, passage)
    later = _LATER_VERSION.search(rest)
    if later:
        rest = _LATER_VERSION.sub("version", rest)
    versions = {n for n, v in found if v}
    licenses = set()
    for name, version in found:
        version = version or (later[1] if later else None)
        if name in UNVERSIONED:
            licenses.add(name)
        elif version:
            licenses.add(f"{name}-{version if '.' in version else version + '.0'}")
        elif name not in versions:
            licenses.add(name)
    return rest, licenses


def passages(text: str) -> Iterator[str]:
    """Every line, and every paragraph of several lines; a line without words, as in comments, ends a paragraph."""
    block: list[str] = []
    for line in [*text.lower().split("\n"), ""]:
        if _WORD.search(line):
            yield line
            block.append(line)
        else:
            if len(block) > 1:
                yield " ".join(block)
            block = []


def word_weights(files: DataFrame, templates: list[tuple[str | None, str]]) -> tuple[dict[str, float], float]:
    """Inverse document frequency over all files of the templates' words, and that of a word in no file."""
    wanted = {w for _, t in templates for w in _WORD.findall(read_names(t.lower())[0])}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Counter(), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for text in part["text"].to_pylist():
                    found.update(wanted.intersection(_WORD.findall((text or "").lower())))
                    rows += 1
        found[""] = rows
        yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counts = {r["word"]: r["n"] for r in files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.get("", 0) + 1
    return {w: 1 + log(total / (1 + counts.get(w, 0))) if counts.get(w, 0) < total else 1.0 for w in wanted}, 1 + log(total)


def notices(files: DataFrame, templates: list[tuple[str | None, str]], threshold: float) -> DataFrame:
    """Adds license and similarity of the notice closest to a template; null below ``threshold``. Drops ``text``."""
    weights, unknown = word_weights(files, templates)

    def vector(words: list[str]) -> tuple[dict[str, float], float]:
        found = {w: n * weights.get(w, unknown) for w, n in Counter(words).items()}
        return found, sqrt(sum(v * v for v in found.values()))

    known = [(name, *vector(_WORD.findall(read_names(t.lower())[0]))) for name, t in templates]
    columns = [c for c in files.columns if c != "text"]

    def best(text: str) -> tuple[str | None, float | None]:
        top: tuple[bool, float, str | None] = (False, 0.0, None)
        if not _SIGN.search(text.lower()):
            return None, None
        for passage in passages(text):
            if not _SIGN.search(passage):
                continue
            rest, named = read_names(passage)
            own, size = vector(_WORD.findall(rest))
            grants = _GRANT.search(passage) is not None
            for name, template, length in known:
                # A notice that names several licences does not say which one holds.
                license = name or (next(iter(named)) if len(named) == 1 else None)
                if license is None or name is None and not grants and not own.keys() <= template.keys():
                    continue
                cosine = sum(v * own.get(w, 0.0) for w, v in template.items()) / (size * length or 1)
                # A licence with its version says more than one without, as in the title above the version.
                exact = license in UNVERSIONED or any(c.isdigit() for c in license) or license == name
                if cosine >= threshold and (exact, cosine) > (top[0], top[1] + 1e-9 * (exact == top[0])):
                    top = (exact, cosine, license)
        license = next((other for clause, other in CLAUSES.get(top[2] or "", ()) if re.search(clause, text.lower())), top[2])
        return (license, top[1]) if license else (None, None)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [best(t or "") for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                                 names=[*columns, "license", "similarity"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.select(columns).schema.fields)
    return files.mapInArrow(compare, f"{kept}, license string, similarity double")


def scan(files: DataFrame, templates: list[tuple[str | None, str]] = TEMPLATES, threshold: float = 0.8, id_col: str = "doc_id",
         path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file: its own notice's, or that of the nearest directory above with a licence file.

    Returns one row per input row: ``id_col``, path, license, similarity (of its
    own notice), declared_in (the directory it is inherited from; null for an own
    notice). A null or empty text has no notice; a null path inherits nothing. Of
    several licence files in a directory, the closest to its template speaks.
    """
    source = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    found = written(notices(source, templates, threshold), "license-notices").withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", ""))
    declared = found.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(F.col("directory").alias("declared_in")) \
        .agg(F.min_by("license", F.struct(-F.col("similarity"), "license")).alias("inherited"))
    # Each directory once, whatever the number of its files, with all those above it.
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    nearest = found.where("license IS NULL AND path IS NOT NULL").select("directory").distinct() \
        .select("directory", F.explode(F.array_distinct(above)).alias("declared_in")).join(declared, "declared_in") \
        .groupBy("directory").agg(F.max_by(F.struct("declared_in", "inherited"), F.length("declared_in")).alias("from"))
    own = F.col("license").isNotNull()
    return found.join(nearest, "directory", "left").select(
        F.col("id").alias(id_col), "path", F.coalesce("license", "from.inherited").alias("license"), "similarity",
        F.when(~own, F.col("from.declared_in")).alias("declared_in"))
