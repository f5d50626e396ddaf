"""Find licence notices with a paragraph classifier that templates confirm."""

from __future__ import annotations

import random
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The notice that the GNU licences ask for, with their name and version left open.
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Usual notices of each licence family. The lines that name a licence by its short identifier are added below.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _GNU.format("Affero General Public License", 3),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
    ],
    "All-Rights-Reserved": [
        "All rights reserved.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "Released under the CC0 1.0 Universal Public Domain Dedication.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("General Public License", 2),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it under the terms of the GNU General Public License, version 3.",
        _GNU.format("General Public License", 3),
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _GNU.format("Lesser General Public License", 2.1),
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _GNU.format("Lesser General Public License", 3),
    ],
    "MIT": [
        "MIT License",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
for _name, _texts in TEMPLATES.items():
    if _name not in ("All-Rights-Reserved", "BSD"):
        _texts.append(f"Identifier: {_name}")
#: Notices of no family above; the classifier learns from them what else a notice looks like.
OTHER_NOTICES = [
    "This work is licensed under the terms of the Public Licence.",
    "Distributed under the terms of the licence agreement.",
    "Copyright by the authors.",
    "Reproduced with permission of the copyright holder.",
    "Some rights reserved.",
    "SPDX-License-Identifier: LicenseRef-Other",
    "No part of this work may be copied without written permission.",
]
#: The classes of the classifier: plain text, each family, and other notices.
FAMILIES = ["plain", *TEMPLATES, "unknown"]
#: What notices speak of; a paragraph without any of it is passed over.
NOTICE_WORDS = r"licen[cs]|copyright|©|rights|reserved|permission|permitted|redistribut|\b(?:apache|bsd|cc0|cc.by|[al]?gpl|mozilla|mpl|creative commons)\b"
#: Share of a template's word pairs that a paragraph must hold to confirm its family.
AGREEMENT = 0.6
FEATURES = 1 << 11
#: Marks that start the lines of a comment in source code.
COMMENT = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--|;+)[ \t]*"
#: A line break inside a sentence: the next line goes on in lower case, or this one ends in a word that needs another.
WRAP = r"""(?<=[\p{L}\d,;"')])[ \t\r]*\n[ \t]*(?=[a-z("])|(?<=\b(?:a|and|by|for|in|of|or|the|this|to|under|with|GNU|General|Public))[ \t\r]*\n[ \t]*(?=\S)"""


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _with_features(paragraphs: DataFrame) -> DataFrame:
    """Add the words and word pairs of each paragraph, and their hashed counts."""
    split = paragraphs.withColumn("_words", F.filter(F.split(F.lower("paragraph"), "[^a-z0-9]+"), lambda w: w != ""))
    count = F.size("_words") - 1
    pairs = F.zip_with(F.slice("_words", 1, count), F.slice("_words", 2, count), lambda a, b: F.concat_ws(" ", a, b))
    terms = F.when(F.size("_words") > 1, F.concat("_words", pairs)).otherwise(F.col("_words"))
    return HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features").transform(split.withColumn("terms", terms).drop("_words"))


def _examples(copies: int = 40, seed: int = 3) -> list[tuple[int, str]]:
    """Notices of each family with words left out or filler words around them."""
    rng, rows = random.Random(seed), []
    for label, texts in enumerate([*TEMPLATES.values(), OTHER_NOTICES], start=1):
        for text in texts:
            for _ in range(copies):
                words = [w for w in text.split() if rng.random() > 0.08]
                filler = rng.choices(["project", "see", "file", "copyright", "authors", "2020", "all", "of", "and", "notice"], k=rng.randint(0, 6))
                rows.append((label, " ".join([*filler, *words])))
    return rows


def train_license_model(docs: DataFrame, background: int = 3000, text_col: str = "text"):
    """Fit the classifier on notices and on at most ``background`` other paragraphs.

    The background are first paragraphs of evenly hashed documents; a few of them may be
    notices. Returns the fitted model and the probability above which a family is believed:
    99.9% of the held-out background stay below it.
    """
    total = max(1, docs.count())
    some = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) < (1 << 30) * min(1.0, background / total))
    plain = some.select(F.lit(0).alias("label"), F.substring_index(text_col, "\n", 1).alias("paragraph")).where("length(paragraph) > 0 and not lower(paragraph) rlike 'licen[cs]|copyright|©|rights reserved|permission to|redistribut'").limit(background)
    known = docs.sparkSession.createDataFrame(_examples(), "label int, paragraph string")
    rows = _with_features(known.union(plain).coalesce(4))
    held = F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25).fit(rows.where(~held))
    doubt = vector_to_array("probability")[0]
    worst = model.transform(rows.where(held & (F.col("label") == 0))).agg(F.percentile_approx(1 - doubt, 0.999, 10_000)).first()[0]
    return model, min(0.9, max(0.5, worst or 0.5))


#: Version numbers and clause counts, by the words around them.
_NUMBER = r"(?:version|licen[cs]e|by|nc|nd|sa|attribution|commercial|derivatives|derivs|alike|bsd|gpl|mpl|apache|cc0|v)[\s,.(-]*v?(\d(?:\.\d+)?)(?!\d)"
#: Words that make a licence another one.
VARIANTS = {
    "nc": r"\bnc\b|non-?\s?commercial",
    "nd": r"\bnd\b|no-?\s?deriv",
    "sa": r"\bsa\b|share-?\s?alike",
    "lesser": r"\blesser\b|\blgpl|\blibrary general\b",
    "affero": r"\baffero\b|\bagpl",
}


def _numbers(text: str) -> list[str]:
    return sorted({re.sub(r"\.0$", "", n) for n in re.findall(_NUMBER, text.lower())})


def _confirmed(likely: Column, terms: Column, paragraph: Column) -> Column:
    """The most probable family that a template confirms: a struct of probability, agreement and family.

    A template confirms a paragraph that holds enough of its word pairs and (in lower case)
    names its version or clause count and the same variants: those words set licences apart
    that else read alike. Null if no template does.
    """
    numbers = F.transform(F.regexp_extract_all(paragraph, F.lit(_NUMBER), F.lit(1)), lambda n: F.regexp_replace(n, r"\.0$", ""))
    variants = F.concat_ws(" ", *(F.when(paragraph.rlike(p), F.lit(v)) for v, p in VARIANTS.items()))
    found = []
    for name, texts in TEMPLATES.items():
        shares = []
        for text in texts:
            words = _words(text)
            pairs = F.array(*(F.lit(f"{a} {b}") for a, b in sorted(set(zip(words, words[1:], strict=False)))))
            same = variants == " ".join(v for v, p in VARIANTS.items() if re.search(p, text.lower()))
            for number in _numbers(text):
                same &= F.array_contains(numbers, number)
            shares.append(F.when(same, F.size(F.array_intersect(terms, pairs)) / F.size(pairs)).otherwise(0.0))
        share = F.greatest(*shares) if len(shares) > 1 else shares[0]
        found.append(F.struct(likely[FAMILIES.index(name) - 1].alias("probability"), share.alias("agreement"), F.lit(name).alias("family")))
    return F.array_max(F.filter(F.array(*found), lambda f: f["agreement"] >= AGREEMENT))


def find_licenses(docs: DataFrame, model, believed: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices of every document: its id and ``notices``.

    A notice holds its ``paragraph`` number, ``family``, ``probability`` and ``agreement``
    with the closest template. A paragraph is a line; lines that a sentence runs across are
    one, without the comment marks of source code. It counts if the classifier takes it for a
    notice. Its family is the most probable one that a template confirms, version and variant
    included, and ``unknown`` where no template agrees. ``BSD`` stands for the opening that
    the two- and three-clause licences share. ``probability`` is that of a notice of any kind.
    Paragraphs without any word of a notice are passed over. Null and empty texts have no
    notices; repeated ids are one document; other columns are not read.
    """
    whole = F.regexp_replace(F.regexp_replace(text_col, COMMENT, ""), WRAP, " ")
    paragraphs = (
        docs.where(F.lower(text_col).rlike(NOTICE_WORDS))
        .select(id_col, F.posexplode(F.split(whole, "\n")).alias("at", "paragraph"))
        .where(F.lower("paragraph").rlike(NOTICE_WORDS))
    )
    scored = model.transform(_with_features(paragraphs))
    probability = vector_to_array("probability")
    believable = 1 - probability[0] >= believed
    likely = F.slice(probability, 2, len(FAMILIES) - 1)
    judged = scored.select(
        id_col, "at", (1 - probability[0]).alias("probability"), believable.alias("_believable"),
        F.when(believable, _confirmed(likely, F.col("terms"), F.lower("paragraph"))).alias("_best"),
    )
    family = F.coalesce("_best.family", F.lit("unknown"))
    agreement = F.coalesce("_best.agreement", F.lit(0.0)).alias("agreement")
    notice = F.struct(F.col("at").alias("paragraph"), family.alias("family"), "probability", agreement)
    notices = judged.groupBy(id_col).agg(F.sort_array(F.collect_set(F.when(F.col("_believable"), notice))).alias("notices"))
    empty = F.expr("array()").cast(notices.schema["notices"].dataType)
    return docs.select(id_col).join(notices.withColumnRenamed(id_col, "_doc"), F.col(id_col).eqNullSafe(F.col("_doc")), "left").select(
        id_col, F.coalesce("notices", empty).alias("notices")
    )
