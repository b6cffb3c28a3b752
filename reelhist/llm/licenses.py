"""Licence notices in texts: a trained paragraph classifier, confirmed by comparison with templates."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhist.llm.common import prepare, text_or_empty

NONE = "none"
UNKNOWN = "unknown"
# Share of a template's n-grams that a paragraph must hold to confirm its family.
CONFIRM = 0.5

# Usual wordings of each family's notices; "none" has ordinary sentences with the same words.
EXAMPLES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
               "This project is released under the Apache License", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "You can redistribute it under the terms of the GNU General Public License",
            "Released under the GNU GPL version 2", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-2.1-only",
             "Released under the GNU LGPL"],
    "bsd": ["Released under the BSD License", "Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl": ["This file is subject to the terms of the Mozilla Public License", "Licensed under the Mozilla Public License 2.0",
            "SPDX-License-Identifier: MPL-2.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial License"],
    "cc-by": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0",
              "This work is licensed under a Creative Commons Attribution License"],
    NONE: ["The driver lost his license after the accident", "You need a fishing license under the new rules",
           "The software license costs fifty dollars a year", "All rights reserved", "The general public was invited",
           "The apache helicopter landed near the village", "She studied at MIT and works in Boston",
           "The restaurant was granted a liquor license by the city", "Permission to use the hall is required",
           "Licensed under the terms agreed by both parties", "This license may be revoked at any time",
           "Released under a license of its own", "The public version of the work was released in May",
           "Er kommt mit dem Zug", "Sie spricht mit ihr"],
}
# Words of most ordinary lines, which therefore should not be what gets a line scored.
COMMON = ["the", "of", "and", "this", "is", "in", "to", "a", "it", "or", "are", "can", "you", "with", "by", "any", "use", "work", "free", "from"]

_PARTS = r"[^a-z]+"


def ngrams(text: str) -> set[str]:
    words = [w for w in re.split(_PARTS, text.lower()) if w]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


@dataclass
class LicenseModel:
    families: list[str]
    grams: list[str]
    weights: np.ndarray  # n-grams x families, a last row for the bias
    least: float

    def probabilities(self, text: str) -> np.ndarray:
        own = ngrams(text)
        z = self.weights[[i for i, g in enumerate(self.grams) if g in own] + [len(self.grams)]].sum(axis=0)
        p = np.exp(z - z.max())
        return p / p.sum()


def fit(examples: dict[str, list[str]], steps: int = 400) -> LicenseModel:
    """Multinomial logistic regression over the n-grams present, with a small quadratic penalty."""
    families = list(examples)
    rows = [(ngrams(t), k) for k, f in enumerate(families) for t in examples[f]]
    grams = sorted(set().union(*(g for g, _ in rows)))
    x = np.array([[g in own for g in grams] + [True] for own, _ in rows], dtype=float)
    y = np.eye(len(families))[[k for _, k in rows]]
    w = np.zeros((x.shape[1], len(families)))
    for _ in range(steps):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        w -= 0.5 * (x.T @ (p - y) / len(x) * 4 + 0.001 * w)
    return LicenseModel(families, grams, w, 0.5)


def train(examples: dict[str, list[str]] = EXAMPLES) -> LicenseModel:
    """Fit on all examples.  Below ``least`` a notice is unknown: the most that an ordinary
    sentence reaches for any family when a model fitted without it scores it, 0.5 at least."""
    model = fit(examples)
    ordinary = examples.get(NONE, [])
    held = []
    for i, sentence in enumerate(ordinary):
        rest = fit(examples | {NONE: ordinary[:i] + ordinary[i + 1:]}, steps=150)
        p = rest.probabilities(sentence)
        if rest.families[int(p.argmax())] != NONE:
            held.append(p.max())
    model.least = min(0.8, max([0.5, *held]))
    return model


def telling_words(model: LicenseModel) -> list[str]:
    """Words of which a text must hold one to be anything but ordinary for the model.

    Without them, all other n-grams that speak for a family, taken together, do not make
    up for the head start of ordinary text.  Common words are only added where that needs them.
    """
    ahead = model.weights - model.weights[:, [model.families.index(NONE)]]
    others = [i for i, f in enumerate(model.families) if f != NONE]
    common = [w for w in COMMON if w in model.grams]
    words = {g for g in model.grams if " " not in g} - set(common)
    while True:
        rest = [i for i, g in enumerate(model.grams) if words.isdisjoint(g.split(" "))]
        if not common or (np.maximum(ahead[rest], 0).sum(axis=0) + ahead[-1])[others].max() < 0:
            return sorted(words)
        words.add(common.pop())


def license_notices(docs: DataFrame, model: LicenseModel | None = None, text_col: str = "text") -> Column:
    """An array column of the notices in a text: ``family, score, paragraph``, in the text's order.

    Each line is judged alone and together with the next one, as notices are often wrapped.
    Two lines count as one notice where together they name a family that neither names alone,
    or name it more surely than one of them while the other would be unknown.  The family with the highest probability holds if that reaches
    the model's limit and the lines have half the n-grams of one of the family's
    templates; else what is more like a notice than like ordinary text is
    ``unknown``.  Null and empty texts give an empty array.  All of it runs as Spark
    expressions within the row, so nothing is shuffled.
    """
    prepare(docs.sparkSession)
    model = model or train()
    weights = F.create_map(*[c for g, row in zip(model.grams, model.weights)
                             for c in (F.lit(g), F.array(*[F.lit(float(v)) for v in row]))])
    bias = F.array(*[F.lit(float(v)) for v in model.weights[-1]])
    names = F.array(*[F.lit(f) for f in model.families])
    templates = F.array(*[F.array(*[F.array(*[F.lit(g) for g in sorted(ngrams(t))]) for t in EXAMPLES[f]])
                          for f in model.families])

    known = sorted({*model.grams, *(g for f in model.families for t in EXAMPLES[f] for g in ngrams(t))})
    known_words = sorted({w for g in known for w in g.split(" ")})
    telling = telling_words(model)

    def bound(value: Column, body) -> Column:
        """``body`` of a value that is worked out only once."""
        return F.element_at(F.transform(F.array(value), body), 1)

    def read(line: Column) -> Column:
        def parts(words: Column) -> Column:
            pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                               lambda a, b: F.when(a.isin(known_words) & b.isin(known_words), F.concat_ws(" ", a, b)))
            grams = F.concat(F.filter(words, lambda w: w.isin(known_words)), F.filter(pairs, lambda p: p.isin(known)))
            return F.struct(line.alias("line"), F.array_distinct(grams).alias("grams"), F.get(words, F.lit(0)).alias("first"),
                            F.get(words, F.size(words) - 1).alias("last"))

        return bound(F.filter(F.split(F.lower(line), _PARTS), lambda w: w != ""), parts)

    def with_next(lines: Column) -> Column:
        units = F.transform(lines, lambda x, i: F.struct(i.alias("at"), x.alias("here"), F.get(lines, i + 1).alias("next")))
        tells = lambda x: F.exists(x["grams"], lambda g: g.isin(telling))
        return F.filter(units, lambda u: tells(u["here"]) | tells(u["next"]))

    def candidates(u: Column) -> Column:
        """The line, both lines and the next line."""
        here, after = u["here"], u["next"]
        more = F.coalesce(after["grams"], F.array().cast("array<string>"))
        both = F.array_distinct(F.concat(here["grams"], more, F.array(F.concat_ws(" ", here["last"], after["first"]))))
        return F.array(*[F.struct(line.alias("line"), grams.alias("grams")) for line, grams in (
            (here["line"], here["grams"]), (F.concat_ws("\n", here["line"], after["line"]), both), (after["line"], more))])

    def judge(x: Column) -> Column:
        z = F.aggregate(F.filter(x["grams"], lambda g: F.map_contains_key(weights, g)), bias,
                        lambda acc, g: F.zip_with(acc, F.element_at(weights, g), lambda a, b: a + b))
        return F.struct(x["line"].alias("line"), x["grams"].alias("grams"), z.alias("z"), F.array_max(z).alias("top"))

    def decide(x: Column) -> Column:
        at = F.array_position(x["z"], x["top"]).cast("int")
        p = 1 / F.aggregate(x["z"], F.lit(0.0), lambda a, v: a + F.exp(v - x["top"]))
        alike = F.exists(F.element_at(templates, at),
                         lambda t: F.size(F.array_intersect(t, x["grams"])) >= CONFIRM * F.size(t))
        family = F.element_at(names, at)
        return F.struct(F.when((family == NONE) | ((p >= model.least) & alike), family).otherwise(UNKNOWN).alias("family"),
                        p.alias("score"), x["line"].alias("paragraph"))

    def gather(found: Column, u: Column) -> Column:
        here, both, after = (u["judged"][i] for i in range(3))
        named = lambda x: ~x["family"].isin(NONE, UNKNOWN)
        weaker = lambda x, other: ~named(x) | (x["score"] < both["score"]) & (
            (x["family"] != both["family"]) | (other["family"] == UNKNOWN))
        wrapped = named(both) & weaker(here, after) & weaker(after, here) & ~(named(here) & named(after))
        vague = (both["family"] == UNKNOWN) & (here["family"] == NONE) & (after["family"] == NONE)
        add = lambda until, notice: F.struct(until.alias("until"), F.concat(found["notices"], F.array(notice)).alias("notices"))
        return (F.when(u["at"] <= found["until"], found).when(wrapped, add(u["at"] + 1, both))
                .when(vague, add(found["until"], both)).when(here["family"] != NONE, add(found["until"], here)).otherwise(found))

    text = text_or_empty(text_col)
    units = bound(F.transform(F.split(text, r"\r\n|[\n\r]"), read), with_next)
    judged = F.transform(units, lambda u: F.struct(
        u["at"].alias("at"), F.transform(F.transform(candidates(u), judge), decide).alias("judged")))
    empty = F.array().cast("array<struct<family: string, score: double, paragraph: string>>")
    notices = F.aggregate(judged, F.struct(F.lit(-1).alias("until"), empty.alias("notices")), gather, lambda found: found["notices"])
    worth = F.lower(text).rlike(rf"(?<![a-z])(?:{'|'.join(telling)})(?![a-z])")
    return F.when(worth, notices).otherwise(empty)
