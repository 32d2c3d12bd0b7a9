"""Licence notices and licence texts inside documents, in DataFrame operations alone.

Passages are compared with licence templates by the Dice coefficient of their
sets of word pairs.  To reach the threshold, a passage must hold one of the
template's anchors: so many of its rarer word pairs that the others are too few.
Each anchor in a text shows where the template would begin, and the words from
there on are compared, wherever they stand.  So are each line, each block of
lines between blank lines and the whole text, if the text holds an anchor.
"""

from __future__ import annotations

import math
import re
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG = 300                   # word pairs from which a template counts as long

# SPDX identifiers with the short notices that authors commonly write.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("ISC", "Released under the ISC License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this "
                "work."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
]

_GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
               "License as published by the Free Software Foundation; either version {} of the License, or (at your "
               "option) any later version.")
HEADERS = [(f"{name}-{number if '.' in number else number + '.0'}-or-later", _GNU_HEADER.format(kind, number))
           for name, kind, number in [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"),
                                      ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]]


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifiers with full licence texts."""
    files = sorted(resources.files("fleetscope.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


class _Template(NamedTuple):
    name: str
    order: list[str]             # word pairs as they follow each other
    pairs: list[str]             # each of them once
    anchors: list[str]


def _template(name: str, body: str, least: float) -> _Template:
    """``least`` is the share of the word pairs that a passage must hold; longer words count as rarer."""
    words = re.findall(r"[a-z0-9]+", body.lower())
    order = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    pairs = sorted(set(order))
    times = {p: 0 for p in pairs}
    for p in order:
        times[p] += 1
    rare = sorted(pairs, key=lambda p: (times[p], -len(p), p))
    return _Template(name, order, pairs, rare[:len(pairs) - math.ceil(least * len(pairs) - 1e-9) + 1])


def _literal(values: list[str]) -> Column:
    return F.split(F.lit("|".join(values)), "[|]")


def licenses(text: Column, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> Column:
    """``array<struct<license string, dice double>>``: each licence found and its best coefficient, by name.

    A null or empty text, or one in which nothing reaches the threshold, gives
    an empty array.  Templates of equal name count as one licence; a notice
    that is as close to several licences is reported for the closest only, and
    for all of them if they tie.  Words are runs of ASCII letters and digits,
    lower-cased, so punctuation, line breaks and comment signs do not count.
    A full licence text may quote a notice, which is then reported as well.
    """
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    known = [_template(name, body, low) for name, body in templates or [*NOTICES, *HEADERS, *license_texts()]]
    short = sorted({a for t in known if len(t.pairs) < LONG for a in t.anchors})
    long = sorted({a for t in known if len(t.pairs) >= LONG for a in t.anchors})
    least_long = min((len(t.pairs) for t in known if len(t.pairs) >= LONG), default=0) * low - 1e-9
    least = min(len(t.pairs) for t in known) * low - 1e-9

    def tokens(part: Column) -> Column:
        return F.array_remove(F.split(F.lower(part), "[^a-z0-9]+"), "")

    def word_pairs(words: Column) -> Column:
        return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                          lambda a, b: F.concat(a, F.lit(" "), b))

    def one_of(pair: Column, pairs: list[str]) -> Column:
        return pair.isin(pairs) if pairs else F.lit(False)

    def dice(pairs: Column, t: _Template) -> Column:
        fits = F.size(pairs).between(len(t.pairs) * low - 1e-9, len(t.pairs) * high + 1e-9)
        shared = F.size(F.array_intersect(pairs, _literal(t.pairs)))
        return F.when(fits, 2.0 * shared / (F.size(pairs) + len(t.pairs))).otherwise(0.0)

    def closest(passage: Column) -> Column:
        """The best matches of a passage (``start``, ``stop``, ``pairs``)."""
        return F.transform(F.array(passage), best_of)[0]

    def best_of(passage: Column) -> Column:
        scored = F.array(*[F.struct(F.lit(t.name).alias("license"), dice(passage["pairs"], t).alias("dice"),
                                    passage["start"].alias("start"), passage["stop"].alias("stop")) for t in known])
        return F.flatten(F.transform(F.array(scored), lambda s: F.transform(
            F.array(F.array_max(F.transform(s, lambda x: x["dice"]))), lambda best: F.filter(
                s, lambda m: (m["dice"] >= threshold - 1e-9) & (m["dice"] == best)))[0]))

    def spans(pairs: Column, hits: Column, t: _Template) -> Column:
        """``(start, stop)`` of the passages that the anchors of a template point to."""
        n, order = len(t.order), _literal(t.order)
        step = 1 if len(t.pairs) < LONG else n // 100       # edits shift a long text often, but by little

        def begin(pair: Column, at: Column) -> Column:
            return F.floor((at - F.array_position(order, pair) + 1) / step).cast("int") * step

        def span(start: Column, stop: Column) -> Column:
            return F.struct(F.greatest(start, F.lit(0)).alias("start"), stop.alias("stop"))

        def around(s: Column) -> Column:
            """From the first to the last word pair that stands about where the template has it."""
            first = F.greatest(s - n // 2, F.lit(0))
            near = F.filter(F.transform(F.slice(pairs, first + 1, 2 * n + 1), lambda p, i: F.when(
                (F.array_position(order, p) > 0) & (F.abs(begin(p, first + i) - s) <= n // 2), first + i)),
                lambda i: i.isNotNull())
            return F.transform(F.array(near), lambda x: span(F.array_min(x), F.array_max(x) + 1))[0]

        starts = F.array_distinct(F.transform(F.filter(hits, lambda h: one_of(h["pair"], t.anchors) & (
            F.size(pairs) >= len(t.pairs) * low - 1e-9)), lambda h: begin(h["pair"], h["at"])))
        return F.flatten(F.transform(starts, lambda s: F.array(
            span(s, s + n + step - 1), *([around(s)] if len(t.pairs) < LONG else []))))

    def in_windows(pairs: Column) -> Column:
        """Matches anywhere in a text; of matches with mostly the same words, the closest."""
        hits = F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))),
                        lambda h: one_of(h["pair"], sorted({*short, *long})))
        windows = F.transform(F.array(hits), lambda h: F.array_distinct(F.flatten(F.array(
            *[spans(pairs, h, t) for t in known]))))[0]
        found = F.flatten(F.transform(windows, lambda w: closest(F.struct(
            w["start"].alias("start"), w["stop"].alias("stop"),
            F.array_distinct(F.slice(pairs, w["start"] + 1, w["stop"] - w["start"])).alias("pairs")))))
        return F.transform(F.array(found), lambda f: F.filter(f, lambda m: ~F.exists(f, lambda o: (
            o["dice"] > m["dice"]) & (2 * (F.least(o["stop"], m["stop"]) - F.greatest(o["start"], m["start"]))
                                      > m["stop"] - m["start"]))))[0]

    def in_segments(whole: Column) -> Column:
        lines = F.transform(F.split(whole, "\n"), tokens)
        blocks = F.transform(F.split(whole, r"\n\s*\n"), tokens)
        segments = F.filter(F.concat(lines, blocks, F.array(F.flatten(lines))), lambda w: F.size(w) > least)
        return F.flatten(F.transform(F.filter(segments, lambda w: F.size(w) > 1), lambda w: closest(F.struct(
            F.lit(0).alias("start"), F.lit(0).alias("stop"), F.array_distinct(word_pairs(w)).alias("pairs")))))

    whole = F.coalesce(text, F.lit(""))
    # Arrays of one element or none, so that each step is computed once, and only for texts that need it.
    pairs = F.transform(F.filter(F.array(tokens(whole)), lambda w: F.size(w) > 1), word_pairs)
    candidates = F.filter(pairs, lambda p: F.exists(p, lambda x: one_of(x, short)) | (
        (F.size(p) >= least_long) & F.exists(p, lambda x: one_of(x, long))))
    found = F.flatten(F.transform(candidates, lambda p: F.concat(in_windows(p), in_segments(whole))))
    return F.transform(F.array(found), lambda f: F.transform(
        F.array_sort(F.array_distinct(F.transform(f, lambda m: m["license"]))), lambda name: F.struct(
            name.alias("license"),
            F.array_max(F.transform(F.filter(f, lambda m: m["license"] == name), lambda m: m["dice"])).alias("dice"))))[0]
