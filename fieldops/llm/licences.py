"""Licence notices in texts: exact phrases, and an exact set-similarity join with notice templates.

A text block matches a template when it holds at least ``CONTAINMENT`` percent of the template's
distinct words.  Blocks are windows of twice the template's length, every window overlapping half of
the next, so that every passage as long as the template lies whole in a block.  The join avoids most
comparisons and loses none: a template's words are ordered by how many documents hold them, rarest
first.  A matching block must hold one of the first few (prefix filter), must have enough distinct
words (length filter), and the words after the first common one must suffice (positional filter).

Texts that are null or have no words have no places and a score of 0.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.common import map_batches, read_table

CONTAINMENT = 80
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: The passage by which each licence grants its rights, or the notice that it asks to be put into files.
#: The lesser and Affero variants of the gpl notice differ from it by a word or two and count as gpl.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at "
              "http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "bsl": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
           "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
           "display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
           "to this work",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
           "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                 "modify, publish, use, compile, sell, or distribute this software",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
            "and to alter it and redistribute it freely, subject to the following restrictions",
}
#: A-Z to a-z; digits, small letters and bytes beyond ASCII stay; all else separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
               for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


_PHRASES = [(tuple(words(phrase)), label) for phrase, label in PHRASES.items()]
_TEMPLATES = {label: frozenset(words(text)) for label, text in TEMPLATES.items()}
_VOCABULARY = frozenset().union(*_TEMPLATES.values())
_STEPS = {label: len(words(text)) for label, text in TEMPLATES.items()}


def document_frequencies(documents: DataFrame) -> dict[bytes, int]:
    """In how many of all documents each template word occurs (one number per template word)."""
    def count(batch):
        found = [w for t in batch.column("text").to_pylist() for w in _VOCABULARY.intersection(words(t))]
        seen = sorted(set(found))
        return {"word": seen, "documents": [found.count(w) for w in seen]}

    rows = (map_batches(documents.select("text"), count, "word binary, documents long")
            .groupBy("word").agg(F.sum("documents").alias("documents")).collect())
    return {bytes(r["word"]): r["documents"] for r in rows}


class TemplateIndex:
    """The templates with their words in global order."""

    def __init__(self, frequencies: dict[bytes, int]):
        self._by_word: dict[bytes, list[tuple[str, int]]] = {}
        self._ordered, self._needed = {}, {}
        for label, template in _TEMPLATES.items():
            ordered = sorted(template, key=lambda w: (frequencies.get(w, 0), w))
            needed = math.ceil(CONTAINMENT * len(ordered) / 100)
            self._ordered[label], self._needed[label] = ordered, needed
            for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self._by_word.setdefault(word, []).append((label, place))

    def matches(self, found: list[bytes]) -> dict[str, float]:
        """Labels of the templates that some block contains, with the highest containment."""
        first: dict[tuple[str, int], int] = {}
        if self._by_word.keys().isdisjoint(found):
            return {}
        for at, word in enumerate(found):
            for label, place in self._by_word.get(word, ()):
                block = at // _STEPS[label]
                for key in ((label, block - 1), (label, block)):
                    first[key] = min(place, first.get(key, place))
        best: dict[str, float] = {}
        for (label, block), place in first.items():
            ordered, needed, step = self._ordered[label], self._needed[label], _STEPS[label]
            held = set(found[max(0, block * step):(block + 2) * step])
            if len(held) < needed or len(ordered) - place < needed:
                continue
            share = sum(w in held for w in ordered[place:])
            if share >= needed:
                best[label] = max(best.get(label, 0.0), share / len(ordered))
        return best


def _phrase_places(found: list[bytes]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase stands."""
    places = []
    for phrase, label in _PHRASES:
        last, at = phrase[-1], -1
        for _ in range(found.count(last)):
            at = found.index(last, at + 1)
            start = at - len(phrase) + 1
            if start >= 0 and tuple(found[start:at + 1]) == phrase:
                places.append((start, label))
    return places


def scan(documents: DataFrame) -> DataFrame:
    """Per document its phrases, matching templates and a score from 0 to 1."""
    index = TemplateIndex(document_frequencies(documents))

    def run(batch):
        rows = []
        for text in batch.column("text").to_pylist():
            found = words(text)
            places, similar = _phrase_places(found), index.matches(found)
            starts, base = [p[0] for p in places], {p[1] for p in places}
            rows.append((len(found), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | set(similar))),
                         1.0 if base else max(similar.values(), default=0.0)))
        names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return {"doc_id": batch.column("doc_id")} | dict(zip(names, zip(*rows)))

    return map_batches(documents.select("doc_id", "text"), run,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double")


def run_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan(read_table(spark, root, "documents"))
