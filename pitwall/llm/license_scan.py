"""Find licence phrases and licence notices in texts with a suffix automaton.

All phrases and notices go into one generalised suffix automaton over words. A text is streamed
through it once; after each word the automaton knows the longest run of words ending there that
also stands in a template (the matching statistic). A phrase is found where that run ends with
the whole phrase. A notice is found where long runs follow each other in the order of the
notice: they are chained, words in between may differ, and the share of the notice's words that
the chain covers says how much of it is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word sequences that say something about a licence wherever they stand, by label.
PHRASES = {"cc-by": ("cc by",), "gpl": ("general public license",), "reserved": ("all rights reserved",)}
#: Opening words of the notices that the licences ask to put into a work, by label.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0",),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
#: Fewest words of a run that counts towards a notice, and most words between two runs of one chain.
LEAST_RUN, MOST_BETWEEN = 3, 10
#: Share of a notice's words that must be there.
COVERED = 0.75
#: Bytes of a text that are split into words at a time.
SLICE = 1 << 20

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
FOUND = "array<struct<label: string, start: long, length: long>>"
SPANS = "array<struct<label: string, start: long, length: long, covered: double>>"


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text with A-Z in lower case, a slice of the text at a time."""
    start = 0
    while start < len(text):
        gap = SEPARATOR.search(text, start + SLICE) if start + SLICE < len(text) else None
        end = gap.start() if gap else len(text)
        yield WORD.findall(text[start:end].lower())
        start = end


def _words(template: str) -> list[bytes]:
    return [word for part in words_of(template.encode()) for word in part]


class Chain(NamedTuple):
    """Runs that follow each other both in a text and in a notice."""

    start: int
    end: int
    notice_end: int
    covered: int


class TemplateAutomaton:
    """Generalised suffix automaton of phrases and notices."""

    def __init__(self, phrases: Mapping[str, Iterable[str]] = PHRASES, notices: Mapping[str, Iterable[str]] = NOTICES):
        self.phrases = [(label, _words(text)) for label, texts in phrases.items() for text in texts]
        self.notices = [(label, _words(text)) for label, texts in notices.items() for text in texts]
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        templates = [*self.phrases, *self.notices]
        ends: dict[int, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(templates):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                ends.setdefault(last, []).append((number, place + 1))
        #: For each state, the places in notices where its runs end, and the phrases that its longest run ends with.
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.steps]
        self.whole: list[list[int]] = [[] for _ in self.steps]
        for state, found in ends.items():
            phrases_here = [number for number, end in found if number < len(self.phrases) and end == len(templates[number][1])]
            notices_here = [(number - len(self.phrases), end) for number, end in found if number >= len(self.phrases)]
            self.whole[state] += phrases_here
            while state > 0:
                self.places[state] += notices_here
                state = self.links[state]
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            self.whole[state] += self.whole[self.links[state]]

    def _extend(self, last: int, word: bytes) -> int:
        """Add one word after the state ``last``; the state of the longer run."""
        known = self.steps[last].get(word)
        if known is not None and self.lengths[known] == self.lengths[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        new = self._state({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            known = self.steps[last][word]
            self.links[new] = known if self.lengths[known] == self.lengths[last] + 1 else self._clone(last, word, known)
        return new

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _clone(self, last: int, word: bytes, known: int) -> int:
        """Part the shorter runs of a state from its longer ones."""
        clone = self._state(dict(self.steps[known]), self.links[known], self.lengths[last] + 1)
        self.links[known] = clone
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = clone
            last = self.links[last]
        return clone

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int, float]]]:
        """Number of words, phrases (label, start, length) and notices (the same and the share covered)."""
        steps, links, lengths, whole = self.steps, self.links, self.lengths, self.whole
        found: list[tuple[str, int, int]] = []
        spans = NoticeSpans(self)
        place = state = length = 0
        for words in words_of(text):
            for place, word in enumerate(words, place):
                following = steps[state].get(word)
                if following is None:
                    if not state:
                        continue
                    if length >= LEAST_RUN:
                        spans.add(place, length, self.places[state])
                    while state and following is None:
                        state = links[state]
                        following = steps[state].get(word)
                    length = lengths[state]
                    if following is None:
                        continue
                state, length = following, length + 1
                for number in whole[state]:
                    label, phrase = self.phrases[number]
                    if len(phrase) <= length:
                        found.append((label, place + 1 - len(phrase), len(phrase)))
            place += bool(words)
        if length >= LEAST_RUN:
            spans.add(place, length, self.places[state])
        return place, found, spans.finish()


class NoticeSpans:
    """Chains the runs of one text into notices."""

    def __init__(self, automaton: TemplateAutomaton):
        self.notices = automaton.notices
        self.open: dict[int, list[Chain]] = {}
        self.spans: list[tuple[str, int, int, float]] = []

    def add(self, end: int, length: int, places: list[tuple[int, int]]) -> None:
        """A run of ``length`` words before word ``end`` that stands at these places of notices."""
        start = end - length
        for notice, notice_end in places:
            chains = [chain for chain in self.open.get(notice, ()) if start - chain.end <= MOST_BETWEEN]
            if not chains:
                self._close(notice)
            best = Chain(start, end, notice_end, length)
            for chain in chains:
                more = min(length, end - chain.end, notice_end - chain.notice_end)
                if more > 0 and chain.covered + more > best.covered:
                    best = Chain(chain.start, end, notice_end, chain.covered + more)
            if best.start == start and chains and max(chain.covered for chain in chains) >= COVERED * len(self.notices[notice][1]):
                self._close(notice)  # the notice was there, and another copy begins
                chains = []
            self.open[notice] = [*chains, best]

    def _close(self, notice: int) -> None:
        best = max(self.open.pop(notice, ()), key=lambda chain: chain.covered, default=None)
        if best:
            label, words = self.notices[notice]
            self.spans.append((label, best.start, best.end - best.start, best.covered / len(words)))

    def finish(self) -> list[tuple[str, int, int, float]]:
        for notice in list(self.open):
            self._close(notice)
        return sorted(self.spans, key=lambda span: span[1:3])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, Iterable[str]] = PHRASES, notices: Mapping[str, Iterable[str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns ``doc_id``, ``n_words``, ``phrases`` (each place where a phrase stands: label, first
    word from 0, number of words) and ``notices`` (the same, and the share of the notice's words
    that is there; parts of a notice are listed from three words on, and count as the notice from
    a share of ``COVERED``). A null or empty text has no words. Every row is scanned by itself, so
    repeated rows give repeated results; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(phrases, notices)
        struct = {"label": pa.string(), "start": pa.int64(), "length": pa.int64()}
        for batch in batches:
            counts, found, spans = [], [], []
            for text in batch.column(1):
                n_words, in_text, notices_in_text = automaton.scan(text.as_py() or b"")
                counts.append(n_words)
                found.append([dict(zip(struct, place)) for place in in_text])
                spans.append([dict(zip([*struct, "covered"], place)) for place in notices_in_text])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.struct(struct))), pa.array(spans, pa.list_(pa.struct(struct | {"covered": pa.float64()})))],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, phrases {FOUND}, notices {SPANS}")
