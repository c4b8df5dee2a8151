"""Licence labels and spans: documents are matched against licence templates by a suffix automaton."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from epiwatch.llm.common import map_batches, read_table, texts_of

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Public notices by which licences ask to be announced, and statements that name one.
TEMPLATES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    ),
    "apache-2": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
        "with the license you may obtain a copy of the license at"
    ),
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation"
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "lgpl": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
        "public license as published by the free software foundation"
    ),
    "agpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
        "public license as published by the free software foundation"
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at"
    ),
    "epl": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license "
        "which is available at"
    ),
    "cc0": (
        "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide"
    ),
    "boost": "distributed under the boost software license version 1 0 see accompanying file license 1 0 txt or copy at",
    "unlicense": (
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
        "compile sell or distribute this software either in source code form or as a compiled binary for any purpose"
    ),
}
#: Everything in ASCII but letters and digits separates words; A-Z become a-z.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
LONG_MATCH, LARGEST_GAP, COVERED = 4, 12, 0.6


def license_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


class TemplateAutomaton:
    """A suffix automaton of all templates: each state stands for word runs that end at the same template places."""

    def __init__(self, templates: list[tuple[str, bool]]):
        """Each template: its words, and whether any single occurrence of the whole counts by itself."""
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size, self.ends = [-1], [0], [{}]
        self.lengths = []
        for number, (template, _) in enumerate(templates):
            words, last = license_words(template), 0
            for at, word in enumerate(words):
                last = self.extend(last, word)
                self.ends[last].setdefault(number, at)
            self.lengths.append(len(words))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            for number, at in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, at)
        self.phrases: list[list[tuple[int, int]]] = [[] for _ in self.size]
        for number, (template, alone) in enumerate(templates):
            if alone:
                state = 0
                for word in license_words(template):
                    state = self.next[state][word]
                self.phrases[state].append((number, self.lengths[number]))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.phrases[state] += self.phrases[self.link[state]]

    def new_state(self, size: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(link)
        self.ends.append({})
        return len(self.size) - 1

    def extend(self, last: int, word: bytes) -> int:
        """The state of the current template's words up to ``word``, made if no template has them yet."""
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        made = None if known is not None else self.new_state(self.size[last] + 1, {}, 0)
        at = last
        while made is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = made
            at = self.link[at]
        if at < 0:
            return made
        longer = self.next[at][word]
        if self.size[longer] > self.size[at] + 1:
            split = self.new_state(self.size[at] + 1, dict(self.next[longer]), self.link[longer])
            self.link[longer] = split
            while at >= 0 and self.next[at].get(word) == longer:
                self.next[at][word] = split
                at = self.link[at]
            longer = split
        if made is None:
            return longer
        self.link[made] = longer
        return made

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrase places ``(template, start)``, and maximal matches ``(last word, length, state)`` of some length."""
        phrases, matches = [], []
        following, state, length = self.next, 0, 0
        root = following[0]
        for at, word in enumerate(words):
            if not state and word not in root:
                continue
            if state and word not in following[state]:
                if length >= LONG_MATCH:
                    matches.append((at - 1, length, state))
                while state and word not in following[state]:
                    state = self.link[state]
                    length = self.size[state]
            if word in following[state]:
                state = following[state][word]
                length += 1
                for number, size in self.phrases[state]:
                    if size <= length:
                        phrases.append((number, at - size + 1))
        if length >= LONG_MATCH:
            matches.append((len(words) - 1, length, state))
        return phrases, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """``(template, first word, last word, covered share)``: matches in template order with small gaps, joined."""
        open_chains: dict[int, list[int]] = {}
        found = []
        for end, length, state in matches:
            for number, place in self.ends[state].items():
                chain = open_chains.get(number)
                new = length
                if chain and place > chain[2] and end - length - chain[1] <= LARGEST_GAP:
                    new = min(length, place - chain[2], end - chain[1])
                    chain[1:] = end, place, chain[3] + new
                else:
                    if chain:
                        found.append((number, chain))
                    open_chains[number] = [end - length + 1, end, place, new]
        found += open_chains.items()
        return [(number, c[0], c[1], min(1.0, c[3] / self.lengths[number])) for number, c in found]


def best_covered(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Of spans that overlap, the one whose template is covered best; the longer one if two are covered alike."""
    kept: list[tuple[int, int, int, float]] = []
    for span in sorted(spans, key=lambda c: (-c[3], c[1] - c[2], c[0])):
        if all(span[2] < other[1] or span[1] > other[2] for other in kept):
            kept.append(span)
    return kept


@lru_cache(maxsize=1)
def default_automaton() -> tuple[TemplateAutomaton, list[str]]:
    templates = [(phrase, True) for phrase in PHRASES] + [(template, False) for template in TEMPLATES.values()]
    return TemplateAutomaton(templates), [*PHRASES.values(), *TEMPLATES]


def scan_text(text: str | None) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score, spans`` of one text.

    ``spans`` has the covered template parts as ``label:first-last`` in words."""
    automaton, labels = default_automaton()
    words = license_words(text)
    phrases, matches = automaton.scan(words)
    spans = best_covered([c for c in automaton.chains(matches) if c[3] >= COVERED])
    starts = [start for _, start in phrases]
    base = {labels[number] for number, _ in phrases}
    return (
        len(words),
        len(phrases),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {labels[c[0]] for c in spans})),
        1.0 if base else max((c[3] for c in spans), default=0.0),
        ",".join(f"{labels[c[0]]}:{c[1]}-{c[2]}" for c in sorted(spans, key=lambda c: c[1:])),
    )


def license_spans(docs: DataFrame) -> DataFrame:
    """Licence phrases and template spans of every whole text, row by row. Null texts have no words and no labels."""

    def work(ids, texts):
        return ids, *(zip(*map(scan_text, texts)) if texts else [[]] * 8)

    columns = {
        "doc_id": "long",
        "n_words": "long",
        "n_base": "long",
        "first_word": "long",
        "last_word": "long",
        "base_labels": "string",
        "labels": "string",
        "score": "double",
        "spans": "string",
    }
    return map_batches(texts_of(docs), work, columns)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels, phrase counts and covered spans of all documents of ``folder``."""
    return license_spans(read_table(spark, folder, "documents"))
