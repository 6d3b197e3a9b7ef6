"""Licence wording in texts, by matching templates.

A template is licence text in the usual markup: ``<<beginOptional>> ... <<endOptional>>``
may be missing, ``<<var;words=0-8>>`` stands for any words (so many at least and at most).
Everything else is mandatory and must match word for word. Each template becomes an
automaton over words; case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording that grants a licence or refers to one, and the label of each.
TEMPLATES = {
    "this work is licensed under <<beginOptional>>the <<endOptional>><<var;words=1-8>> license<<beginOptional>> version <<var;words=1-2>><<endOptional>>": "notice",
    "licensed under the apache license version 2 0 <<beginOptional>>the license <<endOptional>>you may not use this file except in compliance with the license": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version <<var;words=1-1>> of the license or at your option any later version": "gpl-or-later",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "this work is licensed under a creative commons attribution <<beginOptional>><<var;words=1-3>> <<endOptional>>license": "creative-commons",
}

MARKUP = re.compile(r"<<(.*?)>>|([^<]+|<)")
#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Automaton:
    """States are numbers; the last one accepts. A step on ``None`` takes any word."""

    steps: list[dict[bytes | None, set[int]]] = field(default_factory=lambda: [{}])
    free: list[set[int]] = field(default_factory=lambda: [set()])  # states reached without a word

    def state(self) -> int:
        self.steps.append({})
        self.free.append(set())
        return len(self.steps) - 1

    def reach(self, states: set[int]) -> set[int]:
        found, todo = set(states), list(states)
        while todo:
            new = self.free[todo.pop()] - found
            found |= new
            todo += new
        return found

    def firsts(self) -> set[bytes | None]:
        return {w for s in self.reach({0}) for w in self.steps[s]}

    def match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest match that begins at ``start``, exclusive."""
        states, last, end = self.reach({0}), len(self.steps) - 1, None
        for i in range(start, len(words)):
            steps = [self.steps[s] for s in states]
            states = self.reach(set().union(*(s[w] for s in steps for w in (words[i], None) if w in s)))
            if not states:
                break
            if last in states:
                end = i + 1
        return end


def compile_template(markup: str) -> Automaton:
    """The automaton of a template. Optional parts may nest; unbalanced ones raise."""
    machine, at, open_parts = Automaton(), 0, []
    for mark, text in MARKUP.findall(markup):
        if mark == "beginOptional":
            open_parts.append(at)
        elif mark == "endOptional":
            end = machine.state()
            machine.free[at].add(end)
            machine.free[open_parts.pop()].add(end)
            at = end
        elif mark:
            least, most = map(int, re.search(r"words=(\d+)-(\d+)", mark).groups())
            exits = []
            for n in range(most + 1):
                exits += [at] * (n >= least)
                if n < most:
                    new = machine.state()
                    machine.steps[at].setdefault(None, set()).add(new)
                    at = new
            end = machine.state()
            for s in exits:
                machine.free[s].add(end)
            at = end
        else:
            for word in words_of(text):
                new = machine.state()
                machine.steps[at].setdefault(word, set()).add(new)
                at = new
    if open_parts:
        raise ValueError(f"an optional part has no end: {markup[:80]}")
    machine.free[at].add(machine.state())
    return machine


@functools.lru_cache(maxsize=8)
def _by_first(templates: tuple[str, ...]) -> dict[bytes, list[tuple[int, Automaton]]]:
    found: dict[bytes, list[tuple[int, Automaton]]] = {}
    for k, markup in enumerate(templates):
        machine = compile_template(markup)
        if None in machine.firsts():
            raise ValueError(f"a template must begin with a word of its own: {markup[:80]}")
        for word in machine.firsts():
            found.setdefault(word, []).append((k, machine))
    return found


def find(words: list[bytes], templates: tuple[str, ...]) -> list[tuple[int, int, int]]:
    """Every place where a template matches: its number, first word and end, in order of place."""
    by_first = _by_first(templates)
    if by_first.keys().isdisjoint(words):
        return []
    return [(k, i, end) for i, w in enumerate(words) if w in by_first for k, m in by_first[w] if (end := m.match(words, i)) is not None]


def scan(text: Column, templates: list[str]) -> Column:
    """``struct<n_words, covered, hits: array<struct<template, start, end>>>`` of each text.

    ``template`` is a position in the given list, ``start`` and ``end`` count words from 0
    (end exclusive) and ``covered`` is the number of words inside any hit. A null or empty
    text has no words and no hits. Texts are read whole.
    """
    templates = tuple(templates)
    hit = pa.struct([("template", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
    out = pa.struct([("n_words", pa.int64()), ("covered", pa.int64()), ("hits", pa.list_(hit))])

    @F.arrow_udf("struct<n_words: long, covered: long, hits: array<struct<template: int, start: long, end: long>>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            hits, covered, upto = find(words, templates), 0, 0
            for _, start, end in hits:
                covered += max(0, end - max(start, upto))
                upto = max(upto, end)
            rows.append({"n_words": len(words), "covered": covered, "hits": [dict(zip(("template", "start", "end"), h)) for h in hits]})
        return pa.array(rows, type=out)

    return run(text)
