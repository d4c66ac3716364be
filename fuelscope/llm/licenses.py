"""License scans: template-markup matching.

A license template is plain wording with two kinds of markup: ``[[...]]`` marks
an optional region, ``<<n>>`` a replaceable region of at most n words.  Each
template compiles to an automaton over words that accepts a text passage only
if all of its mandatory wording stands there exactly and in order.  Naming a
license by a known phrase is reported as well, at a lower score.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fuelscope.llm.texts import documents, per_text, with_result

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual notices and license texts, with markup.
TEMPLATES = {
    "mit-notice": "[[this <<3>> is]] released under the mit license",
    "apache-2.0": "licensed under the apache license version 2 0 [[the license you may not use this file except in compliance with the license]]",
    "gpl-notice": "[[this <<3>> is]] licensed under the gnu general public license [[version <<2>>]]",
    "gpl-header": (
        "is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation either version <<2>> of the license or [[at your option]] any later version"
    ),
    "cc-by-notice": "licensed under [[a]] cc by [[nc]] [[sa]] [[nd]] <<2>> 0",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "[[the software]] to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so "
        "subject to the following conditions the above copyright notice and this permission notice "
        "[[including the next paragraph]] shall be included in all copies or substantial portions of the software"
    ),
    "isc-text": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
        "the following disclaimer in the documentation and or other materials provided with the distribution "
        "[[<<1>> neither the name of <<12>> nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission]]"
    ),
}

# Bytes that part words: ASCII apart from digits and letters.  A-Z become a-z.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_MARKUP = re.compile(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+")


class Automaton:
    """Word automaton of one template.

    ``steps[state]`` maps a word to the next state, ``wild`` holds states that take
    any word, ``skips`` the states reachable without a word.
    """

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.wild: dict[int, int] = {}
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        mandatory: list[list[str]] = [[]]
        for token in _MARKUP.findall(template):
            here = len(self.steps) - 1
            if token == "[[":
                opened.append(here)
                mandatory.append([])
            elif token == "]]":
                self.skips.setdefault(opened.pop(), []).append(here)
                mandatory.append([])
            elif token.startswith("<<"):
                most = int(token[2:-2])
                for i in range(most):
                    self.wild[here + i] = here + i + 1
                    self.skips.setdefault(here + i, []).append(here + most)
                    self.steps.append({})
                mandatory.append([])
            else:
                self.steps[here][token.encode()] = here + 1
                self.steps.append({})
                if not opened:
                    mandatory[-1].append(token)
        self.accepting = len(self.steps) - 1
        # The longest unbroken mandatory wording: a text without it cannot match.
        self.core = b" " + " ".join(max(mandatory, key=lambda words: len(" ".join(words)))).encode() + b" "
        self.first = {word for state in self.closure({0}) for word in self.steps[state]}

    def closure(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def matches_at(self, words: list[bytes], start: int) -> bool:
        """Whether the template matches ``words`` from ``start`` on."""
        states = self.closure({0})
        for at in range(start, len(words)):
            word = words[at]
            after = {s for state in states if (s := self.steps[state].get(word)) is not None}
            after |= {self.wild[state] for state in states if state in self.wild}
            if not after:
                return False
            states = self.closure(after)
            if self.accepting in states:
                return True
        return False

    def accepts(self, line: bytes, words: list[bytes]) -> bool:
        """Whether ``words`` (joined by spaces in ``line``) hold the template anywhere."""
        if self.core not in line:
            return False
        return any(word in self.first and self.matches_at(words, at) for at, word in enumerate(words))


@cache
def automata() -> dict[str, Automaton]:
    return {label: Automaton(template) for label, template in TEMPLATES.items()}


def phrase_places(line: bytes, phrase: str) -> list[int]:
    """Word numbers at which ``phrase`` stands in the space-joined ``line``."""
    sought, places, words, done = f" {phrase} ".encode(), [], 0, 0
    at = line.find(sought)
    while at >= 0:
        words += line.count(b" ", done, at)
        done = at
        places.append(words)
        at = line.find(sought, at + 1)
    return places


FIELDS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def scan(text: str) -> tuple:
    """The values of ``FIELDS`` for one text.

    The score is 1 when a whole template matches, 0.5 when only a phrase names a
    license and 0 otherwise.
    """
    words = text.encode().translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found = {phrase: places for phrase in PHRASES if (places := phrase_places(line, phrase))}
    every = [place for places in found.values() for place in places]
    named = {PHRASES[phrase] for phrase in found}
    matched = {label for label, automaton in automata().items() if automaton.accepts(line, words)}
    return (
        len(words),
        len(every),
        min(every, default=None),
        max(every, default=None),
        ",".join(sorted(named)),
        ",".join(sorted(named | matched)),
        1.0 if matched else 0.5 if named else 0.0,
    )


def license_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses found per row of ``df``; a null text counts as empty and has none."""
    return with_result(df, key, text, per_text(scan, FIELDS))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return license_report(documents(spark, base_dir))
