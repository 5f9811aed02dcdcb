"""License notices in texts by an exact set-similarity join.

Each line of a text is a block, and a block matches a license template when it
holds at least the threshold share of the template's words, with all of those
that tell it from similar ones, such as a version.  Words are ordered
by how many blocks of the whole corpus hold them, rarest first.  Only blocks
with one of a template's rarest words (its prefix) can reach the threshold, and
of these only blocks with enough words, and enough of them behind the first
shared one; the remaining blocks are counted out exactly.  Notices are often
wrapped, so each line with the words behind it that a notice can reach is a
block too.  Given phrases are also found wherever their words stand in a row,
across lines too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.language import CHARS_AT_ONCE

#: Phrases that name a license or a reservation of rights.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices by which texts and code are commonly licensed.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-notice": "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Creative Commons Attribution-ShareAlike 4.0 International License",
    "public-domain": "This work has been dedicated to the public domain",
    "gpl-2.0": "licensed under the GNU General Public License, version 2",
    "lgpl": "under the terms of the GNU Lesser General Public License",
    "agpl": "under the terms of the GNU Affero General Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Words that a block must hold to have a template's label.
TELLING = {
    "apache-2.0": "apache 2",
    "mit": "mit",
    "gpl-3.0": "gnu 3",
    "gpl-2.0": "gnu 2",
    "gpl-notice": "gnu",
    "lgpl": "lesser",
    "agpl": "affero",
    "mpl-2.0": "mozilla 2",
    "cc-by-nc": "by nc",
    "cc-by-sa": "sharealike",
    "public-domain": "public domain",
    "unlicense": "unencumbered",
}

#: Bytes as words hold them: A-Z in lower case, and everything but digits, letters and non-ASCII as a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else 32 for b in range(256)
)


def block_words(text: str | None) -> list[list[bytes]]:
    """The words of each line of a text, as UTF-8."""
    return [line.split() for line in (text or "").encode().translate(_FOLD).split(b"\n")]


def _set_of(text: str) -> list[bytes]:
    return list(dict.fromkeys(chain.from_iterable(block_words(text))))


@dataclass
class Words:
    """The words of several texts in numbers: each word's number, line and text."""

    numbers: dict[bytes, int]
    code: np.ndarray
    line: np.ndarray
    sizes: np.ndarray
    line_text: np.ndarray


def _numbered(texts: list[str | None]) -> Words:
    blocks = [block_words(text) for text in texts]
    lines = list(chain.from_iterable(blocks))
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(lines)))}
    code = np.fromiter(map(numbers.__getitem__, chain.from_iterable(lines)), np.int64)
    per_line = np.fromiter(map(len, lines), np.int64, len(lines))
    line_text = np.repeat(np.arange(len(texts)), list(map(len, blocks)))
    sizes = np.bincount(line_text, per_line, len(texts)).astype(np.int64)
    return Words(numbers, code, np.repeat(np.arange(len(lines)), per_line), sizes, line_text)


def _held(words: Words, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (line, vocabulary number), by line and then by number."""
    meaning = np.fromiter((vocabulary.get(word, -1) for word in words.numbers), np.int64, len(words.numbers))[words.code]
    pairs = np.unique((words.line * (len(vocabulary) + 1) + meaning)[meaning >= 0])
    return np.divmod(pairs, len(vocabulary) + 1)


def _with_next(words: Words, reach: int) -> Words:
    """Each line with the words behind it that are in ``reach`` words from its last one on."""
    code, line = [words.code], [words.line]
    last = np.flatnonzero(np.diff(words.line))
    for step in range(1, reach):
        last = last[last + step < len(words.code)]
        last = last[words.line_text[words.line[last]] == words.line_text[words.line[last + step]]]
        code.append(words.code[last + step])
        line.append(words.line[last])
    return replace(words, code=np.concatenate(code), line=np.concatenate(line))


def _in_parts(texts: pd.Series) -> list[list[str | None]]:
    part = np.cumsum([len(text or "") for text in texts]) // CHARS_AT_ONCE
    return [list(own) for own in np.split(texts.to_numpy(), np.flatnonzero(np.diff(part)) + 1)]


def word_order(docs: DataFrame, text_col: str, templates: dict[str, str]) -> dict[bytes, int]:
    """The templates' words, numbered by the number of lines in ``docs`` that hold them, rarest first."""
    vocabulary = sorted(set(chain.from_iterable(map(_set_of, templates.values()))))
    number = {word: i for i, word in enumerate(vocabulary)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(number), np.int64)
        for batch in batches:
            for texts in _in_parts(batch["text"]):
                total += np.bincount(_held(_numbered(texts), number)[1], minlength=len(number))
        yield pd.DataFrame({"word": np.arange(len(number)), "n": total})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word int, n long")
    lines = {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (lines.get(number[w], 0), w)))}


def matching_blocks(
    held: tuple[np.ndarray, np.ndarray], order: dict[bytes, int], template: list[int], threshold: float, telling: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold at least ``threshold`` of a template and all its ``telling`` words, and the share held.

    Words are given by their numbers, a template's in order.
    """
    line, word = held
    need = int(np.ceil(threshold * len(template) - 1e-9))
    place = np.full(len(order), -1)
    place[template] = np.arange(len(template))
    first_of_line = np.searchsorted(line, line)
    size = np.searchsorted(line, line, side="right") - first_of_line
    at = place[word]
    behind = np.minimum(len(template) - at, size - (np.arange(len(line)) - first_of_line))
    in_prefix = (at >= 0) & (at <= len(template) - need)
    candidates = np.unique(line[in_prefix & (size >= need) & (behind >= need)])
    shared = np.bincount(np.searchsorted(candidates, line[(at >= 0) & np.isin(line, candidates)]), minlength=len(candidates))
    found = shared >= need
    for own in telling:
        found &= np.isin(candidates, line[word == own])
    return candidates[found], shared[found] / len(template)


def phrase_places(words: Words, phrase: str) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) of each place where the words of ``phrase`` stand in a row."""
    code = [words.numbers.get(word, -1) for word in chain.from_iterable(block_words(phrase))]
    starts = np.cumsum(words.sizes) - words.sizes
    last = len(words.code) - len(code) + 1
    at = np.flatnonzero(words.code[: max(0, last)] == code[0])
    for i, wanted in enumerate(code[1:], 1):
        at = at[words.code[at + i] == wanted]
    text = words.line_text[words.line[at]]
    inside = at + len(code) <= starts[text] + words.sizes[text]
    return text[inside], (at - starts[text])[inside]


def scanner(
    order: dict[bytes, int],
    templates: dict[str, str] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.8,
    telling: dict[str, str] = TELLING,
) -> Callable[[Column], Column]:
    """A column function that finds license notices in whole texts; ``order`` comes from ``word_order``.

    Gives ``n_words``, ``places`` (label and word of each phrase found, in
    order), ``blocks`` (label, line and share held of each template found) and
    ``runs`` (the same for lines together with the words behind them).
    Lines and words are counted from 0.  Null and empty texts have none.
    """
    sets = {label: sorted(order[word] for word in _set_of(text)) for label, text in templates.items()}
    must = {label: [order[word] for word in _set_of(telling.get(label, ""))] for label in templates}
    reach = max((len(list(chain.from_iterable(block_words(text)))) for text in templates.values()), default=1)

    def scan(texts: list[str | None]) -> pd.DataFrame:
        words = _numbered(texts)
        places: list[list[tuple]] = [[] for _ in texts]
        blocks: list[list[tuple]] = [[] for _ in texts]
        runs: list[list[tuple]] = [[] for _ in texts]
        for phrase, label in phrases.items():
            for text, word in zip(*phrase_places(words, phrase), strict=True):
                places[text].append((label, int(word)))
        first_line = np.searchsorted(words.line_text, np.arange(len(texts)))
        for found, held in ((blocks, _held(words, order)), (runs, _held(_with_next(words, reach), order))):
            for label, template in sets.items():
                for line, share in zip(*matching_blocks(held, order, template, threshold, must[label]), strict=True):
                    text = words.line_text[line]
                    found[text].append((label, int(line - first_line[text]), float(share)))
        return pd.DataFrame({"n_words": words.sizes, "places": places, "blocks": blocks, "runs": runs})

    @F.pandas_udf(
        "n_words long, places array<struct<label:string,word:long>>, "
        "blocks array<struct<label:string,line:long,share:double>>, "
        "runs array<struct<label:string,line:long,share:double>>"
    )
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([scan(part) for part in _in_parts(texts)], ignore_index=True)

    return run
