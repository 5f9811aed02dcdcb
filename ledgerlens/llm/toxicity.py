"""Toxicity of texts and of their sentences by multiple-instance learning.

Labels say whether a text is toxic, not where.  Each sentence gets a score from
the weights of its words, and a text is toxic if at least one of its sentences
is: the text's score is the noisy-or of its sentences' scores.  Training fits
the word weights to the texts' labels through the noisy-or, so the sentences
that make a text toxic are learned along the way and can be pointed out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.language import CHARS_AT_ONCE, labelled_sample

_OTHER = re.compile(r"[\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?…。][^\w\s]*$")


@dataclass
class ToxicityModel:
    """Weights of telling words and stems, most telling first, and of a sentence as such, in log odds."""

    weights: dict[str, float]
    bias: float


@dataclass
class Sentences:
    """The sentences of several texts: known words in them, their text, and their words' places."""

    word: np.ndarray
    word_sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


def forms(word: str) -> tuple[str, ...]:
    """What a word may be known by: its letters, and its stems of four to six letters, which inflected forms share."""
    letters = _OTHER.sub("", word)
    return letters, *(f"{letters[:n]}-" for n in (4, 5, 6) if len(letters) > n)


def sentences(texts: list[str | None], known: dict[str, int]) -> Sentences:
    """Cut texts into sentences; each known word counts once in a sentence.

    Words are parted by white space, taken in lower case and known by the most telling of their forms.
    """
    split = [(text or "").lower().split() for text in texts]
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    code = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
    none = len(known)
    meaning = np.fromiter((min(known.get(form, none) for form in forms(word)) for word in numbers), np.int64, len(numbers))
    ends = np.fromiter((_SENTENCE_END.search(word) is not None for word in numbers), bool, len(numbers))
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    owner = np.repeat(np.arange(len(split)), sizes)
    first = np.ones(len(code), bool)
    if len(code):
        first[1:] = ends[code[:-1]] | (owner[1:] != owner[:-1])
    start = np.flatnonzero(first)
    sentence, word = np.cumsum(first) - 1, meaning[code]
    held = np.divmod(np.unique((sentence * (none + 1) + word)[word < none]), none + 1)
    begins = np.cumsum(sizes) - sizes
    return Sentences(held[1], held[0], owner[start], start - begins[owner[start]], np.diff(np.append(start, len(code))))


def noisy_or(scores: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """1 less the chance that no sentence of the text is toxic."""
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(scores, 1 - 1e-12)), n_texts))


def telling_forms(texts: list[str], label: np.ndarray, least_z: float) -> dict[str, int]:
    """Word forms that occur in toxic texts far more often than in others, most telling first."""
    split = [text.lower().split() for text in texts]
    words = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    code = np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64)
    text, code = np.divmod(np.unique(np.repeat(np.arange(len(texts)), list(map(len, split))) * len(words) + code), len(words))
    every: dict[str, int] = {}
    by_word = np.array([[every.setdefault(x, len(every)) for x in (forms(word) * 4)[:4]] for word in words])
    pairs = np.unique(text[:, None] * len(every) + by_word[code])
    text, code = np.divmod(pairs, len(every))
    n, toxic = np.bincount(code, minlength=len(every)), np.bincount(code, label[text], len(every))
    rate = label.mean()
    z = np.where(n >= 5, (toxic - n * rate) / np.sqrt(n * rate * (1 - rate)), 0)
    names = list(every)
    return {names[i]: rank for rank, i in enumerate(np.argsort(-z, kind="stable")[: int((z >= least_z).sum())]) if names[i]}


def fit(texts: list[str], labels: list[int], rounds: int = 300, least_z: float = 6.0) -> ToxicityModel:
    """Learn from texts and their labels (1: toxic); repeated texts count once.

    Only word forms whose presence differs between the classes by ``least_z``
    standard errors get a weight.  Without both classes the score is constant.
    """
    texts, labels = list(dict(zip(texts, labels, strict=True))), list(dict(zip(texts, labels, strict=True)).values())
    label = np.asarray(labels, float)
    rate = float(label.mean()) if len(label) else 0.0
    if rate in (0.0, 1.0):
        return ToxicityModel({}, 30.0 if rate else -30.0)
    known = telling_forms(texts, label, least_z)
    known = dict(zip(known, range(len(known)), strict=True))
    found = sentences(texts, known)
    weights, bias = np.full(len(known), 2.0), np.log(rate / max(1, len(found.text) / len(texts)))
    seen, seen_bias = np.full(len(known), 1e-6), 1e-6
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-bias - np.bincount(found.word_sentence, weights[found.word], len(found.text))))
        text = np.clip(noisy_or(score, found.text, len(texts)), 1e-9, 1 - 1e-9)
        slope = score * np.where(label == 1, (1 - text) / text, -1.0)[found.text]
        by_word = np.bincount(found.word, slope[found.word_sentence], len(known)) - 0.1 * weights
        seen, seen_bias = seen + by_word**2, seen_bias + slope.sum() ** 2
        weights, bias = weights + 0.5 * by_word / np.sqrt(seen), bias + 0.5 * slope.sum() / np.sqrt(seen_bias)
    return ToxicityModel(dict(zip(known, weights.tolist(), strict=True)), float(bias))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_texts: int = 4_000,
) -> ToxicityModel:
    """A model learned from about ``max_texts`` labelled texts, drawn by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).alias("_label"))
    joined = docs.select(F.col(id_col), F.col(text_col)).join(known, id_col)
    sample = labelled_sample(joined, id_col, text_col, "_label", max_texts)
    return fit(list(sample["text"]), list(sample["label"]))


def score_texts(model: ToxicityModel, texts: list[str | None]) -> list[tuple[float, list[tuple[int, int, float]]]]:
    """Each text's score and its offending sentences as (first word, words, score)."""
    known = {word: i for i, word in enumerate(model.weights)}
    weights, found = np.array(list(model.weights.values())), sentences(texts, known)
    score = 1 / (1 + np.exp(-model.bias - np.bincount(found.word_sentence, weights[found.word], len(found.text))))
    out = [(float(x) + 0.0, []) for x in noisy_or(score, found.text, len(texts))]
    for i in np.flatnonzero(score >= 0.5):
        out[found.text[i]][1].append((int(found.start[i]), int(found.length[i]), float(score[i])))
    return out


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function giving a text's ``score`` and its ``offending`` sentences.

    Sentences are (``first_word``, ``n_words``, ``score``), words counted from
    0 and parted by white space.  A null or empty text has score 0.
    """

    @F.pandas_udf("score double, offending array<struct<first_word:long,n_words:long,score:double>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            part = np.cumsum([len(text or "") for text in texts]) // CHARS_AT_ONCE
            parts = np.split(texts.to_numpy(), np.flatnonzero(np.diff(part)) + 1)
            rows = [row for own in parts for row in score_texts(model, list(own))]
            yield pd.DataFrame(rows, columns=["score", "offending"])

    return run
