"""Language of each word and each text by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its affixes, character
n-grams and its entry in the lexicon of training words; learned transition
weights say how readily a text switches language.  Forward-backward gives every
word its language probabilities, so a text that mixes languages is labelled
word by word.  A text's language is the one that most of its words have.

The field is trained on a bounded sample of labelled texts: short pieces of
several of them are joined, which shows the model switches in known places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import bounded_sample

UNDETERMINED = "und"

#: Rows of the table of hashed feature weights.
FEATURES = 1 << 17
#: Words in a block of the forward-backward pass, and characters of text handled together.
BLOCK, CHARS_AT_ONCE = 64, 3_000_000


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, one word after the other, and where each word's begin.

    A word stands between two marks, so its first and last n-grams (of two and
    three bytes) are its affixes; one more feature is the whole word.
    """
    data = np.frombuffer("".join([f"\2{word}\3" for word in words]).encode(), np.uint8).astype(np.uint64)
    starts = np.flatnonzero(data == 2)
    ends = np.append(starts[1:], len(data))
    found = np.zeros((len(data), 2), np.uint64)
    found[:-1, 0] = data[:-1] * np.uint64(257) + data[1:]
    found[:-2, 1] = found[:-2, 0] * np.uint64(257) + data[2:]
    # N-grams that would run into the next word give way to the word itself.
    place = np.uint64(31) ** (np.arange(len(data)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    found[ends - 1, 0] = np.add.reduceat(data * place, starts) * np.uint64(3)
    found[ends - 1, 1] = found[ends - 2, 1] = 0
    hashed = (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 17)
    return hashed.astype(np.int64).ravel(), starts * 2


def tokens(text: str | None) -> list[str]:
    """Lower-case words by white space; the marks inside the feature strings can't occur in them."""
    return (text or "").lower().replace("\2", " ").replace("\3", " ").split()


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


@dataclass
class LanguageField:
    """Languages, feature weights by language, and transition potentials."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        """Potential of each language for each word, at most 1."""
        if not words:
            return np.ones((0, len(self.languages)))
        found, starts = features(words)
        score = np.add.reduceat(self.weights[found], starts, axis=0).astype(np.float64)
        return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))

    def posteriors(self, potentials: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Language probabilities of every word by forward-backward."""
        return self.expected(potentials, lengths, moves=False)[0]

    def expected(self, potentials: np.ndarray, lengths: np.ndarray, moves: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of every word, and how often each language is expected to follow each other one in a text."""
        ahead, behind = self.messages(potentials, lengths)
        found = ahead * behind
        found /= found.sum(axis=1, keepdims=True)
        if not moves:
            return found, np.zeros_like(self.moves)
        inner = np.ones(len(potentials), bool)
        inner[np.cumsum(lengths) - lengths] = False
        at = np.flatnonzero(inner)
        pair = ahead[at - 1, :, None] * self.moves * (potentials[at] * behind[at])[:, None]
        return found, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def messages(self, potentials: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every word and language, the weight of all ways that lead up to it, and of those that go on from it.

        ``lengths`` has the words of each text.  Texts are cut into blocks that
        advance together; the products of whole blocks carry the state from one
        block of a text to the next.
        """
        k = len(self.languages)
        blocks = -(-lengths // BLOCK)
        first = np.cumsum(blocks) - blocks
        text = np.repeat(np.arange(len(lengths)), blocks)
        order = np.arange(len(text)) - first[text]
        word = (np.cumsum(lengths) - lengths)[text] + order * BLOCK
        at = word[:, None] + np.arange(BLOCK)
        real = np.arange(BLOCK) < (lengths[text] - order * BLOCK)[:, None]
        local = np.where(real[..., None], potentials[np.minimum(at, len(potentials) - 1)], 1.0)

        def scaled(x: np.ndarray) -> np.ndarray:
            return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

        whole = np.broadcast_to(np.eye(k), (len(text), k, k))
        for t in range(BLOCK):
            step = (whole.reshape(-1, k) @ self.moves).reshape(-1, k, k) * local[:, t, None, :]
            whole = np.where(real[:, t, None, None], scaled(step), whole)
        enter, leave = np.full((len(text), k), 1 / k), np.full((len(text), k), 1 / k)
        by_length = np.argsort(-blocks, kind="stable")
        sizes = np.searchsorted(-blocks[by_length], -np.arange(1, blocks.max(initial=0)), side="left")
        for i, n in enumerate(sizes):  # the texts that have a block after block i
            own = first[by_length[:n]] + i
            enter[own + 1] = scaled(np.einsum("nk,nkl->nl", enter[own], whole[own]))
        for i, n in reversed(list(enumerate(sizes))):
            own = first[by_length[:n]] + i
            leave[own] = scaled(np.einsum("nkl,nl->nk", whole[own + 1], leave[own + 1]))
        ahead, behind = np.empty_like(local), np.empty_like(local)
        for t in range(BLOCK):
            enter = scaled((enter @ self.moves) * local[:, t])
            ahead[:, t] = enter
        for t in reversed(range(BLOCK)):
            behind[:, t] = leave
            leave = np.where(real[:, t, None], scaled((leave * local[:, t]) @ self.moves.T), leave)
        return ahead[real], behind[real]


def fit(texts: list[str], languages: list[str], rounds: int = 30, seed: int = 7) -> LanguageField:
    """Train on texts of one known language each."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages, strict=True):
        words = [word for word in tokens(text) if has_letter(word)]
        while words:
            size = int(rng.integers(3, 25))
            pieces.append((words[:size], names.index(language)))
            words = words[size:]
    rng.shuffle(pieces)
    field = LanguageField(names, np.zeros((FEATURES, len(names)), np.float32), np.ones((len(names),) * 2))
    if len(names) < 2:
        return field
    lexicon: dict[str, int] = {}
    codes = np.array([lexicon.setdefault(word, len(lexicon)) for words, _ in pieces for word in words])
    truth = np.repeat([language for _, language in pieces], [len(words) for words, _ in pieces])
    # Four pieces make a text.
    lengths = np.add.reduceat([len(words) for words, _ in pieces], np.arange(0, len(pieces), 4))
    inner = np.ones(len(codes), bool)
    inner[np.cumsum(lengths) - lengths] = False
    found, starts = features(list(lexicon))
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(found))))
    used, slot = np.unique(found, return_inverse=True)
    k, moves = len(names), np.zeros((len(names),) * 2)
    seen_weight, seen_move = np.full((len(used), k), 1.0), np.full((k, k), 1.0)
    weights = np.zeros((len(used), k), np.float32)
    inner_at = np.flatnonzero(inner)
    moved = np.bincount(truth[inner_at - 1] * k + truth[inner_at], minlength=k * k).reshape(k, k)
    for _ in range(rounds):
        field.moves = np.exp(moves - moves.max())
        score = np.add.reduceat(weights[slot], starts, axis=0).astype(np.float64)
        potentials = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))[codes]
        got, expected = field.expected(potentials, lengths)
        wrong = -got
        wrong[np.arange(len(truth)), truth] += 1
        by_word = np.stack([np.bincount(codes, wrong[:, c], len(lexicon)) for c in range(k)], axis=1)
        slope = np.stack([np.bincount(slot, by_word[owner, c], len(used)) for c in range(k)], axis=1) - 0.05 * weights
        seen_weight += slope**2
        weights += (0.5 * slope / np.sqrt(seen_weight)).astype(np.float32)
        slope = moved - expected
        seen_move += slope**2
        moves += slope / np.sqrt(seen_move)
    field.moves = np.exp(moves - moves.max())
    field.weights[used] = weights
    field.weights[0] = 0
    return field


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str, max_texts: int) -> pd.DataFrame:
    """About ``max_texts`` whole labelled texts, drawn by a hash of the id."""
    rows = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    drawn = bounded_sample(rows.select(id_col, text_col, label_col), id_col, max_texts)
    sample = drawn.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).toPandas()
    return sample.sort_values(["text", "label"], ignore_index=True)


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_texts: int = 300,
) -> LanguageField:
    """A field learned from about ``max_texts`` labelled texts."""
    sample = labelled_sample(docs, id_col, text_col, lang_col, max_texts)
    return fit(list(sample["text"]), list(sample["label"]))


def label_texts(field: LanguageField, texts: list[str | None], runs: bool = False) -> list[tuple]:
    """(language, score) of each text, with ``runs`` also its words' languages in order as (language, words)."""
    split = [tokens(text) for text in texts]
    numbers = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    lettered = np.fromiter(map(has_letter, numbers), bool, len(numbers))
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
    owner = np.repeat(np.arange(len(split)), [len(words) for words in split])[lettered[codes]]
    codes = codes[lettered[codes]]
    out: list[tuple] = [(UNDETERMINED, 0.0) + ([],) * runs] * len(texts)
    if not len(codes) or not field.languages:
        return out
    filled, lengths = np.unique(owner, return_counts=True)
    got = field.posteriors(field.evidence(list(numbers))[codes], lengths)
    starts = np.cumsum(lengths) - lengths
    shares = np.add.reduceat(got, starts, axis=0) / lengths[:, None]
    for row, start, length, share in zip(filled, starts, lengths, shares, strict=True):
        top = int(share.argmax())
        out[row] = (field.languages[top], float(min(1.0, share[top])))
        if runs:
            best = got[start : start + length].argmax(axis=1)
            turns = np.append(np.flatnonzero(np.diff(best, prepend=-1)), length)
            out[row] += ([(field.languages[best[a]], int(b - a)) for a, b in pairwise(turns)],)
    return out


def identify(field: LanguageField, runs: bool = False) -> Callable[[Column], Column]:
    """A column function giving a text's ``lang`` and ``score``, the share of its words in that language.

    With ``runs`` also ``runs``, the languages of its words in order as
    (lang, n_words).  Words without a letter don't count; a text without any
    other word, a null text too, is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double" + ", runs array<struct<lang:string,n_words:int>>" * runs)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            part = np.cumsum([len(text or "") for text in texts]) // CHARS_AT_ONCE
            parts = np.split(texts.to_numpy(), np.flatnonzero(np.diff(part)) + 1)
            rows = [row for own in parts for row in label_texts(field, list(own), runs)]
            yield pd.DataFrame(rows, columns=["lang", "score", "runs"][: 2 + runs])

    return run
