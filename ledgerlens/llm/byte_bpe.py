"""Byte-level BPE encoding and decoding on padded numpy matrices.

Texts are split by the tokenizer's pattern.  The distinct pieces of a batch are
laid out as rows of byte tokens, rows of like length in one matrix.  In each
round every row merges its leftmost pair of lowest rank at once: the pair's
left token becomes the merged one, the right token is dropped and the row moves
up.  Ranks of pairs come from a hash table with open addressing, and only the
two pairs beside a merge are looked up again.  Rows without a pair to merge
leave the matrix.

Token ids are kept packed, as little-endian unsigned 32-bit integers in one
binary value per text, so they hash, store and decode without conversion.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from itertools import chain, tee

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(letter: str, number: str, space: str) -> str:
    """The split pattern of the byte-level rank files, for the given classes of characters."""
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


PATTERN = _pattern(r"\p{L}", r"\p{N}", r"\s")

NO_PAIR = np.int32(2**31 - 1)
#: Pieces of up to this many bytes are merged in matrices, longer ones singly.
LONGEST_ROW = 256
#: Characters of text that are split and merged together.
CHUNK = 1 << 21


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def splitter() -> Callable[[str], list[str]]:
    """A function that splits a text by ``PATTERN``.

    Texts in Latin script, the bulk of most corpora, take a faster engine that
    has no Unicode classes, so theirs are spelled out for it.
    """
    latin = [chr(code) for code in range(0x250)]
    spelled = ["".join(map(re.escape, regex.findall(kind, "".join(latin)))) for kind in (r"\p{L}", r"\p{N}", r"\s")]
    fast, full = re.compile(_pattern(*spelled)).findall, regex.compile(PATTERN).findall
    beyond = re.compile("[^\0-\u024f]").search
    return lambda text: full(text) if beyond(text) else fast(text)


class PairTable:
    """Merged token and rank of each mergeable token pair, by hash."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.byte_token = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        bits = max(4, int(np.ceil(np.log2(4 * len(pairs) + 1))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.merged = np.full(1 << bits, NO_PAIR, np.int32)
        left, merged = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slot = self._slot(left)
        self.probes = 0
        while len(left):
            self.probes += 1
            free = self.keys[slot] == -1
            taken, first = np.unique(slot[free], return_index=True)
            first = np.flatnonzero(free)[first]
            self.keys[taken], self.merged[taken] = left[first], merged[first]
            rest = np.ones(len(left), bool)
            rest[first] = False
            left, merged, slot = left[rest], merged[rest], (slot[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank, which is also the merged token, of each pair; ``NO_PAIR`` where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        slot = self._slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.merged[slot], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found


def merge_rows(tokens: np.ndarray, lengths: np.ndarray, table: PairTable) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merge every row of a padded matrix to its end; returns (row numbers, tokens) by final length."""
    rows, done = np.arange(len(tokens)), []
    inside = np.arange(tokens.shape[1] - 1) < (lengths - 1)[:, None]
    ranks = np.full(inside.shape, NO_PAIR, np.int32)
    ranks[inside] = table.ranks(tokens[:, :-1][inside], tokens[:, 1:][inside])
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
        ended = best == NO_PAIR
        if ended.any():
            for length in np.unique(lengths[ended]):
                own = ended & (lengths == length)
                done.append((rows[own], tokens[own, :length]))
            going = ~ended
            rows, lengths, tokens, ranks, at, best = (x[going] for x in (rows, lengths, tokens, ranks, at, best))
            if not len(rows):
                break
        n, width = tokens.shape
        each = np.arange(n)
        tokens[each, at] = best
        keep = np.ones((n, width), bool)
        keep[each, at + 1] = False
        tokens = tokens[keep].reshape(n, width - 1)
        # The pair that has merged goes; those to its left and right have a new token.
        keep = np.ones((n, width - 1), bool)
        keep[each, at] = False
        ranks = ranks[keep].reshape(n, width - 2)
        lengths = lengths - 1
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < lengths - 1)
        ranks[before, at[before] - 1] = table.ranks(tokens[before, at[before] - 1], best[before])
        ranks[after, at[after]] = table.ranks(best[after], tokens[after, at[after] + 1])
    return done


def merge_long(tokens: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge one long piece.

    All places of the lowest pair merge in one round, unless a token made that
    way would have a lower pair with a neighbour; then only the leftmost does.
    """
    while len(tokens) > 1:
        ranks = table.ranks(tokens[:-1], tokens[1:])
        best = ranks.min()
        if best == NO_PAIR:
            break
        at = np.flatnonzero(ranks == best)
        if len(at) > 1:
            # Of places that overlap, as in a run of one token, every second one merges.
            run = np.concatenate(([True], np.diff(at) > 1))
            start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
            new = np.full(len(at), best, np.int32)
            left, right = at > 0, at + 2 < len(tokens)
            lowest = min(
                table.ranks(tokens[at[left] - 1], new[left]).min(initial=NO_PAIR),
                table.ranks(new[right], tokens[at[right] + 2]).min(initial=NO_PAIR),
                table.ranks(new[:1], new[:1])[0],
            )
            if lowest < best:
                at = at[:1]
        tokens = tokens.copy()
        tokens[at] = best
        tokens = np.delete(tokens, at + 1)
    return tokens


def encode_pieces(pieces: list[bytes], table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces, one after the other, and the number of each piece's tokens."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = table.byte_token[np.frombuffer(b"".join(pieces), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    counts, parts = np.zeros(len(pieces), np.int64), []
    low = 0
    for width in (2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, LONGEST_ROW):
        own = np.flatnonzero((sizes > low) & (sizes <= width))
        low = width
        for part in np.array_split(own, max(1, len(own) * width // (1 << 22))):
            if len(part):
                at = starts[part, None] + np.minimum(np.arange(width), sizes[part, None] - 1)
                parts += [(part[rows], tokens) for rows, tokens in merge_rows(data[at], sizes[part], table)]
    for i in np.flatnonzero(sizes > LONGEST_ROW):
        parts.append((np.array([i]), merge_long(data[starts[i] : starts[i] + sizes[i]], table)[None]))
    for rows, tokens in parts:
        counts[rows] = tokens.shape[1]
    ids, offsets = np.empty(counts.sum(), np.uint32), np.cumsum(counts) - counts
    for rows, tokens in parts:
        ids[offsets[rows, None] + np.arange(tokens.shape[1])] = tokens
    return ids, counts


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + count]``, one after the other."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)]


def _cut(text: str) -> Iterator[str]:
    """A long text in parts of about ``CHUNK`` characters, cut where no piece can span: before a space after a word."""
    start = 0
    while len(text) - start > CHUNK:
        end = regex.compile(r"(?<=\S)\s").search(text, start + CHUNK)
        if end is None:
            break
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def _encode_texts(texts: list[str], split: Callable[[str], list[str]], table: PairTable) -> list[bytes]:
    split_texts = [split(text) for text in texts]
    pieces = list(chain.from_iterable(split_texts))
    numbers = {piece: number for number, piece in enumerate(dict.fromkeys(pieces))}
    codes = np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces))
    ids, counts = encode_pieces([piece.encode() for piece in numbers], table)
    starts, out, at = np.cumsum(counts) - counts, [], 0
    for size in map(len, split_texts):
        own = codes[at : at + size]
        at += size
        out.append(gather(ids, starts[own], counts[own]).astype("<u4").tobytes())
    return out


def _encode_batches(batches: Iterator[pd.Series], ranks: dict[bytes, int]) -> Iterator[pd.Series]:
    table, split = PairTable(ranks), splitter()
    for texts in batches:
        parts = [(row, part) for row, text in enumerate(texts) for part in _cut(text or "")]
        out: list[list[bytes]] = [[] for _ in range(len(texts))]
        start = size = 0
        for end, (_, part) in enumerate(parts, 1):
            size += len(part)
            if size >= CHUNK or end == len(parts):
                own = parts[start:end]
                for (row, _), packed in zip(own, _encode_texts([x for _, x in own], split, table), strict=True):
                    out[row].append(packed)
                start, size = end, 0
        yield pd.Series([b"".join(x) for x in out], dtype=object)


def _decode_batches(batches: Iterator[pd.Series], ranks: dict[bytes, int]) -> Iterator[pd.Series]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    data = np.frombuffer(b"".join(tokens), np.uint8)
    counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.cumsum(counts) - counts
    for batch in batches:
        ids = (np.frombuffer(packed or b"", "<u4") for packed in batch)
        yield pd.Series([gather(data, starts[own], counts[own]).tobytes() for own in ids], dtype=object)


def encoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function that encodes whole texts into packed token ids; null and empty texts have none."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _encode_batches(batches, ranks)

    return encode.asNondeterministic()


def decoder(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function that gives the bytes that packed token ids stand for; null has none."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _decode_batches(batches, ranks)

    return decode.asNondeterministic()


def round_trip(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A column function that gives a text's packed ``ids`` and the bytes they decode to, ``decoded``.

    Both take place in one Python worker, which costs half the memory of an
    encoder followed by a decoder.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoded, again = tee(_encode_batches(batches, ranks))
        for ids, decoded in zip(encoded, _decode_batches(again, ranks), strict=True):
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return both.asNondeterministic()
