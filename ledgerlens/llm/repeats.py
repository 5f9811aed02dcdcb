"""Removal of long repeated strings, found with a run-length compressed Burrows-Wheeler transform.

Anchors, short strings whose hash is the least in their surroundings, are picked
so that every string of ``LENGTH`` bytes holds one, and equal strings hold it at
the same place.  Only the surroundings of anchors that occur twice can repeat;
they meet by anchor, and an index is built over each bounded batch of them.
Copies of whole texts are settled first and searched as one, and so are equal
surroundings in one text, such as a phrase said over and over.  Where an anchor is
too common for a batch, equal surroundings repeat as a whole, and one of each
kind is cut into shorter parts.  These meet by all the bytes that their strings
have in common, until each group fits.

In the transform of such a batch, suffixes in one run are preceded by the same
byte, so their longest matches follow from those one byte earlier.  Matches are
therefore measured only where runs end and start, and streamed through the
text: from one byte to the next a match gets shorter by one at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

LENGTH, GRAM = 200, 16
#: Bytes whose order is spelled out in one number.
SPELLED = 4
#: Bits of a hash that give way to a gram's position.
PLACES = np.uint64((1 << 32) - 1)
#: Bytes of surroundings that are indexed together, and bits that hold a place among them.
BATCH, PLACE = 1 << 18, 21
#: Surroundings of more occurrences than this don't fit a batch beside others.
COMMON = 2_500
#: Strings in a part of the surroundings of a common anchor, from one round to the next.
WIDTHS = (32, 8, 1)
#: Bytes of text whose anchors are sought together.
TEXT = 1 << 17


def _hash_grams(data: np.ndarray, width: int = GRAM) -> np.ndarray:
    """Hash of the ``width`` bytes (a power of two) from each position; the last ones run into zeros."""
    found, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while size < width:
        ahead = np.concatenate([found[size:], np.zeros(min(size, len(found)), np.uint64)])
        found = (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + ahead
        size *= 2
    return found ^ (found >> np.uint64(29))


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over each ``width`` values in a row."""
    size = 1
    n = len(values) - width + 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:n], values[width - size : width - size + n])


def anchors(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in texts of some sizes that stand one after the other.

    Each string of ``LENGTH`` bytes within a text has one: its first gram of the
    least hash, so equal strings have it at the same place.  The strings of an
    anchor follow each other; where the first starts and the last stops comes third and fourth.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _hash_grams(data)[: len(data) - GRAM + 1]
    # Half a hash decides, then the position.
    placed = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
    first = (_slide(placed, LENGTH - GRAM + 1, np.minimum) & PLACES).astype(np.int64)
    left = np.repeat(np.cumsum(sizes), sizes)[: len(first)] - np.arange(len(first))
    strings = np.flatnonzero(left >= LENGTH)
    first = first[strings]
    at = first[np.diff(first, prepend=-1) != 0]
    return at, grams[at], strings[np.diff(first, prepend=-1) != 0], strings[np.diff(first, append=-1) != 0] + LENGTH


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each key among the distinct ones, and the order that sorts the keys, of up to 42 bits each."""
    held = np.sort((keys << PLACE) | np.arange(len(keys)))
    order, held = held & ((1 << PLACE) - 1), held >> PLACE
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, held[1:] != held[:-1]))
    return ranks, order


def matching_statistics(strings: list[bytes]) -> np.ndarray:
    """For each byte of the strings, how far what follows it also stands at another place.

    Matches end with a string, and count from half the longest ranked length.
    """
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    n, sizes = len(data), np.array([len(x) + 1 for x in strings])
    ends = np.cumsum(sizes) - 1
    data[ends] = 0
    ahead = np.append(data, np.zeros(SPELLED, np.int64))
    keys = np.zeros(n, np.int64)
    for i in range(SPELLED):
        keys = (keys << 9) | ahead[i : i + n]
    # Ranks of the strings of one byte, of SPELLED bytes, and of twice as many each time.
    now, order = _ranked(keys)
    ranks, sizes_ranked = [data, now], [1, SPELLED]
    while sizes_ranked[-1] < LENGTH:
        ahead = np.append(now[sizes_ranked[-1] :], np.zeros(min(n, sizes_ranked[-1]), np.int64))
        now, order = _ranked((now << PLACE) | ahead)
        ranks.append(now)
        sizes_ranked.append(2 * sizes_ranked[-1])
    longest = sizes_ranked[-1]
    left = np.repeat(ends, sizes) - np.arange(n)
    before = data[order - 1]
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # Suffixes that agree for the longest rank are in no further order, so runs also end where the bytes before aren't neighbours.
    apart = np.diff(place[order - 1]) != 1
    edge = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0) | apart)
    # Where runs meet, count how far the two neighbours agree; far shorter matches than LENGTH are of no use.
    half = ranks[-2]
    edge = edge[half[order[edge]] == half[order[edge + 1]]]
    a, b = order[edge], order[edge + 1]
    most, agreed = np.minimum(left[a], left[b]), np.zeros(len(edge), np.int64)
    going = np.arange(len(edge))
    while len(going):
        x, y = a[going] + agreed[going], b[going] + agreed[going]
        going = going[(ranks[-1][x] == ranks[-1][y]) & (agreed[going] + longest < most[going])]
        agreed[going] += longest
    for level, size in [*zip(ranks, sizes_ranked, strict=True)][::-1] + [(data, 1)] * (SPELLED - 2):
        x, y = np.minimum(a + agreed, n - 1), np.minimum(b + agreed, n - 1)
        agreed += np.where(level[x] == level[y], size, 0)
    agreed = np.minimum(agreed, most)
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, a, a + agreed)
    np.maximum.at(reach, b, b + agreed)
    return np.clip(np.maximum.accumulate(reach) - np.arange(n), 0, left)


def repeated_spans(strings: list[bytes]) -> list[list[tuple[int, int]]]:
    """The spans of each string that are covered by ``LENGTH``-byte strings which also start elsewhere."""
    copies: dict[bytes, int] = {}
    for string in strings:
        copies[string] = copies.get(string, 0) + 1
    distinct = list(copies)
    match = matching_statistics(distinct)
    found, at = {}, 0
    for string in distinct:
        starts = np.flatnonzero(match[at : at + len(string)] >= LENGTH) if copies[string] == 1 else np.arange(len(string) - LENGTH + 1)
        at += len(string) + 1
        if len(starts):
            breaks = np.flatnonzero(np.diff(starts) > LENGTH)
            first, last = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)]
            found[string] = list(zip(first.tolist(), (last + LENGTH).tolist(), strict=True))
    return [found.get(string, []) for string in strings]


def _repeated_within(data: bytes, text: np.ndarray, found: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an anchor's surroundings also stand elsewhere in its text, and whether they stood there before."""
    order = np.lexsort((found, text))
    same = (text[order[1:]] == text[order[:-1]]) & (found[order[1:]] == found[order[:-1]])
    repeated, later = np.zeros(len(text), bool), np.zeros(len(text), bool)
    seen: dict[tuple[int, bytes], int] = {}
    for i in np.union1d(order[1:][same], order[:-1][same]).tolist():
        first = seen.setdefault((int(text[i]), data[start[i] : stop[i]]), i)
        if first != i:
            repeated[first] = repeated[i] = later[i] = True
    return repeated, later


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors with their surroundings, equal ones in a text once, and at -1 the spans that these repeat over."""
    for batch in batches:
        texts = [(text or "").encode() for text in batch["text"]]
        part = np.cumsum(list(map(len, texts))) // TEXT
        for own in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
            sizes, data = np.array([len(texts[i]) for i in own]), b"".join([texts[i] for i in own])
            at, found, start, stop = anchors(np.frombuffer(data, np.uint8), sizes)
            ends = np.cumsum(sizes)
            text = np.searchsorted(ends, at, side="right")
            repeated, later = _repeated_within(data, text, found, start, stop)
            again, kept = np.flatnonzero(repeated), np.flatnonzero(~later)
            apart = start[again[1:]] >= stop[again[:-1]]
            first, last = again[np.append(True, apart)[: len(again)]], again[np.append(apart, True)[: len(again)]]
            before, rows = (ends - sizes)[text], batch.iloc[own[text[np.append(kept, first)]]]
            yield pd.DataFrame(
                {
                    "anchor": found[np.append(kept, first)].view(np.int64),
                    "id": rows["id"].to_numpy(),
                    "key": rows["key"].to_numpy(),
                    "at": np.append((at - before)[kept], np.full(len(first), -1)).astype(np.int32),
                    "start": (start - before)[np.append(kept, first)].astype(np.int32),
                    "stop": (stop - before)[np.append(kept, last)].astype(np.int32),
                }
            )


def _cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["anchor", "id", "key", "at", "start", "around", "common"]
    for batch in batches:
        rows: list[tuple] = []
        for row in batch.itertuples(index=False):
            data = row.text.encode()
            for place in row.places:
                start = place["start"]
                rows.append((place["anchor"], row.id, row.key, place["at"], start, data[start : place["stop"]], place["common"]))
            if len(rows) > 20_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def _cut_parts(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts surroundings into parts of up to ``width`` strings, whose new anchor is what all of these hold.

    Equal strings have the old anchor at the same place, so they stand in the
    same part and hold the same bytes.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                first = row.start - row.at + LENGTH - GRAM
                last = first + len(row.around) - LENGTH
                for part in range(first // width, last // width + 1):
                    low, high = part * width, (part + 1) * width - 1
                    shared = row.around[high - first : low + LENGTH - first]
                    anchor = xxhash.xxh3_64_intdigest(shared, seed=(row.anchor + part) % (1 << 64)) - (1 << 63)
                    start, stop = max(0, low - first), min(last, high) - first + LENGTH
                    rows.append((anchor, row.id, row.key, row.at, row.start + start, row.around[start:stop]))
            yield pd.DataFrame(rows, columns=list(batch.columns))

    return run


def _joined(held: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int, bytes]]:
    """Surroundings as (id, key, start, bytes), those that overlap in one text as one, so that none matches itself."""
    out: list[list] = []
    for id_, key, start, around in sorted(held):
        if out and out[-1][:2] == [id_, key] and start <= out[-1][2] + len(out[-1][3]):
            out[-1][3] += around[out[-1][2] + len(out[-1][3]) - start :]
        else:
            out.append([id_, key, start, around])
    return [tuple(x) for x in out]


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated spans among surroundings that arrive sorted by anchor."""
    alike: dict[bytes, set[tuple[int, int, int]]] = {}
    held: set[tuple[int, int, int, bytes]] = set()
    rows: list[tuple[int, int, int, int]] = []
    anchor, size = None, 0

    def settle() -> int:
        """Equal surroundings of the last anchor repeat as a whole; one of each kind is held if there are others."""
        for around, places in alike.items():
            if len(places) > 1:
                rows.extend((id_, key, start, start + len(around)) for id_, key, start in places)
        added = [(*min(places), around) for around, places in alike.items()] if len(alike) > 1 else []
        held.update(added)
        alike.clear()
        return sum(len(x[3]) for x in added)

    def spans() -> pd.DataFrame:
        strings = _joined(list(held))
        found = repeated_spans([string for *_, string in strings]) if held else []
        rows.extend((id_, key, start + a, start + b) for (id_, key, start, _), own in zip(strings, found, strict=True) for a, b in own)
        out = pd.DataFrame(rows, columns=["id", "key", "start", "stop"])
        held.clear()
        rows.clear()
        return out

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.anchor != anchor:
                size += settle()
                anchor = row.anchor
                if size > BATCH:
                    yield spans()
                    size = 0
            alike.setdefault(row.around, set()).add((row.id, row.key, row.start))
    settle()
    yield spans()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text, as UTF-8 bytes, without the bytes that long repeated strings cover.

    A byte goes if it is part of a ``LENGTH``-byte string that also starts
    anywhere else in ``docs``, in the same text too; matches don't cross texts.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the bytes left).  Null texts are empty.  Repeated rows are
    copies of each other, so their texts go if they are long enough.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text, no_id = F.coalesce(F.col(text_col), F.lit("")), F.lit(-(2**63))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
    sizes = rows.select("id", "key", F.octet_length("text").alias("size")).where(F.col("size") >= LENGTH)
    texts = sizes.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    copied = sizes.join(texts.where(F.col("n") > 1).select("key"), "key").select("id", "key", F.lit(0).alias("start"), F.col("size").alias("stop"))

    found = rows.select("id", "key", "text").mapInPandas(_find_anchors, "anchor long, id long, key long, at int, start int, stop int")
    found = found.join(texts, ["id", "key"], "left_semi").checkpoint()
    within, found = found.where(F.col("at") < 0).select("id", "key", "start", "stop"), found.where(F.col("at") >= 0)
    repeated = found.groupBy("anchor").agg((F.count("*") > COMMON).alias("common"), F.count("*").alias("n")).where(F.col("n") > 1)
    places = found.join(repeated, "anchor").groupBy("id", "key").agg(F.collect_set(F.struct("anchor", "at", "start", "stop", "common")).alias("places"))
    around = "anchor long, id long, key long, at int, start int, around binary"
    # Cut once and kept in the order of the texts, where they overlap and take little room.
    cut_out = rows.join(places, ["id", "key"]).select("id", "key", "text", "places").mapInPandas(_cut_surroundings, around + ", common boolean")
    cut_out = cut_out.checkpoint()
    fitting, common = (cut_out.where(kind).drop("common") for kind in (~F.col("common"), F.col("common")))
    spans = copied.union(within)
    for width in (*WIDTHS, None):
        if not common.head(1):
            break
        alike = common.withColumn("alike", F.md5("around"))
        kinds = alike.groupBy("anchor", "alike").agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "at", "start", "around")).alias("one"))
        kinds = kinds.checkpoint()
        whole = alike.join(kinds.where(F.col("n") > 1), ["anchor", "alike"], "left_semi")
        spans = spans.union(whole.select("id", "key", "start", F.col("start") + F.length("around")))
        if width:
            parts = kinds.select("anchor", "one.*").mapInPandas(_cut_parts(width), around).checkpoint()
            sizes = parts.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > 1)
            parts = parts.join(sizes, "anchor").checkpoint()
            fitting = fitting.union(parts.where(F.col("n") <= COMMON).drop("n"))
            common = parts.where(F.col("n") > COMMON).drop("n")
    indexed = (
        fitting.drop("at")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_search, "id long, key long, start int, stop int")
    )
    spans = indexed.union(spans).groupBy("id", "key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            turns = np.zeros(len(data) + 1, np.int64)
            for span in own if own is not None else ():
                turns[span["start"]] += 1
                turns[span["stop"]] -= 1
            gone = np.cumsum(turns[:-1]) > 0
            out.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, ["id", "key"], "left").select("id", cut("text", "spans").alias("cut"))
    return joined.select(F.nullif("id", no_id).cast(docs.schema[id_col].dataType).alias(id_col), "cut.*")
