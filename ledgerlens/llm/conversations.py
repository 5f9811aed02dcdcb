"""Repair of damaged conversations by the cheapest edits.

A repaired conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message.  Each message is kept (K), given
another role (R) or deleted (D), and empty messages may be inserted (I).  The
letters of all edits, in order, are the conversation's audit; of the cheapest
ones the least audit counts.

Every message is an arc table: for each state before and after it, the least
cost of getting there and the rank of that arc's letters among those from the
same state.  Neighbouring tables merge into tables of 2, 4, 8, ... messages.
Where ways through different middle states cost the same, the ranks of their
first halves decide, as no way's letters begin another's.  Pointers to the
middle states, doubled in the same way, lead back from the ends to each edit.

Long conversations are cut into pieces that are merged separately, and then the
pieces' tables are merged alike, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.windows import INDEX, with_row_index
from ledgerlens.session import ensure_checkpoint_dir

#: Last message so far: none, the system's, a user's or an assistant's.  A conversation may end in NONE or ASSISTANT.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, as a state and its role.
NEXT = {NONE: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: Kinds of role that may follow each other, by their initials: s is 0, u is 1, a is 2 and any other 3.
LEGAL = [(0, 1), (1, 2), (2, 1)]
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
REROLE, DELETE, INSERT, ENDLESS = 2, 3, 2, 1 << 40
#: Messages of one piece.
PIECE = 1 << 14

Step = tuple[str, str | None]


def _arcs(kind: int, fault: int) -> dict[tuple[int, int], tuple[int, str, list[Step]]]:
    """Cost, letters and steps (letter, new role) of the best way past one message, by the states before and after it."""
    found: dict[tuple[int, int], tuple[int, str, list[Step]]] = {}
    for start in range(4):
        state, cost, steps = start, 0, []
        # Two messages inserted before this one reach every state that more would reach.
        for _ in range(3):
            ways = [(state, DELETE, ("D", None))]
            if fault in (FINE, TRUNCATED):
                follows = {NONE: [(0, SYSTEM), (1, USER)], USER: [(2, ASSISTANT)]}.get(state, [(1, USER)])
                ways += [(then, fault, ("K", None)) for own, then in follows if own == kind]
                ways.append((NEXT[state][0], REROLE + fault, ("R", NEXT[state][1])))
            for then, own, step in ways:
                way = (cost + own, "".join(x for x, _ in [*steps, step]), [*steps, step])
                found[start, then] = min(found.get((start, then), way), way, key=lambda x: x[:2])
            state, role = NEXT[state]
            cost, steps = cost + INSERT, [*steps, ("I", role)]
    return found


ARCS = [_arcs(kind, fault) for kind, fault in product(range(4), range(4))]
#: What is inserted after the last message, by the state it leaves.
ENDS: list[list[Step]] = [[], [("I", "user"), ("I", "assistant")], [("I", "assistant")], []]


def _arc_tables() -> tuple[np.ndarray, np.ndarray]:
    costs, ranks = np.full((len(ARCS), 4, 4), ENDLESS), np.zeros((len(ARCS), 4, 4), np.int64)
    for i, arcs in enumerate(ARCS):
        for start in range(4):
            held = sorted((arcs[start, then][1], then) for then in range(4) if (start, then) in arcs)
            for rank, (_, then) in enumerate(held):
                costs[i, start, then], ranks[i, start, then] = arcs[start, then][0], rank
    return costs, ranks


COSTS, RANKS = _arc_tables()


class Ways:
    """The best ways through sequences of tables; ``sizes`` has the number of tables of each sequence."""

    def __init__(self, costs: np.ndarray, ranks: np.ndarray, sizes: np.ndarray) -> None:
        self.middles: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []
        stay = np.where(np.eye(4, dtype=bool), 0, ENDLESS)[None]
        while len(sizes) and sizes.max() > 1:
            # Neighbours merge in twos; the last one of an odd number merges with a table that changes nothing.
            starts, halves = np.cumsum(sizes) - sizes, (sizes + 1) // 2
            of = np.repeat(np.arange(len(sizes)), halves)
            at = np.arange(len(of)) - np.repeat(np.cumsum(halves) - halves, halves)
            left = starts[of] + 2 * at
            n = len(costs)
            right = np.where(2 * at + 1 < sizes[of], left + 1, n)
            costs, ranks = np.concatenate([costs, stay]), np.concatenate([ranks, np.zeros((1, 4, 4), np.int64)])
            whole = np.minimum(costs[left][:, :, :, None] + costs[right][:, None], ENDLESS)
            middle = (whole * 4 + ranks[left][:, :, :, None]).argmin(axis=2)
            costs = np.take_along_axis(whole, middle[:, :, None], 2)[:, :, 0]
            first = np.take_along_axis(ranks[left], middle, 2)
            second = ranks[right][np.arange(len(of))[:, None, None], middle, np.arange(4)]
            ranks = (first * 4 + second).argsort(axis=2, kind="stable").argsort(axis=2, kind="stable")
            self.middles.append((left, right, middle, n))
            sizes = halves
        self.costs, self.ranks = costs, ranks

    def states(self, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states before and after each table on the best ways between those of the whole sequences."""
        for left, right, middle, n in reversed(self.middles):
            between = middle[np.arange(len(left)), before, after]
            lower = np.zeros((2, n + 1), np.int64)
            lower[:, right], lower[:, left] = (between, after), (before, between)
            before, after = lower[:, :n]
        return before, after


def _talk(conversation: str) -> Column:
    """A conversation's id as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit(""))


def _sizes(sorted_: pd.Series) -> np.ndarray:
    """The lengths of the runs of equal values."""
    starts = np.flatnonzero((sorted_ != sorted_.shift()).to_numpy())
    return np.diff(np.append(starts, len(sorted_)))


def _with_faults(rows: DataFrame) -> DataFrame:
    """Every message in order (``INDEX``) with its kind and first fault, without its text."""
    said, initial = F.regexp_replace("text", "[ \\t-\\r]+\\z", ""), F.substring("role", 1, 1)
    light = rows.select(
        "talk",
        "turn",
        "role",
        F.substring("text", 1, 64).alias("opening"),
        F.md5("text").alias("key"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("kind"),
        F.when(said == "", BLANK).when(F.substring(said, -1, 1).isin(".", "!", "?"), FINE).otherwise(TRUNCATED).alias("fault"),
    )
    order = [F.col("talk"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("key")]
    placed = with_row_index(light, order)[0].drop("opening")
    # Joined on the place of each text's first message, so a text that repeats very often is no hot key.
    first = placed.groupBy("talk", "role", "key").agg(F.min(INDEX).alias(INDEX)).select(INDEX, F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    return placed.join(first, INDEX, "left").select(
        INDEX, "talk", "turn", "role", "key", F.col("kind").cast("int"), fault.alias("fault"), F.floor(F.col(INDEX) / PIECE).alias("piece")
    )


def _measure(piece: pd.DataFrame) -> pd.DataFrame:
    """One row for each conversation in a piece: its merged table and its first and last kind of role."""
    piece = piece.sort_values(INDEX)
    sizes = _sizes(piece["talk"])
    code, kind = (piece["kind"] * 4 + piece["fault"]).to_numpy(), piece["kind"].to_numpy()
    ways = Ways(COSTS[code], RANKS[code], sizes)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    wrong = np.append(False, ~_legal(kind[:-1], kind[1:]))
    wrong[starts] = False
    return pd.DataFrame(
        {
            "talk": piece["talk"].to_numpy()[starts],
            "piece": piece["piece"].to_numpy()[starts],
            "costs": list(ways.costs.reshape(-1, 16)),
            "ranks": list(ways.ranks.reshape(-1, 16)),
            "first": kind[starts],
            "last": kind[ends - 1],
            "illegal": np.add.reduceat(wrong.astype(np.int64), starts),
        }
    )


def _legal(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return np.isin(before * 4 + after, [a * 4 + b for a, b in LEGAL])


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states before and after each conversation's pieces; the last piece has its cost and illegal pairs too."""

    def chosen(held: pd.DataFrame) -> pd.DataFrame:
        sizes = _sizes(held["talk"])
        ways = Ways(*(np.stack(held[name]).reshape(-1, 4, 4) for name in ("costs", "ranks")), sizes)
        each, total = np.arange(len(sizes)), ways.costs[:, NONE] + [INSERT * len(steps) for steps in ENDS]
        end = (total * 4 + ways.ranks[:, NONE]).argmin(axis=1)
        before, after = ways.states(np.full(len(sizes), NONE), end)
        last = np.cumsum(sizes) - 1
        met = ~_legal(held["last"].to_numpy()[:-1], held["first"].to_numpy()[1:])
        met[last[:-1]] = False
        illegal = np.add.reduceat(held["illegal"].to_numpy() + np.append(False, met), last - sizes + 1)
        out = pd.DataFrame({"talk": held["talk"].to_numpy(), "piece": held["piece"].to_numpy(), "before": before, "after": after, "ends": False, "cost": 0, "illegal": 0})
        out.loc[last, "ends"], out.loc[last, "cost"], out.loc[last, "illegal"] = True, total[each, end], illegal
        return out

    held = None
    for batch in batches:
        batch = pd.concat([held, batch], ignore_index=True) if held is not None else batch
        if len(batch):
            # The last conversation may go on in the next batch.
            open_ = batch["talk"] == batch["talk"].iloc[-1]
            held = batch[open_].reset_index(drop=True)
            if not open_.all():
                yield chosen(batch[~open_].reset_index(drop=True))
    if held is not None:
        yield chosen(held)


def _edit(piece: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    """All edits of a piece, in order, with the new role and, for messages that stay, what their text is found by."""
    piece = piece.sort_values(INDEX)
    states = states.set_index("talk").loc[piece["talk"].drop_duplicates()]
    sizes = _sizes(piece["talk"])
    code = (piece["kind"] * 4 + piece["fault"]).to_numpy()
    before, after = Ways(COSTS[code], RANKS[code], sizes).states(states["before"].to_numpy(), states["after"].to_numpy())
    ends = np.zeros(len(piece), bool)
    ends[np.cumsum(sizes) - 1] = states["ends"]
    rows = []
    held = zip(piece[INDEX], piece["talk"], piece["role"], piece["key"], code.tolist(), before.tolist(), after.tolist(), ends.tolist(), strict=True)
    for at, talk, role, key, own, start, then, last in held:
        for slot, (letter, new) in enumerate(ARCS[own][start, then][2] + (ENDS[then] if last else [])):
            stays = letter in "KR"
            rows.append((talk, at * 8 + slot, letter, new or role, role if stays else None, key if stays else None))
    return pd.DataFrame(rows, columns=["talk", "place", "edit", "new_role", "role", "key"])


def _tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Audit and digest of each conversation, whose edits arrive in order."""
    talk, letters, digest = None, [], hashlib.sha256()
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            if row.talk != talk:
                if talk is not None:
                    rows.append((talk, "".join(letters), digest.hexdigest()))
                talk, letters, digest, said = row.talk, [], hashlib.sha256(), False
            letters.append(row.edit)
            if row.edit != "D":
                digest.update(f"{chr(10) * said}{row.new_role}:{row.text or ''}".encode())
                said = True
        yield pd.DataFrame(rows, columns=["talk", "audit", "repaired_sha256"])
    if talk is not None:
        yield pd.DataFrame([(talk, "".join(letters), digest.hexdigest())], columns=["talk", "audit", "repaired_sha256"])


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that repair all conversations, and a summary of each.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role
    or text counts as one space.  Messages are taken by turn, null first, then
    by role and text.  A message's first fault counts: blank, duplicate (of an
    earlier one's role and text) or truncated (without an end mark).  Blank and
    duplicate ones must go, truncated ones that stay cost 1.

    Edits have ``talk`` (the conversation), ``place``, ``edit`` (a letter),
    ``new_role`` and ``text``.  Summaries have ``conv_id``, ``gaps`` (missing
    turns), the number of each fault, ``illegal`` (neighbours whose roles don't
    follow each other), ``cost``, ``audit`` and ``repaired_sha256``, the digest
    of the repaired ``role:text`` lines.  A null id is a conversation too.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    space = F.lit(" ")
    rows = messages.select(
        "conv_id", _talk("conv_id").alias("talk"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    faults = _with_faults(rows).checkpoint()
    table = "talk string, piece long, costs array<long>, ranks array<long>, first int, last int, illegal long"
    states = (
        faults.select(INDEX, "talk", "kind", "fault", "piece")
        .groupBy("piece")
        .applyInPandas(_measure, table)
        .repartition("talk")
        .sortWithinPartitions("talk", "piece")
        .mapInPandas(_choose, "talk string, piece long, before int, after int, ends boolean, cost long, illegal long")
        .checkpoint()
    )
    edits = faults.groupBy("piece").cogroup(states.groupBy("piece")).applyInPandas(
        _edit, "talk string, place long, edit string, new_role string, role string, key string"
    )
    texts = rows.groupBy("talk", "role", F.md5("text").alias("key")).agg(F.first("text").alias("text"))
    edits = edits.join(texts, ["talk", "role", "key"], "left").select("talk", "place", "edit", "new_role", "text")

    count = lambda fault: F.count_if(F.col("fault") == fault)
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = faults.groupBy("talk").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"),
    )
    # A digest takes its texts one after the other, so each conversation streams through one task.
    told = edits.repartition("talk").sortWithinPartitions("talk", "place").mapInPandas(_tell, "talk string, audit string, repaired_sha256 string")
    ids = rows.groupBy("talk").agg(F.first("conv_id").alias("conv_id"))
    summary = ids.join(found, "talk").join(states.where("ends").select("talk", "illegal", "cost"), "talk").join(told, "talk")
    return edits, summary.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )
