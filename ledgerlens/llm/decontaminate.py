"""Finding documents that hold benchmark questions, re-parameterised ones included.

Both sides are turned into templates: numbers, the units behind them and names
(capitalised words inside a sentence) become typed placeholders.  Windows of
eight template words are matched by hash: every window of the benchmark against
every fifth window of the documents, so any shared run of twelve words has a
match.  For each match the whole question is laid over the document at that
place.  It counts when enough words agree and the slots are consistent: one
value in the question always stands for one value in the document, and the
other way round.

Names can't be told in a text written in capitals or in lower case throughout.
So windows of the plain words in lower case are matched too, and where more
plain words agree than template words, these decide.

Everything is DataFrame functions.  The benchmark's windows are broadcast when
they are counted and few, so the document windows are matched where they are
made; otherwise both sides are shuffled by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import let
from ledgerlens.llm.expressions import text_key

#: Units of measure that become a placeholder when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec secs min mins h hr hrs "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches "
    "gram grams kilogram kilograms pound pounds liter liters litre litres gallon gallons "
    "dollar dollars euro euros cent cents percent degree degrees"
).split()

#: Placeholders start with a letter that no running text uses.
SLOT = "ǃ"
NAME, NUMBER, UNIT = f"{SLOT}name", f"{SLOT}number", f"{SLOT}unit"

WINDOW, STRIDE = 8, 5
#: The benchmark's windows are broadcast up to this many (16 bytes of key and place each).
BROADCAST_WINDOWS = 1_000_000


def _split_numbers(text: Column) -> Column:
    """Numbers without decimal signs, and parted from the letters behind them."""
    whole = F.regexp_replace(text, r"[.,](?<=\p{N}.)(?=\p{N})", "")
    return F.regexp_replace(whole, r"(\p{N})(?=\p{L})", "$1 ")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def raw_words(text: Column) -> Column:
    """The words of a text as they stand."""
    return _words(_split_numbers(text))


def template_words(text: Column) -> Column:
    """The words of a text in lower case with typed placeholders; word by word beside ``raw_words``."""
    named = F.regexp_replace(_split_numbers(text), r"\p{Lu}(?<=[\p{L}\p{N},;:] .)[\p{L}\p{N}]*", NAME)
    numbered = F.regexp_replace(named, r"\p{N}(?<![\p{L}\p{N}].)\p{N}*", NUMBER)
    return _words(F.lower(F.regexp_replace(numbered, rf"(?<={NUMBER}[ -])(?:{'|'.join(UNITS)})(?!\p{{L}})", UNIT)))


def _windows(words: Column, stride: int) -> Column:
    """Array of (hash, place) for every ``stride``-th window."""
    return F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - WINDOW, F.lit(stride)),
            lambda at: F.struct(F.xxhash64(F.slice(words, at + 1, WINDOW)).alias("window"), at.alias("at")),
        ),
    )


def _plain(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.transform(raw_words(text), F.lower)


def _either(windows: Column, plain: Column) -> Column:
    """Template windows, and the windows of plain words at the same places that differ from them."""
    other = lambda x, i: x["window"] != F.get(windows, i)["window"]
    return F.concat(windows, F.filter(plain, other))


def _telling(words: Column, windows: Column) -> Column:
    """The windows of which at least half are plain words; placeholders alone say little about a question.

    A question needs one for each place at which a document's windows may
    start in it.  Without that, all its windows count.
    """
    plain = lambda w: ~w.startswith(SLOT)
    telling = F.filter(windows, lambda x: F.size(F.filter(F.slice(words, x["at"] + 1, WINDOW), plain)) >= WINDOW // 2)
    starts = lambda found: F.size(F.array_distinct(F.transform(found, lambda x: x["at"] % STRIDE)))
    return let(telling, lambda found: F.when(starts(found) == STRIDE, found).otherwise(windows))


def _laid_over(text: Column, places: Column) -> Column:
    """For each (question, place): how many words agree there, and whether the slots are consistent."""

    def at_place(doc: Column, place: Column) -> Column:
        pairs = F.transform(
            F.arrays_zip(place["template"], place["words"]),
            lambda q, i: F.struct(
                q["template"].alias("template"),
                q["words"].alias("asked"),
                F.get(doc["template"], place["shift"] + i).alias("found"),
                F.get(doc["words"], place["shift"] + i).alias("value"),
            ),
        )

        same = lambda p: F.lower(p["asked"]) == F.lower(p["value"])

        def judged(pairs: Column, agreed: Column) -> Column:
            n_same = F.size(F.filter(pairs, same))
            as_is = n_same > F.size(agreed)
            other_value = F.exists(pairs, lambda p: p["template"].startswith(SLOT) & F.coalesce(~same(p), F.lit(False)))
            slots = F.array_distinct(
                F.transform(
                    F.filter(agreed, lambda p: p["template"].startswith(SLOT)),
                    lambda p: F.struct(F.lower(p["asked"]).alias("asked"), F.lower(p["value"]).alias("value")),
                )
            )
            return F.struct(
                place["item"].alias("item"),
                F.size(place["words"]).alias("n_words"),
                F.greatest(F.size(agreed), n_same).alias("n_agreed"),
                F.when(as_is, other_value).otherwise(F.exists(slots, lambda s: s["asked"] != s["value"])).alias("reworded"),
                (
                    as_is
                    | (F.size(F.array_distinct(slots["asked"])) == F.size(slots))
                    & (F.size(F.array_distinct(slots["value"])) == F.size(slots))
                ).alias("consistent"),
            )

        agreed = lambda pairs: F.filter(pairs, lambda p: p["template"] == p["found"])
        return let(pairs, lambda pairs: let(agreed(pairs), lambda own: judged(pairs, own)))

    both = F.struct(template_words(text).alias("template"), raw_words(text).alias("words"))
    return let(both, lambda doc: F.transform(places, lambda place: at_place(doc, place)))


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 12,
) -> DataFrame:
    """One row per document and benchmark question found in it.

    Columns: ``id_col``, ``item_col``, ``n_words`` (of the question),
    ``n_agreed`` (its template or plain words found in place, ``min_words`` at least)
    and ``reworded`` (some name, number or unit differs).  Questions with the
    same text count as the one with the smallest id.  Null and empty texts,
    and questions of fewer than ``min_words`` words, are never found.  Rows
    without a document id are reported under a null id; repeated rows give one
    result.
    """
    items = (
        benchmark.where(F.col(item_text_col).isNotNull())
        .groupBy(F.col(item_text_col).alias("text"))
        .agg(F.min(item_col).alias("item"))
        .select("item", template_words(F.col("text")).alias("template"), raw_words(F.col("text")).alias("words"))
        .where(F.size("words") >= min_words)
    )
    asked = items.select(
        "item",
        F.inline(
            F.concat(
                let(F.col("template"), lambda words: _telling(words, _windows(words, 1))),
                let(F.transform("words", F.lower), lambda words: _windows(words, 1)),
            )
        ).alias("window", "item_at"),
    ).distinct()
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    places = (
        keyed.select(
            "id",
            text_key(F.col("text")).alias("key"),
            F.inline(
                let(
                    let(template_words(F.col("text")), lambda words: _windows(words, STRIDE)),
                    lambda windows: _either(windows, let(_plain(F.col("text")), lambda words: _windows(words, STRIDE))),
                )
            ),
        )
        .join(asked, "window")
        .select("id", "key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
        .join(items, "item")
        .groupBy("id", "key")
        .agg(F.collect_list(F.struct("item", "shift", "template", "words")).alias("places"))
    )
    suspects = keyed.withColumnRenamed("id", "doc").join(
        places, F.col("doc").eqNullSafe(F.col("id")) & (text_key(F.col("text")) == F.col("key"))
    )
    return (
        suspects.select("doc", F.inline(_laid_over(F.col("text"), F.col("places"))))
        .where(F.col("consistent") & (F.col("n_agreed") >= min_words))
        .groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("n_words").alias("n_words"), F.max("n_agreed").alias("n_agreed"), F.min("reworded").alias("reworded"))
    )
