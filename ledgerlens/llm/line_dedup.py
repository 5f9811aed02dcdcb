"""Removal of repeated passages of consecutive lines.

Every run of three consecutive non-blank lines is a window.  A window that
occurs more than once in the corpus stays at its first occurrence, by document
id and then by position; all later ones are marked, and the lines that marked
windows of a document cover together are removed.  Windows overlap, so a
longer repeated passage goes as a whole, and a single common line that stands
in different surroundings stays.

Everything is DataFrame functions: windows are counted with map-side partial
aggregation, so a passage that a third of all documents share is one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import let
from ledgerlens.llm.expressions import text_key


def _windows(text: Column, size: int) -> Column:
    """Array of (passage digest, first line, last line) for each window of non-blank lines."""

    def over(lines: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(lines) - size)
        return F.when(
            F.size(lines) >= size,
            F.transform(
                first,
                lambda at: F.struct(
                    F.unhex(F.md5(F.concat_ws("\n", F.slice(lines["line"], at + 1, size)))).alias("passage"),
                    lines[at]["at"].alias("start"),
                    lines[at + (size - 1)]["at"].alias("stop"),
                ),
            ),
        )

    numbered = F.transform(F.split(text, "\n"), lambda line, at: F.struct(F.trim(line).alias("line"), at.alias("at")))
    return let(F.filter(numbered, lambda x: x["line"] != ""), over)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3
) -> DataFrame:
    """All rows and columns of ``docs`` with later copies of repeated passages cut from the text.

    Adds ``n_lines`` and ``n_removed`` (lines before, lines cut), replacing
    columns of these names.  Lines are compared without surrounding spaces.
    Null texts stay null with 0 lines; texts of fewer than ``window`` non-blank
    lines stay as they are.  A row without an id counts as the earliest.  Rows
    alike in id and text count as one document, and all keep the same text.
    """
    keyed = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    windows = keyed.select("id", "key", F.inline(_windows(F.col("text"), window)))
    place = F.struct("id", "key", "start")
    repeated = (
        windows.groupBy("passage")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .select("passage", "first")
    )
    covered = (
        windows.join(repeated, "passage")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias("_covered_id"), F.col("key").alias("_covered_key"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("_covered"))
    )
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    text = F.col("_row")[text_col]
    joined = row.join(
        covered,
        F.col("_row")[id_col].eqNullSafe(F.col("_covered_id")) & (text_key(text) == F.col("_covered_key")),
        "left",
    )
    lines = F.split(text, "\n")
    cut = F.array_distinct(F.flatten(F.transform("_covered", lambda x: F.sequence(x["start"], x["stop"]))))

    def without(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), cut)
        return F.array_join(F.transform(kept, lambda at: parts[at]), "\n")

    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(
        *[
            F.when(F.col("_covered").isNull(), text).otherwise(let(lines, without)).alias(c)
            if c == text_col
            else F.col("_row")[c].alias(c)
            for c in names
        ],
        F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("_covered").isNull(), 0).otherwise(F.size(cut)).alias("n_removed"),
    )
