"""The corpus pipeline's stages and its language model.  All texts are made up."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm.language import LanguageField

STAGE = dict(corpus_pipeline.STAGES)
GERMAN, ENGLISH, FRENCH = "der hund und die katze schlafen", "the dog and the cat are asleep", "le chien et le chat dorment bien"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(i, text, lang, None, 0) for i, text in texts], COLUMNS).repartition(3)


def kept(docs):
    return sorted((row["doc_id"] is not None, row["doc_id"]) for row in docs.collect())


def test_expected_moves_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    moves, potentials = rng.random((3, 3)) + 0.1, rng.random((10, 3)) + 0.1
    field, lengths = LanguageField(["a", "b", "c"], np.zeros((0, 3), np.float32), moves), np.array([6, 1, 3])
    want, start = np.zeros((3, 3)), 0
    for size in lengths:
        total, own = 0.0, np.zeros((3, 3))
        for way in product(range(3), repeat=int(size)):
            # The language before a text is as likely any other.
            weight = moves[:, way[0]].sum() * np.prod([potentials[start + i, x] for i, x in enumerate(way)])
            steps = list(zip(way, way[1:]))
            weight *= np.prod([moves[step] for step in steps])
            total += weight
            for step in steps:
                own[step] += weight
        want, start = want + own / total, start + size
    assert np.allclose(field.expected(potentials, lengths)[1], want)


def test_texts_of_known_and_mixed_languages_stay(spark):
    known = [spark.createDataFrame([(100 + i, text, lang, None, 0)] , COLUMNS) for i, (text, lang) in enumerate([(GERMAN, "de"), (ENGLISH, "en"), (FRENCH, "fr")] * 4)]
    docs = documents(spark, [(1, f"{GERMAN}. {ENGLISH}. {FRENCH}"), (2, None), (3, ""), (4, "12 + 7"), (None, GERMAN), (5, ENGLISH), (5, ENGLISH)])
    for own in known:
        docs = docs.union(own)
    got = STAGE["language"](spark, docs, "")
    assert got.columns == docs.columns
    assert [i for i in kept(got) if i < (True, 100)] == [(False, None), (True, 1), (True, 5), (True, 5)]


def test_later_copies_of_passages_go_and_emptied_documents_with_them(spark):
    passage = "a first line\na second line\na third line"
    docs = documents(spark, [(1, f"{passage}\nown"), (2, passage), (3, None), (4, ""), (5, f"start\n{passage}")])
    got = {row["doc_id"]: row for row in STAGE["repeated passages"](spark, docs, "").collect()}
    assert {i: row["text"] for i, row in got.items()} == {1: f"{passage}\nown", 3: None, 4: "", 5: "start"}
    assert got[5]["n_chars"] == 5


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(200))
    docs = documents(spark, [(1, long), (2, f"{long} end"), (3, "other words that stand alone here"), (4, None), (5, None), (None, "without id")])
    assert kept(STAGE["near duplicates"](spark, docs, "")) == [(False, None), (True, 1), (True, 3), (True, 4), (True, 5)]


def test_documents_with_a_question_go(spark, tmp_path):
    question = "If a train leaves the old station at 7 and drives 30 km each hour where is it at 9 that day"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, f"So. {question}? Yes."), (2, f"{GERMAN} {ENGLISH}"), (3, None), (4, ""), (None, GERMAN)])
    assert kept(STAGE["benchmark"](spark, docs, str(tmp_path))) == [(False, None), (True, 2), (True, 3), (True, 4)]


@pytest.mark.parametrize("texts", [[(1, "it's 2 km\n\n é漢🙂"), (2, None), (3, ""), (3, "x" * 70_000)], []])
def test_token_ids_decode_to_their_text(spark, texts):
    got = STAGE["encoding"](spark, documents(spark, texts), "").select("doc_id", "n_tokens", F.length("ids").alias("n"), "exact").collect()
    assert len(got) == len(texts) and all(row["exact"] and row["n"] == 4 * row["n_tokens"] for row in got)
