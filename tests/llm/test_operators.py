"""Corpus operators on small made-up texts, odd rows included, against plain Python.

All texts, languages, toxic words and web pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, language, licenses, near_duplicates, repeats, toxicity, warc
from ledgerlens.llm.components import components
from ledgerlens.llm.decontaminate import find_contaminated
from ledgerlens.llm.line_dedup import remove_repeated_passages
from ledgerlens.llm.near_duplicates import near_duplicates as group_copies
from ledgerlens.llm.neighbours import nearest_neighbours

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(3, 9))) for _ in range(900)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: Columns besides the usual ones, with names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, key string, n_lines int, _row string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "x", "y", 7, "z") for i, text in rows], SCHEMA).repartition(3)


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "one line\ntwo lines\n\n three lines\nfour lines"
    rows = [(1, f"start\n{passage}\nend"), (2, f"{passage}\nown"), (3, "two lines"), (4, None), (5, ""), (6, "a\nb\nc\na\nb\nc"),
            (None, "n"), (7, "\n".join("xyz" * 3)), (8, "same\nlines\nhere"), (8, "same\nlines\nhere")]
    got = remove_repeated_passages(documents(spark, rows))
    assert got.columns[:6] == ["doc_id", "text", "id", "key", "_row", "n_lines"]
    texts = sorted(((r["doc_id"] or 0, r["text"], r["n_removed"]) for r in got.collect()), key=str)
    assert (1, f"start\n{passage}\nend", 0) in texts and (2, "own", 5) in texts and (3, "two lines", 0) in texts
    assert (4, None, 0) in texts and (5, "", 0) in texts and (6, "a\nb\nc", 3) in texts and (0, "n", 0) in texts
    assert (7, "x\ny\nz", 6) in texts and texts.count((8, "same\nlines\nhere", 0)) == 2
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_benchmark_questions_are_found_with_other_values(spark):
    asked = "Yesterday Maria bought 12 apples and gave Peter 5 apples so how many apples were left for Maria at home"
    swapped = asked.replace("Maria", "Olga").replace("Peter", "Ivan").replace("12", "31").replace(" 5 ", " 8 ")
    mixed = asked.replace("for Maria", "for Peter")
    rows = [(1, f"{prose(30, 1)} {asked}. {prose(9, 2)}"), (2, swapped), (3, mixed), (4, prose(60, 3)), (5, None), (6, ""), (2, swapped)]
    items = spark.createDataFrame([(9, asked), (8, asked), (7, None), (6, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["reworded"] for r in find_contaminated(documents(spark, rows), items).collect()}
    assert got == {(1, 8): False, (2, 8): True}
    assert find_contaminated(documents(spark, []), items).count() == 0
    assert find_contaminated(documents(spark, rows), items.limit(0)).count() == 0


def test_benchmark_questions_are_found_in_capitals_and_lower_case(spark):
    # A made-up question with so many names that hardly any eight words are without one.
    asked = "On Monday the friends Anna Berta Carl and David met Emil near Fulda before Greta took Hans to Ilmenau with Jonas"
    rows = [(1, f"{prose(20, 1)} {asked}".upper()), (2, asked.lower()), (3, prose(60, 3).upper()), (4, asked)]
    items = spark.createDataFrame([(9, asked)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_agreed"], r["reworded"]) for r in find_contaminated(documents(spark, rows), items).collect()}
    assert got == dict.fromkeys([1, 2, 4], (len(asked.split()), False))


def test_benchmark_questions_of_names_and_numbers_are_found_with_other_values(spark):
    # Made up for the test; the second text has other names and numbers at the same places.
    asked = "At 7 Anna met Ben and 3 Danes near Ghent on 5 May with 12 Swiss Poles from Riga"
    changed = "At 9 Olga met Ivan and 4 Finns near Turin on 8 June with 15 Greek Czechs from Oslo"
    rows = [(i, f"{prose(10 + i, i)} {changed} {prose(9, 2)}") for i in range(5)] + [(5, prose(60, 3)), (6, asked)]
    items = spark.createDataFrame([(9, asked)], "item_id long, text string")
    got = {r["doc_id"]: r["reworded"] for r in find_contaminated(documents(spark, rows), items).collect()}
    assert got == {**dict.fromkeys(range(5), True), 6: False}


def test_components_reach_over_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_near_duplicates_match_all_pairs(spark):
    rows = [(None, prose(50, 0)), (900, None), (901, ""), (902, "One"), (903, "one"), (904, "two words")]
    for base in range(40):
        words = prose(60, base).split()
        for copy in range(base % 5 + 1):
            own = words[:]
            for _ in range(copy):
                own[RANDOM.randrange(60)] = RANDOM.choice(WORDS)
            rows.append((base * 10 + copy, " ".join(own)))
    hashes = near_duplicates.WordHashes()
    sets = {i: set(near_duplicates.shingle_set(t, 2, hashes).tolist()) for i, t in rows if i is not None}
    want = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    got = {r["doc_id"]: r for r in group_copies(documents(spark, rows), words=2).collect()}
    assert got[None]["component_id"] is None and got[None]["kept"]
    assert {i: got[i]["component_id"] for i in sets} == want
    assert {i: got[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert group_copies(documents(spark, [])).count() == 0


def test_near_duplicates_are_found_among_pages_of_one_site(spark):
    # Made-up pages: 150 words are the same on all 800 of them, 50 are shared by two each but for one word.
    frame, rows = prose(150, 500), []
    for pair in range(400):
        own = prose(50, 2000 + pair).split()
        rows.append((pair, f"{frame} {' '.join(own)}"))
        own[25] = "changed"
        rows.append((pair + 1000, f"{frame} {' '.join(own)}"))
    got = {r["doc_id"]: r["component_id"] for r in group_copies(documents(spark, rows), words=2).collect()}
    assert got == {i: i % 1000 for i, _ in rows}


def test_web_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(1, "http://a.example/ x", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", long + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.write_archives(pages, str(tmp_path / "all"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert len(got) == 7 and all(r["problem"] is None for r in got.values())
    assert (got[2]["record_type"], got[2]["refers_to"], got[2]["payload"]) == ("revisit", 1, None)
    for page, _, html in rows:
        assert got[page]["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
        if page != 2:
            assert got[page]["record_type"] == "response" and bytes(got[page]["payload"]) == (html or "").encode()


def test_damaged_records_are_reported():
    good = warc._record("response", 1, "u", "d", b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nhi")
    assert warc.parse_record(good)[4:] == (b"hi", "d", None)
    assert warc.parse_record(good[:-1])[-1] == "the length is wrong"
    assert warc.parse_record(good.replace(b"WARC-Date", b"WARC-Data"))[-1] == "header fields are missing"
    archive = warc._compressor(b"").compress(good)
    assert [row[-1] for row in warc.read_archive(archive + archive[:-9])][0] is None
    assert [row[-1] for row in warc.read_archive(archive + archive[:-9])][1] is not None


def test_word_languages_are_exact_marginals():
    texts = ["der hund und die katze"] * 20 + ["the dog and the cat"] * 20
    field = language.fit(texts, ["de"] * 20 + ["en"] * 20)
    found = language.label_texts(field, ["the dog und die katze", None, "", "12 !", "the cat"], runs=True)
    assert [run for run in found[0][2]] == [("en", 2), ("de", 3)]
    assert [x[:2] for x in found[1:4]] == [("und", 0.0)] * 3 and found[4][0] == "en"
    potentials = np.random.default_rng(1).random((150, 2)) + 0.1
    got = field.posteriors(potentials, np.array([3, 147]))
    ahead, behind = np.zeros((147, 2)), np.ones((147, 2))
    state = np.ones(2) / 2
    for t in range(147):
        state = (state @ field.moves) * potentials[3 + t]
        ahead[t] = state = state / state.sum()
    for t in range(145, -1, -1):
        behind[t] = field.moves @ (potentials[4 + t] * behind[t + 1])
        behind[t] /= behind[t].sum()
    want = ahead * behind
    assert np.allclose(got[3:], want / want.sum(axis=1, keepdims=True))


def test_tokens_equal_those_of_the_library(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "   ", "aaaa" * 200, "it's 2.5 km\x1c\x85\n\n b", "漢字 🙂🙂", "=-" * 300, "<|endoftext|>", prose(300, 5)]
    docs = documents(spark, list(enumerate(texts)))
    got = docs.select("doc_id", byte_bpe.encoder(ranks)("text").alias("ids")).withColumn("back", byte_bpe.decoder(ranks)("ids"))
    for row in got.collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["back"]) == text.encode()


@pytest.mark.parametrize("common", [repeats.COMMON, 2])
def test_long_repeated_strings_go_everywhere(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    passages = [prose(60, 70 + i) for i in range(3)]
    rows = [(i, prose(20, i) + passages[i % 3] + prose(i, i + 50)) for i in range(9)]
    rows += [(20, None), (21, ""), (22, "ab" * 300), (23, "é" * 99), (24, prose(80, 99)), (24, prose(80, 99)), (None, prose(50, 98))]
    texts = [(text or "").encode() for _, text in rows]
    size = repeats.LENGTH
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for (i, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            gone[at : at + size] |= seen[text[at : at + size]] > 1
        want[i, len(text), int(gone.sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    got = repeats.remove_repeats(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got) == want
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("common", [repeats.COMMON, 2])
def test_a_phrase_said_over_and_over_is_settled_in_its_text(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    said = "so it is. " * 400
    sizes = (4000, 3000, repeats.LENGTH, repeats.LENGTH - 1)
    texts = [prose(40, 400 + i) + str(i) + said[:size] + str(i + 4) + prose(40, 500 + i) for i, size in enumerate(sizes)]
    places = pd.concat(repeats._find_anchors(iter([pd.DataFrame({"id": [0], "key": [0], "text": texts[:1]})])))
    assert len(places) < 60
    got = repeats.remove_repeats(documents(spark, list(enumerate(texts)))).collect()
    left = [text.replace(said[:size], "") for text, size in zip(texts[:3], sizes[:3], strict=True)] + texts[3:]
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in got} == dict(enumerate(left))


def test_short_texts_that_hold_an_anchor_twice_are_no_copies_of_themselves(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 2)
    gram = min((prose(9, i).encode()[: repeats.GRAM] for i in range(3000)), key=lambda x: repeats._hash_grams(np.frombuffer(x, np.uint8))[0])
    own = [prose(60, 300 + i) for i in range(4)]
    rows = [(i, text[:50] + gram.decode() + text[50:120] + gram.decode() + text[120:180]) for i, text in enumerate(own)]
    assert all(repeats.LENGTH <= len(text) < 250 for _, text in rows)
    got = repeats.remove_repeats(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"]).decode()) for r in got} == {i: (0, text) for i, text in rows}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0]), (None, [1.0] * 8), rows[3]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        want = np.lexsort((np.arange(400), -score))[:5].tolist()
        found = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == query)
        assert [rank for rank, _ in found] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in found} & set(want))
    assert hits >= 0.9 * 40
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_among_thousands_of_lists(spark, tmp_path):
    vectors = np.random.default_rng(6).standard_normal((200_000, 64), dtype=np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pd.DataFrame({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}).to_parquet(tmp_path / "vectors.parquet")
    table = spark.read.parquet(str(tmp_path / "vectors.parquet")).repartition(16)
    asked = np.arange(0, len(vectors), 1000)
    score = vectors[asked] @ vectors.T
    score[np.arange(len(asked)), asked] = -2
    want = {(int(q), int(i)) for q, own in zip(asked, np.argpartition(-score, 5, axis=1)[:, :5]) for i in own}
    got = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, F.col("vec_id") % 1000 == 0).collect()}
    recall = len(got & want) / len(want)
    assert recall >= 0.9, recall


def test_toxicity_is_learned_from_texts_and_found_in_sentences():
    texts, labels = [], []
    for i in range(300):
        toxic = i % 4 == 0
        sentences = [prose(8, 1000 + i * 5 + j) for j in range(4)]
        if toxic:
            sentences[i % 3] += " zork" + "abc"[i % 3]
        texts.append(". ".join(sentences) + ".")
        labels.append(int(toxic))
    model = toxicity.fit(texts[:240], labels[:240])
    found = toxicity.score_texts(model, texts[240:] + ["", None])
    assert np.mean([(score >= 0.5) == bool(y) for (score, _), y in zip(found, labels[240:])]) > 0.95
    first, n_words, _ = found[0][1][0]
    assert any("zork" in word for word in texts[240].split()[first : first + n_words])
    assert all(0 <= score < 0.5 for score, _ in found[-2:])
    assert toxicity.score_texts(toxicity.fit([], []), ["any"])[0][0] < 0.5


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_license_blocks_match_all_pairs(spark, threshold):
    pool = "licensed under the apache license version cc by public domain work all rights reserved".split()
    texts = ["\n".join(" ".join(RANDOM.choices(pool, k=RANDOM.randint(0, 9))) for _ in range(5)) for _ in range(60)]
    texts += [None, "", "All\nRIGHTS, reserved!", "General Public\tLicense"]
    docs = documents(spark, list(enumerate(texts)))
    scan = licenses.scanner(licenses.word_order(docs, "text", licenses.TEMPLATES), threshold=threshold)
    for row in docs.select("doc_id", scan("text").alias("x")).collect():
        blocks = licenses.block_words(texts[row["doc_id"]])
        words = [word for block in blocks for word in block]
        sets = {label: set(sum(licenses.block_words(text), [])) for label, text in licenses.TEMPLATES.items()}
        must = {label: set(licenses.TELLING.get(label, "").encode().split()) for label in sets}
        want = {(label, i) for label, own in sets.items() for i, block in enumerate(blocks) if len(own & set(block)) >= threshold * len(own) - 1e-9 and must[label] <= set(block)}
        assert {(b["label"], b["line"]) for b in row["x"]["blocks"]} == want
        phrases = {(label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.encode().split()}
        assert {(p["label"], p["word"]) for p in row["x"]["places"]} == phrases and row["x"]["n_words"] == len(words)


def test_wrapped_license_notices_are_found(spark):
    texts = {
        "bsd": "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "gpl-notice": "you can redistribute it and/or modify\n\nit under the terms of the GNU General Public License as published",
        "mit": "Released\nunder\nthe\nMIT\nLicense",
    }
    docs = documents(spark, [*enumerate(texts.values()), (8, "Released under"), (9, "the MIT License"), (10, None)])
    scan = licenses.scanner(licenses.word_order(docs, "text", licenses.TEMPLATES))
    got = {r["doc_id"]: {x["label"] for x in r["x"]["runs"]} for r in docs.select("doc_id", scan("text").alias("x")).collect()}
    assert got == {i: {label} for i, label in enumerate(texts)} | {8: set(), 9: set(), 10: set()}


def test_similar_licenses_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": set(),
        "Licensed under CC BY-NC 4.0": {"cc-by-nc"},
        "Creative Commons Attribution 4.0 International License": set(),
        "licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        "Released under the BSD License": set(),
        "under the terms of the GNU Lesser General Public License": {"lgpl"},
    }
    docs = documents(spark, list(enumerate(texts)))
    scan = licenses.scanner(licenses.word_order(docs, "text", licenses.TEMPLATES))
    got = {r["doc_id"]: {x["label"] for x in r["x"]["runs"]} for r in docs.select("doc_id", scan("text").alias("x")).collect()}
    assert got == dict(enumerate(texts.values()))


def test_a_search_on_a_centroid_finds_enough(spark):
    rng = np.random.default_rng(8)
    # Tight groups of three far apart: the nearest list alone holds too few.
    centers = rng.normal(size=(400, 16))
    vectors = np.repeat(centers, 3, axis=0)
    vectors[1::3] += 1e-4
    vectors[2::3] -= 1e-4
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 3 == 0).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n"))
    counts = found.collect()
    assert len(counts) == 400 and {row["n"] for row in counts} == {5}
