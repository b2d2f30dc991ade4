"""Operators on document texts, against brute force, exact round trips or held-out labels, with odd rows.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest

from draftlens.llm import near_duplicates as nd
from draftlens.llm import quality
from draftlens.llm.decontamination import benchmark_passages, decontaminate, words_of
from draftlens.llm.language import fit_languages, identify_language
from draftlens.llm.packing import byte_pair_encoder, packed_documents, plan
from draftlens.llm.quality import fit_quality, score_quality
from draftlens.llm.words import split_words

DOCS = "doc_id long, text string, lang string, bands int"


def _words(rnd, n, letters="abcdefgh"):
    return [rnd.choice(letters) + rnd.choice(letters) + rnd.choice(letters) for _ in range(n)]


def _family(rnd, copies):
    """A text and edited copies of it, whose edits differ more from each other than from the text."""
    text = _words(rnd, 150)
    out = [text]
    for _ in range(copies):
        copy = list(text)
        for _ in range(rnd.randrange(1, 5)):
            copy[rnd.randrange(len(copy))] = "edit" + str(rnd.random())
        out.append(copy)
    return [" ".join(x) for x in out]


def _components(sets, percent):
    ids = sorted(sets)
    least = {i: i for i in ids}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


@pytest.mark.parametrize("block_rows", [1500, 7])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nd, "BLOCK_ROWS", block_rows)
    rnd = random.Random(5)
    texts = _family(rnd, 60) + [" ".join(_words(rnd, 40)) for _ in range(20)] + ["Same  Words here", "same words\nHERE", "one", "one", "", " \t", None]
    rnd.shuffle(texts)
    rows = [(k + 1, t, "xx", 0) for k, t in enumerate(texts)]
    sets = {}
    for k, text, _, _ in rows:
        w = split_words((text or "").encode())
        sets[k] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    want = _components(sets, 85)
    found = nd.near_duplicates(spark.createDataFrame(rows, DOCS), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in sets}


def test_near_duplicates_of_odd_tables(spark):
    assert nd.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d e f", "", 0), (2, "a b c d e f", "", 0), (2, "a b c d e f", "", 0), (2, "x y", "", 0)]
    found = nd.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in found) == [(0, 2, False)] + [(2, 2, True)] * 3


def test_benchmark_passages_match_brute_force(spark):
    rnd = random.Random(3)
    items = [(k, " ".join(_words(rnd, n, "abc"))) for k, n in enumerate([25, 12, 10, 4, 1])] + [(9, None), (8, "..."), (10, "É a-b")]
    texts = [" ".join(_words(rnd, 300, "abc")) + " " + rnd.choice(items[:5])[1].upper() + "! tail" for _ in range(30)] + [None, "", "É, A b"]
    windows = {}
    for k, text in items:
        w = words_of((text or "").encode())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(k))
    docs = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in benchmark_passages(docs, bench).collect():
        w, hit, named = words_of((texts[row["doc_id"]] or "").encode()), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= names
        assert row["n_words"] == len(w) and row["items"] == sorted(named)
        assert {k for s in row["spans"] for k in range(s["start"], s["start"] + s["length"])} == hit
    clean = {r["doc_id"] for r in decontaminate(docs, bench).collect()}
    assert clean == {r["doc_id"] for r in benchmark_passages(docs, bench).collect() if not r["spans"]}
    assert benchmark_passages(docs, bench.limit(0)).where("size(spans) > 0").count() == 0


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(4)
    rows = [(k, " ".join(_words(rnd, rnd.choice([1, 5, 40, 400]))), "", 0) for k in range(60)] + [(60, None, "", 0), (60, "", "", 0), (None, "x", "", 0)]
    found = packed_documents(spark.createDataFrame(rows, DOCS), path, 64).toPandas()
    ids = {}
    for r in found.sort_values("piece").itertuples():
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 64)
        if r.doc_id == r.doc_id and r.doc_id < 60:
            ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(ids[k] == byte_pair_encoder(path).encode(t) + [0] for k, t, _, _ in rows[:60])
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
    assert found.groupby("sequence_id").length.sum().max() <= 64
    assert found.sequence_id.nunique() <= found.length.sum() / 64 + 2


def test_very_long_runs_of_blanks_are_packed(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    found = packed_documents(spark.createDataFrame([(1, text, "", 0)], DOCS), path).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(r["ids"] for r in found), "<u4").tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [0]
    assert packed_documents(spark.createDataFrame([], DOCS), path).count() == 0


def test_encoder_agrees_with_the_tokenizers_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, rnd = Tokenizer.from_file(path), random.Random(6)
    texts = ["".join(rnd.choice("aB 1\n\t'sé日😀 ​|<>") for _ in range(30)) for _ in range(500)] + ["a<|endoftext|>b"]
    assert all(plain.encode(t, add_special_tokens=False).ids == byte_pair_encoder(path).encode(t, allowed_special="all") for t in texts)


def test_plan_places_every_count():
    counts = {10: 1, 7: 5, 5: 3, 3: 40, 1: 2}
    placed = plan(counts, 10)
    assert {n: sum(s[2] for s in placed if s[0] == n) for n in counts} == counts


def test_language_and_quality_of_unseen_texts(spark):
    rnd = random.Random(7)
    good = {"aa": "abcdefg", "bb": "mnopqrs"}
    rows = [(k, " ".join(_words(rnd, 60, good[lang])) + ("!!! $$$ " * 30 if k % 4 == 0 else "."), lang, 0)
            for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    odd = [(1000, None, None, 0), (1001, "12 34", None, 0), (1002, "", "aa", 0)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 != 0), 0) for k in range(200)], "doc_id long, quality int, toxic int")
    seen = docs.where("doc_id < 100")
    found = {r["doc_id"]: r for r in identify_language(docs, fit_languages(seen)).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _ in rows[100:])
    assert [found[k]["lang_pred"] for k in (1000, 1001, 1002)] == ["und"] * 3
    scores = {r["doc_id"]: r["quality_score"] for r in score_quality(docs, fit_quality(seen, labels)).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 != 0) for k in range(100, 200))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 203
    assert fit_quality(seen, labels.limit(0)).probabilities(np.zeros((1, 30)))[0].tolist() == [0.5, 0.5]
    assert identify_language(docs, fit_languages(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_labels_of_absent_documents_use_up_no_training_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 40)
    rnd = random.Random(8)
    docs = spark.createDataFrame([(k, " ".join(_words(rnd, 60)) + "!!! $$$ " * 30 * (k % 2), "", 0) for k in range(40)], DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(4000)], "doc_id long, quality int")
    fitted = []
    monkeypatch.setattr(quality, "fit_boosted_trees", lambda rows, *_, **__: fitted.append(len(rows)))
    fit_quality(docs, labels)
    assert fitted == [40]
