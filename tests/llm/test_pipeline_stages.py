"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

import random

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string"


def _text(rnd, letters, words=60):
    return " ".join("".join(rnd.choices(letters, k=4)) for _ in range(words))


def _ids(docs):
    return sorted(r["doc_id"] for r in docs.collect())


def test_documents_stay_where_nothing_could_be_learned(spark, tmp_out):
    rnd = random.Random(1)
    docs = spark.createDataFrame([(k, _text(rnd, "abcdefg"), None) for k in range(20)] + [(20, None, None), (21, "12 34", None)], DOCS)
    assert _ids(pipeline.known_language(spark, docs, tmp_out)) == list(range(20))
    for name, labels in {"none": [], "others": [(99, 1), (98, 0)], "null": [(1, None)], "one class": [(k, 0) for k in range(20)]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_out}/{name}/labels.parquet")
        assert _ids(pipeline.good_quality(spark, docs, f"{tmp_out}/{name}")) == list(range(22))


def test_texts_in_languages_not_learned_are_dropped(spark, tmp_out):
    rnd = random.Random(2)
    rows = [(k, _text(rnd, ("abcd", "mnop")[k % 2]), ("aa", "bb")[k % 2]) for k in range(60)]
    rows += [(100 + k, _text(rnd, "бвгджзклмн"), None) for k in range(20)] + [(200, "я", None), (201, _text(rnd, "abcd"), None), (202, "дважды два", None)]
    left = _ids(pipeline.known_language(spark, spark.createDataFrame(rows, DOCS), tmp_out))
    assert [k for k in left if not 100 <= k < 200] == [*range(60), 200, 201]  # one letter says nothing about the language
    assert len([k for k in left if 100 <= k < 200]) <= 2  # false positives of the filter


def test_one_of_each_keeps_all_columns(spark, tmp_out):
    rnd = random.Random(3)
    texts = [_text(rnd, "abcdefg") for _ in range(3)]
    rows = [(1, texts[0], "a"), (2, texts[0] + " end", "b"), (3, texts[1], "c"), (4, None, "d"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").selectExpr("*", "1 as row", "2 as doc")
    for table, want in ((docs, [(1, "a"), (3, "c"), (4, "d"), (5, "e")]), (docs.union(docs.where("doc_id = 5")), [(1, "a"), (3, "c"), (4, "d"), (5, "e"), (5, "e")])):
        left = pipeline.one_of_each(spark, table, tmp_out)
        assert left.columns == docs.columns and sorted((r["doc_id"], r["_row"]) for r in left.collect()) == want


def test_whole_pipeline(spark, tmp_out):
    rnd = random.Random(4)
    clean = [_text(rnd, ("abcdefg", "mnopqrs")[k % 2], 80) for k in range(80)]
    rows = [(k, text + ("!!! $$$ " * 30 if k % 4 == 0 else "."), ("aa", "bb")[k % 2]) for k, text in enumerate(clean)]
    item = clean[1].split()[5:20]
    rows += [(100, clean[3] + ".", "bb"), (101, clean[5][:200] + " " + " ".join(item) + " " + clean[7][200:], "bb"), (102, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_out}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    packed = pipeline.run(spark, tmp_out).collect()
    assert {r["doc_id"] for r in packed} == {k for k in range(80) if k % 4} - {1}
    none = f"{tmp_out}/none"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_out}/{name}.parquet").limit(0).write.parquet(f"{none}/{name}.parquet")
    assert pipeline.run(spark, none).count() == 0
