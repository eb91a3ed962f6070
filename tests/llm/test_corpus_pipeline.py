"""Stages of the corpus pipeline on rows with missing and repeated ids."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_with_missing_and_repeated_ids(spark):
    # All texts are made up for the test.
    rows = [(1, "one text of some words"), (1, "one text of some words"), (1, "quite another text, much longer than that one"),
            (None, "nobody gave this text an id"), (None, "nor did anybody number this line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[1:]))
    got = corpus_pipeline.packed(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "1", "None", "None"]
    assert all(len(r.token_ids) == r.n_tokens for r in got)
    assert len({tuple(r.token_ids) for r in got}) == 4 and len({(r.batch_id, r.slot) for r in got}) == 5


ENGLISH = ["the cat sat on the mat and looked at the dog", "a dog and a cat walked to the house on the hill", "the house on the hill is old and the door is red"]


def test_documents_in_no_known_language_go(spark):
    # All texts are made up for the test.
    known = [(i, text, "en") for i, text in enumerate(ENGLISH * 3)]
    own = [(20, "the red dog sat on the old mat", None), (21, "Кошка сидела на старом ковре", None), (22, "12 ½ --", None), (23, None, None)]
    docs = spark.createDataFrame([*known, *own], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(9), 20}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 13


def test_toxic_documents_go_and_repeated_lines_are_dropped(spark):
    folder = spark.conf.get("spark.checkpoint.dir") + "/corpus_stages"
    # A made-up insult marks the toxic texts.
    docs = spark.createDataFrame([(i, ENGLISH[i % 3] + (" you zorgface" if i % 4 == 0 else "")) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.not_toxic(spark, docs, folder).collect()}
    assert kept == {i for i in range(80) if i % 4}
    shared = "a line that several documents have in common"
    docs = spark.createDataFrame([(i, f"own text {i}\n{shared}", -1) for i in range(4)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()}
    assert got == {**{i: (f"own text {i}", 10) for i in range(3)}, 3: (f"own text 3\n{shared}", 11 + len(shared))}


def test_all_stages(spark, data_root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id for r in rows} < set(docs) and len({r.doc_id for r in rows}) > 0.6 * len(docs)
    assert all(len(r.token_ids) == r.n_tokens <= r.padded_to for r in rows)
    assert len({(r.batch_id, r.slot) for r in rows}) == len(rows)


def test_long_documents_are_cut_in_order(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "CONTEXT", 7)
    docs = spark.createDataFrame([(1, "one two three " * 20), (2, ""), (3, None)], "doc_id long, text string")
    rows = corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "part").collect()
    monkeypatch.undo()
    whole = {r.doc_id: r.token_ids for r in corpus_pipeline.packed(spark, docs, "").collect()}
    for doc_id, ids in whole.items():
        own = [r.token_ids for r in rows if r.doc_id == doc_id]
        assert [x for part in own for x in part] == ids and {len(part) for part in own[:-1]} <= {7}
