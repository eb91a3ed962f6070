"""Operators on documents against brute force, libraries and held-out labels."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from roadlens.llm import language_id, line_dedup, packing, sentencepiece_codec, simhash, toxicity
from roadlens.llm.tables import held_out, table
from tests.llm.odd_rows import TEXTS, components, documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def proto(rule=None, trim=False):
    """The model, with the character map of a public normalisation rule."""
    from sentencepiece import SentencePieceNormalizer
    from sentencepiece import sentencepiece_model_pb2 as pb

    with open(MODEL, "rb") as f:
        model = pb.ModelProto.FromString(f.read())
    if rule:
        other = pb.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = trim
    return model.SerializeToString()


@pytest.mark.parametrize("rule,trim", [(None, False), ("nmt_nfkc", True), ("nfkc_cf", True), ("nfkc_cf", False)])
def test_codec_equals_the_library(rule, trim):
    data = proto(rule, trim)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=data), sentencepiece_codec.Codec(data)
    draw = random.Random(1)
    texts = [t or "" for t in TEXTS] + ["a▁ b ▁", "ﬁ Ａ㍿", "<s> </s> <0x0A>", "a" * 3000] + [
        "".join(draw.choice(" ▁\n\tabcthe12éß日🎉.,") for _ in range(draw.randrange(40))) for _ in range(400)
    ]
    for text in texts:
        ids, offsets = own.encode(text.encode())
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids.tolist()) == library.decode(ids.tolist()), text
        assert (offsets[1:] >= offsets[:-1]).all() and offsets[-1] <= len(text.encode())
    for _ in range(300):  # any ids at all, bytes that form no character included
        ids = [draw.choice([draw.randrange(3, 259), draw.randrange(32_000), draw.randrange(3)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids), ids


def test_counts_equal_the_encoding(spark, data_root):
    codec = sentencepiece_codec.load_codec(spark, f"file://{MODEL}")
    for docs in (documents(spark), table(spark, f"{data_root}/sf0.001", "documents")):
        counts = docs.select("doc_id", sentencepiece_codec.token_counts(spark, F.col("text"), f"file://{MODEL}").alias("n"))
        want = sentencepiece_codec.encode_texts(docs, codec, ("n_tokens",))
        assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))


def test_spans_cover_the_source(spark):
    codec = sentencepiece_codec.load_codec(spark, f"file://{MODEL}")
    for row in sentencepiece_codec.encode_texts(documents(spark), codec).collect():
        raw = (TEXTS[row.doc_id] or "").encode()
        spans = list(zip(row.token_starts, row.token_ends))
        assert b"".join(raw[a:b] for a, b in spans) == raw


def test_simhash_groups(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark)).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    assert {i: r.fingerprint for i, r in got.items()} == prints
    near = components(list(prints), lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == near


def test_similar_pairs_finds_every_pair(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for value in list(prints):  # neighbours at one to four bits
        for bits in range(1, 5):
            prints.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [(p - 2**64 if p >> 63 else p) for p in prints]
    nodes = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "fingerprint long, node long")
    for limit in (0, 1, 3, 4):
        got = sorted(tuple(sorted((r.src, r.dst))) for r in simhash.similar_pairs(nodes, limit).distinct().collect())
        want = [(i, j) for j, b in enumerate(signed) for i, a in enumerate(signed[:j]) if ((a ^ b) & (2**64 - 1)).bit_count() <= limit]
        assert sorted(set(got)) == sorted(want)


def test_repeated_lines(spark):
    docs = documents(spark)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_dropped"]
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[10].text == "first own line" and rows[11].text == "second" and rows[12].text == TEXTS[12]
    assert (rows[0].text, rows[0].n_lines, rows[0].n_dropped) == ("", 1, 0)
    assert rows[16].text == TEXTS[16] and rows[16].n_lines == 2 and rows[5].key == "x"


def test_repeated_rows_are_one_document(spark):
    line, other = "a line that two documents share", "a line that three documents share"
    rows = [(1, line), (1, line), (2, line), (3, other), (4, other), (None, other)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in got.collect()} == {(1, line), (2, line), (3, ""), (4, other), (None, "")}
    assert got.count() == len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_line_dedup_matches_sql(spark, data_root, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/{folder}/documents.parquet')")
    want = sorted(con.execute(line_dedup.LINE_DEDUP_SQL).fetchall())
    assert sorted(map(tuple, line_dedup.line_dedup_query(spark, f"{data_root}/{folder}").collect())) == want


def test_language_of_held_out_documents(spark, data_root):
    found = language_id.language_id_query(spark, f"{data_root}/sf0.01").join(table(spark, f"{data_root}/sf0.01", "documents"), "doc_id")
    share = found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert share > 0.97


def test_language_of_odd_documents(spark):
    model = language_id.train_language_model(documents(spark))
    for text in (None, "", " ", "12345 67890"):
        assert model.predict(text) == ("und", 0.0, None)
    assert model.predict("one two")[0] == "en"
    assert {model.predict(text)[0] for text in ("12 ½", "² ① Ⅷ", "_ ٣", "\u0301")} == {"und"}
    assert language_id.LanguageModel({}, 4).predict("one") == ("und", 0.0, None)


def test_code_length_is_a_probability():
    model = language_id.LanguageModel({"x": {b"a": 3, b"b": 1, b"aa": 2, b"ab": 1}}, 1)
    seen = sum(2 ** -model.code_length(0, bytes([97, byte])) for byte in range(256))
    assert 0.5 < seen <= 1.0 + 1e-9


def test_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lexicon = toxicity.Lexicon({toxicity.fold(w).strip(): 7.0 for w in ("idiot", "trash")})
    clean = lexicon.score("a calm sentence")
    for disguised in ("You IDI0T", "an 1d1ot!", "ïdiot", "іdiоt", "id\u200biot"):
        assert lexicon.score(disguised) > clean
    assert lexicon.features("the trash can")[0] == 0 and lexicon.score(None) == lexicon.score("")
    scored = toxicity.toxicity_query(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert all(r.predicted == 0 for r in scored if r.toxic == 0)
    assert sum(r.predicted for r in scored if r.toxic == 1) >= 0.5 * sum(r.toxic for r in scored)


def test_bucket_bounds_pad_least():
    import itertools

    import numpy as np

    lengths, counts = np.array([1, 2, 5, 6, 9, 12]), np.array([4, 1, 7, 2, 3, 1])
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    for k in range(1, 8):
        best = min(padded((*some, 12)) for some in itertools.combinations(lengths[:-1], min(k, 6) - 1))
        found = packing.bucket_bounds(lengths, counts, k)
        assert len(found) <= k and padded(found) == best


def test_packing(spark):
    lengths = [None, -1, 0, 1, 5, 5, 5, 7, 30, 31, 64, 200]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, n_tokens long")
    got = packing.pack(rows, context=32, token_budget=64, buckets=3).collect()
    assert {i: sum(r.n_tokens for r in got if r.doc_id == i) for i in range(12)} == {i: max(0, n or 0) for i, n in enumerate(lengths)}
    batches = {}
    for r in got:
        assert r.n_tokens <= r.padded_to <= 32
        batches.setdefault(r.batch_id, []).append(r)
    assert sorted(batches) == list(range(len(batches)))
    for members in batches.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert len({r.padded_to for r in members}) == 1 and sum(r.padded_to for r in members) <= 64
    assert packing.pack(rows.limit(0)).count() == 0


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    codec = sentencepiece_codec.load_codec(spark, f"file://{MODEL}")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert sentencepiece_codec.encode_texts(docs, codec).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert language_id.train_language_model(docs).languages == []
    assert toxicity.train_lexicon(docs, labels).weights == {}
    assert docs.select(held_out()).count() == 0
