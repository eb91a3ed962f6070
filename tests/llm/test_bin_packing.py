"""Packed sequences: tokens against the tokenizer, and bounds against all packings."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import bin_packing
from roadlens.llm.remembered import Remembered
from tests.llm.odd_rows import TEXTS, documents

# Made-up texts with signs that tokenizers treat in their own way.
ODD = ["A b c\x1cd\x0be", "<|endoftext|> a<|startoftext|>b <|other", "ΌΣΟΣ Σ ÅÅ é İI ½²Ⅷ", "it's We'Re 's'll", "x" * 9000, "12 345,6 –—!?",
       "word, WORD. Wörd;;; straße» ÀÉÿ' don't! µm² ªb o\u0308 a\x00b \u2028x"]


def plain_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return [[*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def check_packing(rows, capacity):
    """Sequences have no gaps, no overlaps and no more than ``capacity`` tokens."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_tokens_and_packing_of_documents(spark):
    texts = [*TEXTS, *ODD]
    extra = spark.createDataFrame([(len(TEXTS) + i, text, None, "x", 1, "y") for i, text in enumerate(ODD)], documents(spark).schema)
    table = documents(spark).union(extra).withColumn("offset", F.lit("old")).withColumn("row", F.lit(1))
    pieces = bin_packing.token_pieces(table, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    packed = bin_packing.pack_pieces(pieces).cache()
    rows = packed.orderBy("doc_id", "piece").collect()
    assert check_packing(rows, 4096) >= rows[0].fewest
    for doc_id, ids in enumerate(plain_ids(texts)):
        own = [r for r in rows if r.doc_id == doc_id]
        assert [(r.piece, r.start, r.length) for r in own] == [(n, s, min(4096, len(ids) - s)) for n, s in enumerate(range(0, len(ids), 4096))]
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == ids
    sequences = {r.sequence_id: r.token_ids for r in bin_packing.training_sequences(packed).collect()}
    for r in rows:
        assert sequences[r.sequence_id][4 * r.offset :][: 4 * r.length] == r.token_ids
    assert bin_packing.pack_pieces(pieces.limit(0)).count() == 0


def test_query(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.001"
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{folder}/documents.parquet')").fetchall())
    rows = bin_packing.bin_packing_query(spark, folder).collect()
    want = {(i, n): zlib.crc32(np.array(ids[n * 4096 : (n + 1) * 4096], "<u4").tobytes())
            for i, ids in zip(texts, plain_ids(texts.values())) for n in range(-(-len(ids) // 4096))}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in rows} == want and len(rows) == len(want)
    assert check_packing(rows, 4096) <= rows[0].fewest + 1


# Pieces of 30 to 44 fit in threes only if they are short, which the bound cannot tell.
@pytest.mark.parametrize("low, high, over", [(1, 60, 1.01), (30, 45, 1.2), (34, 67, 1.05), (0, 101, 1.05)])
def test_exchanges_lose_no_piece_and_save_sequences(spark, monkeypatch, low, high, over):
    monkeypatch.setattr(bin_packing, "TOGETHER", 50)
    lengths = np.random.default_rng(high).integers(low, high, 3000)
    table = spark.createDataFrame([(7, int(n)) for n in lengths], "doc_id long, length long").repartition(5)
    once = check_packing(bin_packing.pack_pieces(table, capacity=100, exchanges=0).collect(), 100)
    rows = bin_packing.pack_pieces(table, capacity=100).collect()
    many = check_packing(rows, 100)
    assert sorted(r.length for r in rows) == sorted(lengths.tolist())
    assert rows[0].fewest <= many <= min(once, over * rows[0].fewest)


def test_odd_lengths(spark):
    table = spark.createDataFrame([(1, None), (2, -5), (3, 0), (4, 10), (5, 500), (5, 500)], "doc_id long, length int")
    rows = bin_packing.pack_pieces(table, capacity=10).collect()
    assert len(rows) == 6 and len({r.sequence_id for r in rows if (r.length or 0) > 0}) == 3


def fewest_by_trial(lengths, capacity):
    """The smallest number of bins, by trying all ways to divide the pieces."""
    for bins in itertools.count(1):
        states = {(0,) * bins}
        for n in lengths:
            states = {tuple(sorted((*s[:i], s[i] + n, *s[i + 1 :]))) for s in states for i in range(bins) if s[i] + n <= capacity}
        if states:
            return bins


def test_bound_never_exceeds_the_best_packing():
    draw, met = np.random.default_rng(4), 0
    for _ in range(150):
        lengths = draw.integers(1, 13, draw.integers(1, 9))
        bound, best = bin_packing.fewest_bins(np.bincount(lengths, minlength=13)), fewest_by_trial(lengths.tolist(), 12)
        assert bound <= best <= len(set(bin_packing.best_fit_decreasing(lengths, 12)[0].tolist()))
        met += bound == best
    assert met > 120


def test_frequent_words_stay_remembered():
    asked = []
    table = Remembered(lambda keys: asked.extend(keys) or [key * 2 for key in keys], limit=10)
    for i in range(200):
        assert table.values(["often", f"rare{i}"]) == ["oftenoften", f"rare{i}rare{i}"]
    assert asked.count("often") == 1 and len(table.recent) + len(table.older) <= 20
    assert len(table.values([f"x{i}" for i in range(50)])) == 50
