"""Fill-in-the-middle texts against plain Python."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from roadlens.llm import fill_in_middle as fim
from tests.llm.odd_rows import TEXTS, documents


def plainly(doc_id, text):
    """Length, form, the two lengths and the output, worked out on characters."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return len(text), "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_those_worked_out_on_characters(spark):
    # Made-up texts of characters of every length in UTF-8, some with markers or parts of them.
    draw = random.Random(9)
    texts = ["".join(draw.choices("ab <>PSḾéß語🎉", k=draw.randrange(60))) for _ in range(400)]
    rows = [(i, text) for i, text in enumerate([*TEXTS, *texts, "a<P>b", "<", "🎉" * 9, "語" * 70_000])]
    rows += [(None, "no id"), (7, "twice"), (7, "twice")]
    table = spark.createDataFrame([(*row, "x", 5) for row in rows], "doc_id long, text string, cut string, n long")
    got = fim.fill_in_middle(table).withColumn("restored", fim.restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(((i, *plainly(i, text)) for i, text in rows), key=key)
    assert sorted((str(r.doc_id), r.restored) for r in got) == sorted((str(i), text or "") for i, text in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(table.limit(0)).count() == 0


def test_every_cut_position():
    texts = ["", "aé語🎉" * 5, "b", "", "語" * 11, "plain ascii text", "🎉"]
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ends = fim.CharacterEnds(np.frombuffer(data, np.uint8), bounds)
    assert ends.lengths().tolist() == [len(t) for t in texts]
    for k in range(21):
        wanted = np.array([min(k, len(t)) for t in texts])
        assert ends.bytes_of(wanted).tolist() == [len(t[:k].encode()) for t in texts]


def test_bytes_that_are_no_text():
    # Deliberately corrupted: stray continuation bytes and cut-off characters.
    parts = [b"\x80\x80a", b"\xff", b"a\xe8", b"\xaa\x9e"]
    ends = fim.CharacterEnds(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    assert ends.lengths().tolist() == [2, 1, 2, 1]


def test_query(spark):
    rows = documents(spark)
    folder = spark.conf.get("spark.checkpoint.dir") + "/fill_in_middle"
    rows.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    want = {i: (*plainly(i, text)[:4], digest(plainly(i, text)[4]), digest(text)) for i, text in enumerate(TEXTS)}
    assert {r.doc_id: tuple(r)[1:] for r in fim.fill_in_middle_query(spark, folder).collect()} == want
