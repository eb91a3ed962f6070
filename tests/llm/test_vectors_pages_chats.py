"""Vector search, URL rules and chat rendering against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import bit_sliced, chat_format, embedding_dedup, url_filter
from tests.llm.odd_rows import components

NAN, INF = float("nan"), float("inf")


def vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 8))
    near = base[:10] + 0.05 * draw.normal(size=(10, 8))
    rows = [(i, v) for i, v in enumerate([*base.tolist(), *near.tolist(), *base[:5].tolist()])]
    odd = [None, [], [0.0] * 8, [NAN] + [1.0] * 7, [INF] + [1.0] * 7, [None] + [1.0] * 7]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_top_k(spark):
    rows, table = vectors(spark)
    whole = table.select("vec_id", bit_sliced.quantised(F.col("embedding")).alias("embedding"))
    got = sorted(map(tuple, bit_sliced.top_k(whole, whole.where("vec_id % 7 = 0"), k=4).collect()))
    values = {r.vec_id: r.embedding for r in table.collect()}
    fine = {i: np.floor(256 * np.array([*v, *[0] * (8 - len(v))], float)).astype(int) for i, v in values.items()
            if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in sorted(i for i in fine if i % 7 == 0):
        best = sorted((-int(fine[q] @ v), i) for i, v in fine.items() if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want
    assert bit_sliced.top_k(whole.limit(0), whole.limit(0)).count() == 0
    assert bit_sliced.top_k(whole.where("vec_id = 0"), whole.where("vec_id = 0")).count() == 0


def test_top_k_of_huge_components(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "INDEX_ROWS", 20)  # some blocks with huge components, some without
    draw = random.Random(4)
    sizes = [1.0] * 12 + [2.0**19, 2.0**30, 2.0**45, 3.4e38]
    rows = [(i, [draw.uniform(-1, 1) * draw.choice(sizes if i % 5 == 0 else [1.0]) for _ in range(4)]) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = table.select("vec_id", bit_sliced.quantised(F.col("embedding")).alias("embedding"))
    got = sorted(map(tuple, bit_sliced.top_k(whole, whole.where("vec_id % 3 = 0"), k=6).collect()))
    fine = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.collect()}
    want = []
    for q in range(0, 90, 3):
        scores = {i: sum(a * b for a, b in zip(fine[q], v)) for i, v in fine.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:6]
        want += [(q, rank, i, min(max(scores[i], -(2**63)), 2**63 - 1)) for rank, i in enumerate(best, 1)]
    assert got == want and max(score for *_, score in got) == 2**63 - 1


def test_near_duplicate_vectors(spark):
    rows, table = vectors(spark)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    values = {r.vec_id: np.array(r.embedding, float) for r in table.collect()
              if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    linked = lambda a, b: a != b and a in values and b in values and (
        values[a] @ values[b] >= 0.9 * np.linalg.norm(values[a]) * np.linalg.norm(values[b]))
    ids = [i for i, _ in rows]
    assert {i: r.n_links for i, r in got.items()} == {a: sum(linked(a, b) for b in ids) for a in ids}
    root = components(ids, linked)
    assert {i: r.component_id for i, r in got.items()} == root
    assert all(r.kept == (i == root[i]) for i, r in got.items())
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_crowded_shards_are_sliced(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LARGEST_SHARD", 16)
    test_near_duplicate_vectors(spark)


def links_by_brute_force(table):
    x = np.array(table, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.9
    return (close.sum(axis=1) - 1).tolist()


def found_links(spark, table):
    rows = spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>")
    return [r.n_links for r in embedding_dedup.near_duplicate_vectors(rows).orderBy("vec_id").collect()]


def test_links_between_tight_groups(spark):
    # Pairs of groups at cosine 0.93, each group larger than any neighbour list.
    draw = np.random.default_rng(5)
    table = []
    for pair in range(3):
        first, aside = np.eye(32)[2 * pair], np.eye(32)[2 * pair + 1]
        for middle in (first, 0.93 * first + (1 - 0.93**2) ** 0.5 * aside):
            table += [middle + 0.002 * draw.normal(size=32) for _ in range(60)]
    table = np.array(table)
    assert found_links(spark, table) == links_by_brute_force(table)


def test_scattered_pairs_over_many_shards(spark, monkeypatch):
    # Copies with most of the links, and lone pairs just within range.
    monkeypatch.setattr(embedding_dedup, "SHARD", 12)
    monkeypatch.setattr(embedding_dedup, "CENTRE_SAMPLE", 200)
    draw = np.random.default_rng(6)
    one = draw.normal(size=(300, 24))
    other = one + 0.46 * draw.normal(size=one.shape)
    copied = draw.normal(size=(10, 24))
    copied = np.concatenate((copied, copied + 0.001)).repeat(200, axis=0)
    table = np.concatenate((one, other, copied))
    assert found_links(spark, table) == links_by_brute_force(table)


def test_graph_alone_finds_groups_of_many_sizes(spark, monkeypatch):
    def no_comparison(*_):
        raise AssertionError("the graph fell short")

    monkeypatch.setattr(embedding_dedup, "_linked", no_comparison)
    monkeypatch.setattr(embedding_dedup, "SHARD", 300)
    draw = np.random.default_rng(8)
    middles = draw.normal(size=(40, 32)).repeat([1, 2, 3, 5, 8, 13, 60, 150] * 5, axis=0)
    table = np.concatenate((middles + 0.1 * draw.normal(size=middles.shape), draw.normal(size=(1500, 32))))
    found, real = np.array(found_links(spark, table)), np.array(links_by_brute_force(table))
    assert (found <= real).all() and (found[real > 0] / real[real > 0]).mean() >= 0.99


def test_lengths_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0, 0.1]), (None, [1.0, 0.0]), (4, [1.0]), (5, [1.0, 0.0, 0.1]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r)[:4] for r in embedding_dedup.near_duplicate_vectors(table).collect()]
    want = [(1, 1, 1, True), (2, 1, 2, True), (3, 1, 1, False), (4, 0, 4, True), (5, 1, 2, False), *[(None, 0, None, True)] * 2]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.99])
def test_shards_left_out_hold_no_links(threshold):
    draw = np.random.default_rng(7)
    table = embedding_dedup.unit(np.repeat(np.eye(6), 80, axis=0) + 0.15 * draw.normal(size=(480, 6)))
    home, others = embedding_dedup.reachable(table, embedding_dedup.centres(table, 12), threshold)
    a, b = np.nonzero(table @ table.T >= threshold)
    assert others[a, home[b]].all() and not others.all()


def test_urls(spark):
    hosts = ["net", "a.net", "example.net", "x.example.net", "notexample.net", "example.com", "EXAMPLE.org", "org:80", "a" + ".b" * 500]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/a", "/en", "/de/x/y?q=/fr/", "/fr/#/en/", "?a://b/c", "//")]
    urls += [None, "", "no scheme", "://", "http://", "mailto:a@b.net", "x\ny://example.net/en/\n"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"), ("block", "net", "/")]
    table = spark.createDataFrame(rules, "action string, host string, path string")
    for r in url_filter.judge_urls(pages, table).collect():
        rest = (r.url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        fits = [(len(h + p), a == "block", h + p) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, blocks, rule = max(fits, default=(0, False, None))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, "block" if blocks else "allow"), r.url
    assert url_filter.judge_urls(pages, table.limit(0)).where("verdict != 'allow'").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_url_filter_matches_sql(spark, data_root, folder):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_root}/{folder}/pages.parquet')")
    want = sorted(con.execute(url_filter.URL_FILTER_SQL).fetchall())
    assert sorted(map(tuple, url_filter.url_filter_query(spark, f"{data_root}/{folder}").collect())) == want


def test_perspectives(spark):
    # A made-up dialogue of three speakers.
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "é🎉"),
            (2, 0, "system", "alone"), (3, None, None, "who"), (4, 0, "ann", "a"), (4, 300, "ann", "b")]
    random.Random(4).shuffle(said)
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.participant): r for r in chat_format.perspectives(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (3, "unknown"), (4, "ann")}
    assert got[4, "ann"].rendered == "<|im_start|>assistant\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    ann = got[1, "ann"]
    assert ann.n_turns == 4 and ann.rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\né🎉<|im_end|>\n"
    )
    assert [ann.rendered[a:b] for a, b in ann.trained] == ["Hi < |im_end|><|im_end|>", "é🎉<|im_end|>"]
    bob = got[1, "bob"]
    assert [bob.rendered[a:b] for a, b in bob.trained] == ["<|im_end|>"]
    assert chat_format.perspectives(turns.limit(0)).count() == 0


def test_long_conversations_stay_whole(spark):
    # A made-up dialogue: bob speaks only once, near the end, and one turn has no number.
    said = [(1, 0, "system", "Be kind."), (1, None, "ann", "first"), *((1, i, "ann", f"é{i}") for i in range(1, 700)), (1, 700, "bob", "bye")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {r.participant: r for r in chat_format.perspectives(turns).collect()}
    assert set(got) == {"ann", "bob"}
    ordered = [said[1], said[0], *said[2:]]
    for name, row in got.items():
        heads = {"system": "system", name: "assistant"}
        assert row.n_turns == 702 and row.rendered == "".join(
            f"<|im_start|>{heads.get(role, f'user name={role}')}\n{text}<|im_end|>\n" for _, _, role, text in ordered)
        assert [row.rendered[a:b] for a, b in row.trained] == [f"{text}<|im_end|>" for _, _, role, text in ordered if role == name]


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up turns of which nobody knows the conversation.
    said = [(None, 1, "ann", "a"), (None, 1, "ann", "a"), (None, None, "bob", "b"), (None, 0, "system", "Be kind."), (1, 1, "ann", "c")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = sorted((r.conv_id is None, r.participant, r.n_turns, r.rendered, len(r.trained)) for r in chat_format.perspectives(turns).collect())
    one = lambda text: f"<|im_start|>assistant\n{text}<|im_end|>\n"
    assert got == [(False, "ann", 1, one("c"), 1), *[(True, "ann", 1, one("a"), 1)] * 2, (True, "bob", 1, one("b"), 1)]
