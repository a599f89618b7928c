"""Ranked search, hard negatives and web archives against SQL and brute force, on rows made up for the tests."""

import gzip
import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicktier.llm import hard_negatives, ranked_search, web_archives
from clicktier.llm.ranking import Leaders
from clicktier.session import work_area


def test_leaders_equal_a_sort():
    rng, leaders, every = np.random.default_rng(1), Leaders(4, 3, 1), []
    for _ in range(5):
        rows = rng.integers(0, [4, 6, 50], (20, 3))
        able = rows[rows[:, 1] >= leaders.worst[rows[:, 0]]]
        leaders.add(*able.T)
        every += [tuple(r) for r in rows.tolist() if r[1] > 0]
    want = [r for g in range(4) for r in sorted((r for r in every if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]]
    assert list(zip(leaders.groups.tolist(), leaders.scores.tolist(), leaders.ids.tolist())) == want


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "日本", "gamma", "delta", "a_b", "Z"]
    made = [" ".join(rng.choices(words, range(10, 0, -1), k=rng.randint(1, 60))) for _ in range(80)]
    return [None, "", " -- ", "alpha", "ALPHA", "alpha " * 5000, "nothing shared"] + made + made[:5]


@pytest.mark.parametrize("tile, block", [(1024, 1024), (3, 2)])
def test_ranked_documents_equal_sql(spark, texts, monkeypatch, tile, block):
    for name, size in (("TILE_TERMS", tile), ("TILE_DOCS", tile), ("BLOCK_ITEMS", block)):
        monkeypatch.setattr(ranked_search, name, size)
    documents = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    benchmark = pd.DataFrame({"item_id": range(7), "text": ["alpha Beta beta", "ÉTÉ,été", None, "", "unseen", "x1 日本 a_b", "z " * 40]})
    docs = spark.createDataFrame(list(documents.itertuples(index=False, name=None)), "doc_id long, text string").withColumn("score", F.lit("clash"))
    items = spark.createDataFrame(list(benchmark.itertuples(index=False, name=None)), "item_id long, text string")
    got = sorted(map(tuple, ranked_search.ranked_documents(docs, items).collect()))
    assert got == sorted(duckdb.sql(ranked_search.RANKED_SEARCH_SQL).fetchall()) and len(got) > 30


def test_very_heavy_terms_are_added_exactly():
    rows = [(1, "heavy " * 250_000 + "light")]
    block = ranked_search.ItemBlock.of(rows)
    (_, _, tile), = ranked_search.tile_weights(block, np.full(2, 40_000))
    assert tile.dtype == np.int64 and sorted(tile.ravel()) == [40_000, 10**10]


def test_ranked_documents_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a"), (3, "a"), (2, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a"), (None, "b")], "item_id string, text string")
    got = [tuple(r)[:3] for r in ranked_search.ranked_documents(docs, items).collect()]
    assert got == [("i", 1, 2), ("i", 2, 3), ("i", 3, 3)]
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def mined(vectors):
    """Hard negatives of (vec_id, components, label) rows by brute force."""
    whole = {i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label in vectors
             if v and label is not None and all(c is not None and np.isfinite(c) for c in v)}
    out = []
    for anchor, (q, own) in whole.items():
        if anchor % 4 == 0:
            scores = sorted((-int(q @ v), i, label == own) for i, (v, label) in whole.items() if i != anchor and len(v) == len(q))
            for high, positive, _ in [s for s in scores if s[2]][:5]:
                able = [(s, i) for s, i, same in scores if not same and 30 * -high <= 100 * -s <= 90 * -high][:10]
                out += [(anchor, positive, k + 1, i, -high, -s) for k, (s, i) in enumerate(able)]
    return sorted(out)


@pytest.mark.parametrize("tile", [1024, 16])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", tile)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    vectors = [(i, (centres[i % 4] * (i % 3 > 0) + rng.normal(size=20)).tolist(), int(rng.integers(3))) for i in range(300)]
    vectors += [(i, vectors[8][1], 1) for i in range(300, 330)]
    vectors += [(400, None, 1), (404, [], 1), (408, [1.0, None], 1), (412, [float("nan")] * 20, 2), (416, [1.0] * 20, None),
                (420, [1.0, 2.0], 1), (421, [1.0, 2.5], 1), (422, [0.5, 1.0], 2), (424, [0.0] * 20, 1)]
    rows = spark.createDataFrame([(*v, 0) for v in vectors], "vec_id long, embedding array<double>, label int, rank int")
    got = sorted(map(tuple, hard_negatives.hard_negatives(rows, F.col("vec_id") % 4 == 0).collect()))
    assert got == mined(vectors) and len(got) > 1000
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_segment_bounds_leave_fewer_pairs():
    rng = np.random.default_rng(5)
    make = lambda centre, label: hard_negatives.Vectors(
        np.arange(500) + 1000 * label, np.full(500, label), np.floor(200 * centre + 9 * rng.normal(size=(500, 32))).astype(np.int64))
    anchors, near, far = make(np.ones(32), 1), make(np.ones(32), 2), make(-np.ones(32), 3)
    leaders = Leaders(500, 3, hard_negatives.LOWEST)
    low, high = np.full((500, 1), 0), np.full((500, 1), hard_negatives.HIGHEST)
    assert hard_negatives.compete(leaders, anchors, near, low, high, False) == 250_000
    assert hard_negatives.compete(leaders, anchors, far, low, high, False) == 0


PAGES = [(1, "http://www.Example.com/b?q=1", "é" * 600), (2, "http://example.com/b?q=1", "é" * 600), (3, "http://example.com/a", "short"),
         (4, None, "short"), (5, "http://[bad", None), (6, "http://example.com/ a\r\nX: y", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n" * 90),
         (7, "http://other.org", "é" * 600), (None, "http://other.org", "é" * 600), (8, "", "")]


@pytest.fixture(scope="module")
def archives(spark):
    path = work_area(spark, "test-archives") + "/warc"
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, record_type string")
    web_archives.write_archives(pages.repartition(3), path)
    return path


def test_archives_round_trip(spark, archives):
    got = {r.page_id: r for r in web_archives.read_archives(spark, archives).collect()}
    assert len(got) == len(PAGES)
    for page, _, html in PAGES:
        payload, original = (html or "").encode(), 7 if html == "é" * 600 and page != 7 else None
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == ("revisit" if original else "response", original)


def test_a_capture_is_read_by_its_place_alone(spark, archives):
    row = web_archives.read_archives(spark, archives).where("page_id = 6").first()
    content = spark.read.format("binaryFile").load(row.archive).first().content
    assert gzip.decompress(content).count(b"WARC-Type: ") >= 1
    record = gzip.decompress(bytes(content)[row.offset:row.offset + row.length])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response") and record.endswith(PAGES[5][2].encode() + b"\r\n\r\n")


def test_damaged_archives_are_refused():
    page = {"page_id": 1, "url": "u", "html": "text", "payload_bytes": 4, "payload_digest": "0" * 40, "refers_to": None}
    with pytest.raises(ValueError, match="damaged"):
        web_archives.capture(gzip.decompress(web_archives.record(page)))
    with pytest.raises(ValueError, match="cut short"):
        list(web_archives.members(memoryview(web_archives.record(page)[:-9])))


def test_histories_are_in_global_order(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "RANGE_ROWS", 40)
    rng = random.Random(6)
    # Half of all captures are of one URL.
    pages = [(i, "http://a.com/hot" if i % 2 else f"http://{rng.choice('abc')}.com/{rng.randint(1, 30)}", "x",
              f"2024-03-{rng.randint(1, 28):02d}T00:00:00Z") for i in range(400)]
    path = work_area(spark, "test-histories") + "/warc"
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, taken string").repartition(7), path)
    captures = web_archives.merged_histories(web_archives.read_archives(spark, path))
    ranges = defaultdict(list)
    for r in captures.withColumn("range", F.spark_partition_id()).collect():
        ranges[r.range].append((r.url_key, r.taken, r.page_id))
    got = [key for number in sorted(ranges) for key in ranges[number]]
    assert got == sorted((web_archives.url_key(u), t, i) for i, u, _, t in pages) and len(ranges) > 5


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_runs(runs):
    rng = random.Random(runs)
    made = [sorted(rng.randint(0, 99) for _ in range(rng.randint(0, 20))) for _ in range(runs)]
    assert list(web_archives.LoserTree(made)) == sorted(sum(made, []))


def test_no_pages_make_no_captures(spark):
    path = work_area(spark, "test-empty") + "/warc"
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archives.merged_histories(web_archives.read_archives(spark, path)).count() == 0
