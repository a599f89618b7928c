"""Targets, verdicts, likelihoods and draws against brute force, and the whole corpus pipeline, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicktier.llm import language_model, mixing, quality_rules, resampling, token_files, toxicity, vector_search
from clicktier.llm.ngrams import NgramRatio, fit_ratio, word_buckets
from clicktier.session import work_area


def sentence(rng, words, length):
    return " ".join(rng.choice(words) for _ in range(length))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [None, "", *(sentence(rng, [f"w{k}" for k in range(60)], rng.randint(1, 80)) for _ in range(60))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def filled_targets(sizes):
    """Share 150 percent of all words by weight; full sources hand their excess on until none is above its most."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while True:
        left = [s for s in order if s not in full]
        level = (1.5 * sum(sizes.values()) - sum(full.values())) / sum(weights[s] for s in left)
        over = [s for s in left if weights[s] * level > 2 * sizes[s]]
        if not over:
            return full | {s: weights[s] * level for s in left}
        full |= {s: 2 * sizes[s] for s in over}


def test_each_source_meets_its_target(spark):
    rng = random.Random(1)
    shares = {"a": 30, "b": 400, "c": 5, None: 60, "é": 100}
    rows = [(s, "x " * rng.randint(0, 20)) for s, n in shares.items() for _ in range(n)]
    sized = mixing.sized_documents(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string"), "t")
    got = mixing.mix_plan(sized).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    sizes = {s: sum(len(t.split()) for x, t in rows if x == s) for s in shares}
    assert {r.source: r.target for r in got} == pytest.approx(filled_targets(sizes))
    assert all(abs(r.taken - r.target) <= 40 for r in got)


def test_ratio_and_verdict_equal_brute_force(docs, texts):
    chosen, size = {5, 9, 20}, 1 << 16
    model = fit_ratio(docs, docs.where(F.col("doc_id").isin(*chosen)).select("doc_id"))
    count = lambda ids: np.bincount(word_buckets([(texts[i] or "").encode() for i in ids])[0], minlength=size) + 1
    raw, target = count(range(len(texts))), count(chosen)
    assert np.allclose(model.weights, np.log(target / target.sum()) - np.log(raw / raw.sum()))
    for row in quality_rules.rate_quality(docs, model).collect():
        codes = word_buckets([(texts[row.doc_id] or "").encode()])[0]
        mean = model.weights[codes].mean() if len(codes) else 0.0
        assert row.log_ratio == pytest.approx(mean) and row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert row.kept == (not row.base_failed and mean >= quality_rules.MIN_RATIO)


def test_model_scores_equal_the_sum_over_all_state_paths(docs, texts):
    vocabulary, model, counts = language_model.fit(docs, rounds=1)
    for row in language_model.score(docs, vocabulary, model, counts, ["doc_id"]).collect():
        symbols = vocabulary.look_up(language_model.tokens([(texts[row.doc_id] or "").encode()])[0])[1]
        state = model.start * model.gains[symbols[0]]
        for symbol in symbols[1:]:
            state = state @ model.moves * model.gains[symbol]
        assert row.score == pytest.approx(row.base_score + np.log10(state.sum()), rel=1e-9)


def test_resampling_takes_the_highest_draws(docs, texts):
    model = NgramRatio(np.random.default_rng(3).normal(size=1 << 16))
    got = resampling.resample(docs, model, 0.3).collect()
    weights = model.totals([(texts[r.doc_id] or "").encode() for r in got])[0]
    assert [r.log_weight for r in got] == pytest.approx(weights.tolist())
    taken, left = ([r.draw for r in got if r.chosen == value] for value in (True, False))
    assert len(taken) == round(0.3 * len(texts)) and min(taken) > max(left)
    assert {r.doc_id for r in resampling.resample(docs, model, 0.3).where("chosen").collect()} == {r.doc_id for r in got if r.chosen}


def test_noise_is_gumbel(spark):
    mean, deviation = spark.range(50_000).select(resampling.gumbel_noise(1, "id").alias("g")).agg(F.avg("g"), F.stddev("g")).first()
    assert mean == pytest.approx(0.5772, abs=0.02) and deviation == pytest.approx(np.pi / 6**0.5, abs=0.02)


def test_pipeline_runs_all_stages_over_odd_rows(spark):
    rng = random.Random(4)
    common, folder = [f"word{k}" for k in range(300)], work_area(spark, "test-corpus")
    good = [sentence(rng, common, 80) for _ in range(80)]
    # Made-up stand-ins for toxic text: every other word is the same insult.
    toxic = [" grub ".join(rng.sample(common, 40)) for _ in range(40)]
    junk = [sentence(rng, [f"junk{k}" for k in range(300)], 200) for _ in range(80)]
    texts = [*good, *toxic, *junk, None, "", "x" * 3000, good[0] + " more", good[1], sentence(rng, common, 5000)]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, document_row int").write.parquet(f"{folder}/documents.parquet")
    # The insults stand in otherwise good text.
    labels = [(i, int(i < 120), int(80 <= i < 120)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in got}
    assert all(r.restored for r in got) and len(kept & set(range(80))) > 60
    # Toxic text, junk, texts without words, a long word and copies are gone.
    assert not kept & set(range(80, 205))


def test_more_operators_take_empty_tables(spark, docs):
    none, flat = docs.limit(0), NgramRatio(np.zeros(1 << 16))
    assert quality_rules.rate_quality(none, fit_ratio(none, none.select("doc_id"))).count() == 0
    assert resampling.resample(none, flat, 0.5).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.rate_toxicity(none, toxicity.fit_lexicon(none, labels), ["doc_id"]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vector_search.whole_vectors(vectors), F.col("vec_id") == 0).count() == 0
    path = work_area(spark, "no-tokens")
    token_files.write_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), path)
    assert token_files.read_documents(spark.read.parquet(path)).count() == 0
