"""Corpus operators against brute force, round trips and the tokenizer libraries, on rows made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clicktier.llm import (language_id, language_model, mixing, near_duplicates, pieces, quality_rules, signatures, token_files,
                           toxicity, vector_search)
from clicktier.llm.cuts import running_cut
from clicktier.llm.ngrams import NgramRatio
from clicktier.session import work_area

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def made_up_documents():
    """Random words with odd rows: null, empty, blank, very long, repeated and nearly repeated texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9)))
    long = " ".join(word() for _ in range(400)).split()
    near = [*long[:200], "changed", *long[201:]]
    texts = [None, "", " \n\t", "One two", "ONE two", " ".join(long), " ".join(near), " ".join(long).upper().replace("É", "é"),
             "a  b\n\n c\t日本 🎉 <|endoftext|> ▁x", "same line\nsame line\n", " ".join(word() for _ in range(30_000))]
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(40)]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_running_cut_is_exact(spark):
    values = [(float(k % 13), k % 5) for k in range(200)]
    table = spark.createDataFrame(values, "k double, n long")
    for budget in (0, 57, 200, 10**6):
        able = [k for k, _ in values if sum(n for x, n in values if x <= k) <= budget]
        assert running_cut(table, "k", "n", budget, slices=3) == max(able, default=None)


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix_plan(mixing.sized_documents(docs, "test-sizes")).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(words(t)) for i, t, *_ in rows}
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        {r.doc_id: r.taken // r["size"] for r in got if r["size"] and r.taken})


def test_pieces_equal_the_library(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: r for r in pieces.round_trip(docs, model, ["doc_id"]).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    own = pieces.encoder(model)
    assert own.encode(["x" * 5000])[0] == np.array(library.encode("x" * 5000, add_bos=True, add_eos=True), "<u4").tobytes()
    long = pieces.BLANK + "unbelievable" * 5
    assert [own.ids[s] for s in own.merge_long(long)] == own.segment_ids([long])[0]


def test_token_files_round_trip(spark, docs, rows):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    path = work_area(spark, "test-tokens")
    token_files.write_tokens(docs, vocabulary, path)
    got = {r.doc_id: r for r in token_files.read_documents(spark.read.parquet(path)).collect()}
    library, start = Tokenizer.from_file(vocabulary), 0
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_marks_behind_any_letter_keep_the_ids_of_the_library():
    encoder = token_files.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    made = [f"ta{chr(c)}{mark} a<|endoftext|>b" for c in range(0x3000) if chr(c).isalpha() for mark in ".,"]
    want = [[*found.ids, token_files.END_ID] for found in encoder.library.encode_batch(made, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([t.encode() for t in made])] == want


def test_single_codes_are_addressable():
    ids = np.random.default_rng(0).integers(0, 2**20, 3000).astype(np.uint32)
    codes = token_files.Codes(token_files.pack_codes(ids))
    assert all(codes[i] == ids[i] for i in range(0, 3000, 41))


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = [x.lower() for x in words(text)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == sum(group[i] == i for i in group)


def test_outer_members_of_a_large_group_are_linked(spark, monkeypatch):
    """Made-up copies: the outer pair is similar to each other, but to none of the many closer copies."""
    base = [f"w{k}" for k in range(400)]

    def edited(*places):
        return " ".join(f"{w}-new" if k in places else w for k, w in enumerate(base))

    far = range(10, 130, 10)
    texts = [edited(200 + 7 * n) for n in range(12)] + [edited(*far, 300 + 9 * n) for n in range(8)]
    texts += [edited(*range(140, 400, 20), 5 + n) for n in range(2)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(396)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert len(set(group)) == 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # All in one bucket, and pieces of a few documents.
    signed = near_duplicates.signed
    monkeypatch.setattr(near_duplicates, "signed", lambda d: signed(d).withColumn("buckets", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(near_duplicates, "PIECE", 3000)
    monkeypatch.setattr(near_duplicates, "PIECE_DOCS", 5)
    got = near_duplicates.duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_corpus_drops_copies_from_80_percent(spark):
    text = [f"w{k}" for k in range(104)]
    copies = {0: text, 1: ["new" if k in (20, 60) else w for k, w in enumerate(text)],
              2: ["new" if k in (20, 50, 80) else w for k, w in enumerate(text)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in copies.items()], "doc_id long, text string")
    # The first copy shares 90 of 110 shingles with the text, the second shares 85 of 115 with either.
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0, 2]


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    text = [f"w{k}" for k in range(100)]
    near, other, third = " ".join([*text, "more"]), " ".join(text[::-1]), " ".join(text[::2])
    text = " ".join(text)
    rows = [(7, text), (7, text), (None, text), (None, near), (9, near), (None, other), (None, other), (3, third), (3, third),
            (5, ""), (5, ""), (None, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("document_row", F.lit(0)).repartition(5)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.drop("document_row").collect())) == Counter([(7, text), (None, other), (3, third), (5, ""), (None, ""), (6, None)])
    got = near_duplicates.duplicate_groups(docs).collect()
    assert len(got) == len(rows) and Counter(r.component_id for r in got if r.kept) == Counter([7, None, 3, 5, None, 6])


def test_bitmap_keeps_exactly_the_named_documents(spark, docs, rows):
    named = [i for i, *_ in rows if i % 3 == 0]
    got = near_duplicates.rows_of(docs.union(docs), spark.createDataFrame([(i,) for i in [*named, 10**12]], "doc_id long"))
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == named


def test_filled_registers_agree_as_often_as_texts_are_similar():
    rng = random.Random(2)
    shared = [f"w{k}" for k in range(40)]
    texts = [" ".join([*shared, *(f"{n}-{rng.random()}" for _ in range(40))]).encode() for n in range(40)]
    codes = signatures.filled(signatures.registers(*signatures.shingles(texts)))
    same = np.mean([(codes[a] == codes[b]).mean() for a in range(40) for b in range(a)])
    assert (codes > 0).all() and same == pytest.approx(36 / (36 + 2 * 40), abs=0.06)


def test_short_texts_share_a_band_with_the_same_text_and_a_word_more():
    rng = random.Random(3)
    for size in range(10, 16):
        texts = [" ".join(f"w{rng.random()}" for _ in range(size)) for _ in range(500)]
        one, more = (signatures.band_keys(signatures.registers(*signatures.shingles([f"{t}{end}".encode() for t in texts])))
                     for end in ("", " more"))
        assert (one == more).any(axis=1).all()


def test_registers_borrow_from_the_first_used_one():
    codes = np.zeros((60, signatures.REGISTERS), np.uint16)
    for used, row in enumerate(codes):
        row[np.random.default_rng(used).permutation(len(row))[:used]] = np.arange(1, used + 1)
    for row, got in zip(codes, signatures.filled(codes)):
        assert got.tolist() == [value or next((row[k] for k in order if row[k]), 0) for value, order in zip(row, signatures.ORDER)]


def test_quality_measures_equal_brute_force(rows):
    texts = [(t or "").encode() for _, t, *_ in rows] + [b"a b c a b c d", b"x #1 $\nx #1 $\n\n\n"]
    got = np.stack(quality_rules.judge(texts, NgramRatio(np.zeros(1 << 16)))[:5], axis=1)
    for text, found in zip(texts, got.tolist()):
        w, lines = text.split(), [x for x in text.split(b"\n") if x.split()]
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        inside = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        assert found == [len(w), sum(len(x.decode()) for x in w), sum(text.count(c) for c in b"#*$%&|<>"),
                         len(lines) - len(set(lines)), len(inside)]


def test_unigram_scores_equal_brute_force_and_states_help(docs, rows):
    got = {r.doc_id: r for r in language_model.score(docs, *language_model.fit(docs, rounds=2), ["doc_id"]).collect()}
    tokens = {i: [*(w.lower() for w in words(t)), None] for i, t, *_ in rows}
    counts = Counter(w for ws in tokens.values() for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base, rel=1e-6) and got[i].n_known == len(ws)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    held = rng.normal(size=(300, 8)).round(2)
    held[50:60] = held[0]
    data = [(i, v.tolist()) for i, v in enumerate(held)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (950, [])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    whole = np.floor(256 * held).astype(int)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.nearest(vectors, F.col("vec_id") % 50 == 0).collect()}
    assert len(got) == 30
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_held_out_languages_and_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert toxicity.fold("Ídiоt! 1d10t".encode()) == " idiot idiot "


def test_a_phrase_excuses_its_own_word_once():
    lexicon = toxicity.Lexicon({"trash": 5.0, "scum": 4.0}, {"trash can": {"trash"}, "the trash": {"trash"}}, 2.0, -0.5)
    low, high, excused = lexicon.scores([b"", b"you tr4sh", b"the trash can"])
    assert low < 0.5 < high and excused == low
    assert lexicon.scores([b"you scum the trash can"]) == lexicon.scores([b"you scum the thing can"]) > 0.5
    assert lexicon.scores([b"trash trash can trash"]) > lexicon.scores([b"trash it can it"])


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, folder).join(truth, "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_operators_take_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.duplicate_groups(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert language_id.identify(none, language_id.fit_filter(none), ["doc_id"]).count() == 0
    assert language_model.score(none, *language_model.fit(none), ["doc_id"]).count() == 0
