"""Each operator on small rows made up for the test, odd ones included, against plain-Python answers."""

import array
import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelhist.llm import (bpe, exact_dedup, jobs, language_id, licenses, long_repeats, mixing, nearest, ngram_join,
                          token_store, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, score double, digest string, n int"
WORDS = ["red", "blue", "stone", "river", "lamp", "cloud", "seven", "door", "green", "paper", "moon", "chair"]


def made_up(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null, short and long ones."""
    base, passage = made_up(1, 120), made_up(2, 60)
    words = base.split(" ")
    near = [" ".join(words[:i] + ["changed"] + words[i + 1:]) for i in (3, 50, 90)]
    return [base, base, base.replace(" ", "\t \n"), *near, made_up(3, 40) + " " + passage, passage + " " + made_up(4, 80),
            None, "", " \n", "one two", "One  two", "a" * 700, made_up(5, 3000), "naïve 日本 <|endoftext|> it's 12 ÜBER",
            "x" * 199, "(( \x00 \x1c \x85 y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return jobs.tokenizer_file()


def test_exact_copies(docs, texts, empty):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    for digest in (exact_dedup.sha256, lambda body: body.substr(1, 1).cast("binary")):  # the second one collides
        got = exact_dedup.exact_copies(docs, digest=digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want and len(got) == len(texts)
    assert exact_dedup.exact_copies(empty).count() == 0


def test_hot_copies_are_merged_over_salts(spark):
    rows = spark.range(5000).selectExpr("id doc_id", "if(id % 3 = 0, 'same', string(id)) text")
    got = exact_dedup.exact_copies(rows).filter("group_size > 1").agg({"keep_id": "max", "group_size": "min", "*": "count"})
    assert sorted(got.first()) == [0, 1667, 1667]


def test_repeated_strings(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    want = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        want[i] = (len(d), sum(gone), bytes(b for b, g in zip(d, gone) if not g))
    got = long_repeats.cut_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)
    assert long_repeats.cut_repeats(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    def shingles(t):
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = ngram_join.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_duplicates_link_through_rows_without_id(spark):
    words = made_up(8, 100).split(" ")
    changed = lambda *at: " ".join("changed" if i in at else w for i, w in enumerate(words))
    # The outer two are similar enough to the middle one only.
    rows = [(1, changed(20)), (None, changed(20, 70)), (2, changed(70, 40))]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [1, 1, 1]


def test_mix_meets_targets(spark, empty):
    rows = [(i, made_up(i, 30 + i % 50), f"s{i % 5}" if i % 7 else None) for i in range(400)] + [(None, None, "s1")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r.size for r in got)
    taken, total = Counter(), sum(r.size for r in got)
    for r in got:
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= mixing.BLOCK_WORDS for r in got)
    assert abs(sum(taken.values()) - 1.5 * total) <= 6 * mixing.BLOCK_WORDS
    assert mixing.mix_sources(empty).count() == 0


def test_highest_quotients():
    def one_by_one(weights, seats):
        out = [0] * len(weights)
        for _ in range(seats):
            out[max(range(len(weights)), key=lambda i: (weights[i] / (2 * out[i] + 1), -i))] += 1
        return out
    rng = random.Random(5)
    for _ in range(200):
        weights = [rng.random() * 10 ** rng.randint(0, 3) for _ in range(rng.randint(1, 9))]
        assert mixing.sainte_lague(weights, 57) == one_by_one(weights, 57)


def test_taken_words(spark):
    docs = spark.createDataFrame([(1, " a b\nc ", "x"), (2, "d e", "y"), (3, "f", "z")], "doc_id long, text string, source string")
    mix = spark.createDataFrame([(1, 3, 5), (2, 2, 2), (3, 1, 0)], "doc_id long, size long, taken long")
    got = mixing.take_words(docs, mix)
    assert got.columns == docs.columns
    assert sorted(r.text for r in got.collect()) == [" a b", " a b\nc ", "d e"]


def test_codec_equals_library(docs, texts, definition, empty):
    library = Tokenizer.from_str(definition)
    got = docs.select("doc_id", bpe.encode_decode(docs, definition).alias("c")).collect()
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.c.ids, "<u4").tolist() == ids
        assert r.c.decoded == library.decode(ids, skip_special_tokens=False) and r.c.n_tokens == len(ids)
    assert empty.select(bpe.encode_decode(empty, definition)).count() == 0


def test_streamed_words_equal_library(definition):
    coder, library, rng = bpe.BpeTransducer(definition), Tokenizer.from_str(definition), random.Random(3)
    for n in (1, 30, 33, 70, 400, 3000):
        word = "".join(rng.choice("abethingos") for _ in range(n))
        assert coder.ids(coder.encode(word)) == library.encode(word, add_special_tokens=False).ids
    ids = np.array(coder.ids(coder.encode("Ünï 日本")), "<u4").tobytes()
    assert bpe.readable(ids, definition) == "ünï 日本 "


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_streaming_both_ways_equals_library(name):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    library, coder, rng = Tokenizer.from_str(definition), bpe.BpeTransducer(definition), random.Random(7)
    decoder = bpe.file_decoder(definition)
    texts = ["", "a", " ", "Don't stop, 日本語 <|endoftext|> é\n", "naïve 😀😀", "x" * 500,
             *("".join(rng.choice("etaoinsh é日.1") for _ in range(rng.randint(1, 60))) for _ in range(300))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.ids(coder.encode(text)) == ids
        for some in (ids, ids[1:], ids[::-1]):  # cut and turned round, so that characters lack bytes
            want = library.decode(some, skip_special_tokens=False)
            assert decoder.text(array.array("I", some)) == want
            pieces = [decoder.feed([i]) for i in some]
            assert "".join(pieces) + decoder.close() == want


def test_other_decoders_are_an_error():
    definition = json.loads(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    definition["decoder"] = {"type": "BPEDecoder", "suffix": "</w>"}
    with pytest.raises(ValueError, match="BPEDecoder"):
        bpe.file_decoder(json.dumps(definition))


def test_token_files(spark, docs, texts, definition, tmp_path):
    library, start = Tokenizer.from_str(definition), 0
    token_store.write_tokens(docs, definition, str(tmp_path / "tokens"), end_id=2, shard_tokens=500)
    got = {r.doc_id: r for r in token_store.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    for i, t in enumerate(texts):
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix():
    values = np.random.default_rng(1).integers(0, 40, 3000)
    matrix = token_store.WaveletMatrix.build(values, 6)
    assert matrix.to_array().tolist() == values.tolist()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    assert matrix.rank(7, 2000) == (values[:2000] == 7).sum()
    places = np.flatnonzero(values == 7)
    assert [matrix.select(7, k) for k in (0, 5, len(places) - 1, len(places))] == [*places[[0, 5, -1]], -1]


def test_nearest_recall_and_ties(spark):
    x = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    x[1:40] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10).collect()
    found, hits = {}, 0
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 600, 20):
        score = x.astype(float) @ x[q].astype(float)
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-round(score[i], 9), i))[:10]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_every_query_gets_all_its_rows(spark):
    x = np.random.default_rng(4).normal(size=(400, 16))
    x[399] *= 50  # the cells follow the longest vector
    for n, vectors in ((15, x[:15]), (21, x[:21]), (400, x)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = {}
        for r in nearest.nearest(table, table).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert {q: len(f) for q, f in found.items()} == dict.fromkeys(range(n), min(20, n - 1))
        if n <= 21:
            assert all(f == sorted(set(range(n)) - {q}, key=lambda i: -(vectors[i] @ vectors[q])) for q, f in found.items())


def test_toxicity_learns_and_keeps_clean_texts(spark, empty):
    # Insults and labels are made up for the test.
    rows = [(i, made_up(i, 50) + (" you foolbert" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 300").select("doc_id", "toxic"))
    got = table.select("toxic", toxicity.toxicity_score(table, model).alias("s")).collect()
    assert all((r.s >= toxicity.THRESHOLD) == bool(r.toxic) for r in got)
    assert 0 <= model.score(model.active(None, {})) < 0.5
    assert toxicity.train(empty, empty.selectExpr("doc_id", "n toxic")).bias < 0
    one_kind = toxicity.train(table, table.selectExpr("doc_id", "1 toxic"))
    assert one_kind.score(one_kind.active("you foolbert", {})) < toxicity.THRESHOLD


def test_pairs_that_no_sum_of_weights_could_tell(spark):
    """Two made-up insults, each toxic beside one group's name and harmless beside the other's."""
    toxic = {("grumbo", "northers"), ("snivvel", "southers")}
    pairs = [(a, b) for a in ("grumbo", "snivvel") for b in ("northers", "southers")]
    rows = [(i, " ".join((made_up(i, 20), *pairs[i % 4])), int(pairs[i % 4] in toxic)) for i in range(200)]
    table = spark.createDataFrame(rows + [(i, made_up(i, 20), 0) for i in range(200, 800)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    for pair in pairs:
        text = " ".join(("something new", pair[0], "and", pair[1]))
        assert (model.score(model.active(text, {})) >= toxicity.THRESHOLD) == (pair in toxic), pair


def test_every_telling_term_is_learnt(spark):
    """Seven hundred made-up insults, each in ten toxic rows: all of them tell, so all are terms of the model."""
    insults = [f"q{i:03}z" for i in range(700)]
    rows = [(i, " ".join(insults[(4 * i + k) % 700] for k in range(4)), 1) for i in range(1750)]
    table = spark.createDataFrame(rows + [(i, made_up(i, 10), 0) for i in range(1750, 7000)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    assert all(toxicity.hashed_terms(word)[0] in model.terms for word in insults)


def test_languages(spark, empty):
    # Two made-up languages with their own syllables.
    rng = random.Random(1)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    rows = [(i, text(["ba", "do", "ki"]) if i % 2 else text(["ël", "ur", "sch"]), "aa" if i % 2 else "bb") for i in range(80)]
    table = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !", None), (92, "½ ② 12", None)], "doc_id long, text string, lang string")
    models = language_id.train(table.filter("doc_id < 40"))
    got = {r.doc_id: r.l for r in table.select("doc_id", language_id.language(table, models).alias("l")).collect()}
    assert all(got[i].lang == lang for i, _, lang in rows) and got[90].lang == got[91].lang == got[92].lang == language_id.UNKNOWN
    assert language_id.train(empty) == {}


def test_license_notices(spark):
    lines = {"Some words\nReleased under the MIT License.\nmore": ["mit"], "licensed under the apache license, version 2.0": ["apache"],
             "This work is licensed under the GNU General Public License, version 3": ["gpl"], "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
             "Distributed under CC BY 4.0": ["cc-by"], "Released under GPL version 2": ["gpl"],
             "Licensed under the GNU\nLesser General Public License, version 3\nand more": ["lgpl"],
             "A work licensed under a Creative Commons Attribution-\r\nNonCommercial License": ["cc-by-nc"],
             "Released under the MIT License\nLicensed under the Apache License": ["mit", "apache"],
             "Released under the MIT License\nThe apache helicopter landed": ["mit"],
             "Available under the Mozilla Public License": ["mpl"], "Er kam mit dem Hund": [],
             "His driver license was lost": [], "": [], None: []}
    table = spark.createDataFrame([(k,) for k in lines], "text string")
    got = {r.text: [n.family for n in r.n] for r in table.select("text", licenses.license_notices(table).alias("n")).collect()}
    assert got == lines


def test_texts_without_telling_words_are_ordinary():
    model, rng = licenses.train(), random.Random(7)
    telling = set(licenses.telling_words(model))
    rest = [g for g in model.grams if telling.isdisjoint(g.split(" "))]
    for text in [" . ".join(rest), *(" . ".join(rng.sample(rest, rng.randint(1, len(rest)))) for _ in range(300))]:
        assert model.families[int(model.probabilities(text).argmax())] == licenses.NONE


def test_pipeline_keeps_columns_and_drops_copies(spark, tmp_path, docs, texts):
    docs.unionByName(docs.limit(3)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    table = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, step in corpus_pipeline.STAGES[1:3]:
        table = step(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    kept = {r.doc_id for r in table.collect()}
    assert {0, 8}.issubset(kept) and not kept & {1, 2, 3, 4, 5, 9} and table.count() == len(kept)
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("n_tokens > 0").count() > 0


def test_near_copies_go_but_not_others_of_their_id(spark, tmp_path):
    text, other = made_up(9, 100), made_up(10, 100)
    rows = [(1, text), (5, text + " more"), (5, other), (None, text + " again")]
    got = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(1, text), (5, other)]


def test_word_coder_equals_the_tokenizer_on_odd_words(definition):
    tokenizer, transducer = Tokenizer.from_str(definition), bpe.BpeTransducer(definition)
    coder = bpe.WordCoder(lambda text: np.array(transducer.ids(transducer.encode(text)), np.uint32).tobytes())
    alphabet = "aAéÉß.'*,ś \n\t<|>9½µİΣςªŚ̸="
    rng = random.Random(1)
    words = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 9))) for _ in range(5000)]
    for text in [*words, "don't.", "É'LL", "<|endoftext|>.", "Ünï.,", "AB**", "ΣΑΣ."]:
        assert np.frombuffer(coder(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_joined_family_is_not_compared_again(spark, monkeypatch):
    """Made-up texts: forty copies that differ in a word each, and one that shares n-grams with them but is too different."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:at], f"own{at}", *words[at + 1:]]) for at in range(10, 90, 2)]
    texts.append(" ".join("other" + w if w in ("w20", "w50", "w80") else w for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stages, stage = [], ngram_join.stage
    monkeypatch.setattr(ngram_join, "stage", lambda df, purpose: stages.append(purpose) or stage(df, purpose))
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: 0 for i in range(40)} | {40: 40}
    assert stages.count("candidate-pairs") == 1
