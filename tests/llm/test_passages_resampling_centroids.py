"""Shared passages, target resampling and centroid clustering against plain-Python answers, on rows made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from reelhist.llm import centroids, jobs, resampling, shared_passages
from reelhist.llm.rolling import Rolling

SCHEMA = "doc_id long, text string, row_key string, id int, spans string, n_words int, `rank` int, score string, own int"
EXTRA = ("x", 1, "y", 2, 3, "z", 4)


def made_up(seed, n, words=60):
    rng = random.Random(seed)
    return [f"Word{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    passage, short = made_up(1, 40, 1000), made_up(2, 9, 1000)
    rows = [passage, made_up(3, 50) + passage + made_up(4, 5), made_up(5, 7) + passage[:20] + made_up(6, 7) + passage[10:],
            made_up(7, 9) + short + made_up(8, 9), made_up(9, 9) + short + made_up(10, 9), passage[:12], passage[:13],
            ["a"] * 40, ["a"] * 30 + ["b"], made_up(11, 4000, 5), made_up(12, 3000, 5), ["x" * 3000] * 20, passage + passage]
    texts = [" ".join(r) for r in rows]
    return texts + [texts[1].replace(" ", "\t\n "), None, "", " \n", "ÜBER naïve 日本 12", texts[0], texts[0].upper(), "É\x1cÉ " * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, *EXTRA) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def cut(rows, length=13):
    """By id: words, and whether each one lies in a window that a smaller id holds."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = words_of(text)
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k:k + length]), i)
    out = {}
    for i, text in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < i:
                gone[k:k + length] = [True] * length
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("length", [13, 5, 2])
def test_shared_passages(docs, texts, length):
    got = shared_passages.cut_shared(docs, length).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == cut([(i * 3, t) for i, t in enumerate(texts)], length)
    for r in got:
        assert r.n_removed == sum(s.end - s.start for s in r.spans)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_shared_passages_of_rows_without_own_id(spark, texts):
    rows = [(None, texts[0]), (None, texts[0]), (4, texts[0]), (4, texts[0] + " more"), (9, "q " + texts[0])]
    got = shared_passages.cut_shared(spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == sorted(
        [(0, ""), (0, ""), (4, texts[0]), (4, texts[0] + " more"), (9, "q")])
    assert shared_passages.cut_shared(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_passage_in_many_documents_costs_its_places(spark):
    """Many documents share ten words in differing surroundings, and pairs of them share more."""
    core = " ".join(made_up(20, 10, 1000))
    rows = [(i, f"{i} {i} l{i // 2} l {core} r r{i // 2} {i} {i}") for i in range(600)]
    got = shared_passages.cut_shared(spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == cut(rows)


def test_words_across_blocks_hash_alike(monkeypatch):
    text = " ".join(made_up(13, 200)).encode() + b" " + b"long" * 90 + b" end"
    data, offsets = np.frombuffer(text * 2, np.uint8), np.array([0, len(text), 2 * len(text)])
    whole = shared_passages.word_hashes(data, offsets, Rolling(1 << 20))
    monkeypatch.setattr(shared_passages, "_CHUNK", 64)
    blocks = shared_passages.word_hashes(data, offsets, Rolling(1 << 20))
    assert (whole[0] == blocks[0]).all() and (whole[1] == blocks[1]).all()
    assert len(set(whole[0].tolist())) == len(set(text.split())) and whole[1].tolist() == [0, 202, 404]


def expected_sample(rows, target, longest, buckets, least, percent):
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % buckets
                            for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    own, wanted = [features(t) for _, t in rows], [b for t in target for b in features(t)[1]]
    corpus = [b for _, f in own for b in f]
    gain = [math.floor(1000 * math.log((wanted.count(b) + 1) * (len(corpus) + buckets) / ((corpus.count(b) + 1) * (len(wanted) + buckets))))
            for b in range(buckets)]
    out = {}
    for (i, _), (n, f) in zip(rows, own):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n]
    drawn = sorted((i for i in out if out[i][4] >= least), key=lambda i: (-out[i][2], i))
    for place, i in enumerate(drawn[:percent * len(drawn) // 100], 1):
        out[i][3] = place
    return {i: tuple(v[:4]) for i, v in out.items()}


@pytest.mark.parametrize("longest, block", [(1, 1 << 18), (3, 1 << 18), (3, 7), (2, 1)])
def test_resampling(spark, docs, texts, longest, block, monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK", block)
    # Blocks of a few words test what one block hands to the next.
    rows = [t.encode() for t in texts if t]
    found = [(int(t), int(v)) for texts_, values, _ in resampling.hashed_features(rows, longest) for t, v in zip(texts_, values)]
    want = []
    for i, t in enumerate(rows):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", t.lower())
        want += [(i, zlib.crc32(b" ".join(words[k:k + n]))) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    assert sorted(found) == sorted(want)
    if block > 7:
        target = [texts[0], None, "word1 Word2 word3"]
        got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 50, longest, 97).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected_sample(
            [(i * 3, t) for i, t in enumerate(texts)], target, longest, 97, 20, 50)


def test_resampling_odd_tables(spark, texts):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, nothing).count() == 0
    rows = spark.createDataFrame([(i, t, *EXTRA) for i in (None, 1, 1) for t in texts[:3]], SCHEMA)
    got = resampling.resample(rows, nothing, 100).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 10))


def expected_clusters(rows, k, rounds, seed=1):
    """Exhaustive comparison of all vectors with all centroids."""
    x = np.array([[math.floor(64 * c) for c in v] for _, v in rows])
    start = sorted(range(len(rows)), key=lambda r: (hashlib.sha256(f"{seed}:{rows[r][0]}".encode()).hexdigest(), rows[r][1]))[:k]
    c = x[start]
    for _ in range(rounds):
        own = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
        c = np.array([x[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else c[j] for j in range(len(c))])
    far = ((x[:, None] - c) ** 2).sum(axis=2)
    own, least = far.argmin(axis=1), far.min(axis=1)
    return {rows[r][0]: (own[r], least[r], least[own == own[r]].sum(), least.sum(),
                         hashlib.sha256(",".join(map(str, c[own[r]])).encode()).hexdigest()) for r in range(len(rows))}


@pytest.mark.parametrize("k, dimensions, rounds, spread", [(16, 6, 3, 1.0), (5, 2, 6, 0.1), (40, 3, 2, 9.0), (1, 4, 2, 1.0), (90, 2, 3, 1.0)])
def test_clusters(spark, k, dimensions, rounds, spread):
    """Small whole numbers give many ties, and some vectors repeat."""
    rng = np.random.default_rng(k)
    good = [(i, [float(c) for c in v]) for i, v in enumerate(rng.normal(0, spread, (80, dimensions)))]
    good += [(80 + i, list(v)) for i, (_, v) in enumerate(good[:9])]
    bad = [(100, None), (101, []), (102, [math.nan] * dimensions), (103, [None] * dimensions), (104, [1.0] * (dimensions + 1)),
           (105, [math.inf] + [0.0] * (dimensions - 1)), (106, [1e300] * dimensions)]
    df = spark.createDataFrame([(*r, "x", 1) for r in good + bad], "vec_id long, embedding array<double>, own string, v int").repartition(3)
    got = centroids.cluster(df, k, rounds, dimensions).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == expected_clusters(good, k, rounds) and len(got) == len(good)


def test_no_vectors_no_clusters(spark):
    assert centroids.cluster(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).count() == 0


def test_jobs_return_their_columns(spark, small_dir):
    cut_rows = jobs.texts_without_shared_passages(spark, small_dir).collect()
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in cut_rows} == {
        i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in cut(rows).items()}
    sample = jobs.benchmark_like_sample(spark, small_dir)
    assert sample.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    long_enough = sum(len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) >= 20 for _, t in rows)
    assert sample.filter("`rank` is not null").count() == long_enough // 10
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in jobs.vector_clusters(spark, small_dir).collect()} == expected_clusters(vectors, 16, 3)
