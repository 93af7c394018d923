"""Token counts, the source mix, token shards and nearest neighbours."""

from __future__ import annotations

import glob
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from campusflow.llm import token_shards
from campusflow.llm.mixing import mix_documents, plan_mix, shard_counts, targets
from campusflow.llm.neighbours import hilbert_index, nearest
from campusflow.llm.permutation import permute
from campusflow.llm.stored import stored
from campusflow.llm.token_counts import PieceCounter, Vocabulary, read_vocabulary, token_counts
from campusflow.llm.token_shards import Encoder, read_ranks, write_training_order


def tokenizer(pieces, fallback):
    """The same vocabulary in a tokenizer library."""
    least = min(pieces.values())
    rest = [("<unk>", least)] + [(f"<0x{k:02X}>", least) for k in range(256) if fallback]
    out = Tokenizer(models.Unigram(rest[:1] + list(pieces.items()) + rest[1:], 0, byte_fallback=fallback))
    out.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return out


@pytest.mark.parametrize("fallback", [False, True])
def test_counts_equal_a_tokenizer_with_many_ties(fallback):
    draw = random.Random(4)
    for _ in range(60):
        pieces = {"".join(draw.choice("ab▁") for _ in range(draw.randint(1, 3))): -float(draw.randint(1, 4)) for _ in range(8)}
        counter, known = PieceCounter(Vocabulary(pieces, fallback)), tokenizer(pieces, fallback)
        for _ in range(6):
            text = "".join(draw.choice("ab c\né") for _ in range(draw.randint(0, 9)))
            assert counter.count(text) == (len(known.encode(text).ids) if text else 0), (pieces, text)


def test_counts_of_rows(docs):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known, texts = tokenizer(vocabulary.pieces, True), ["A plain text.\nTwo  lines", "é 日本 🙂", "word " * 5000]
    got = {r.id: r.n_tokens for r in token_counts(docs([*enumerate(texts), (7, None), (8, "")]), vocabulary).collect()}
    assert got == {k: len(known.encode(t).ids) for k, t in enumerate(texts)} | {7: 0, 8: 0}


def test_permutation_reaches_every_place_once():
    for size in (1, 2, 3, 5, 16, 17, 1000):
        assert sorted(permute(np.arange(size), size, 3)) == list(range(size))
    assert (permute(np.arange(1000), 1000, 1) != permute(np.arange(1000), 1000, 2)).mean() > 0.9


def test_targets_stop_at_twice_the_size():
    assert targets({"b": 100, "a": 10, None: 100}) == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}
    assert targets({}) == {} and targets({"a": 0}) == {"a": 0.0}


def test_shards_share_out_the_quotas():
    quotas = np.array([1000, 50, 0, 333])
    drawn = [shard_counts(quotas, 7, k) for k in range(7)]
    assert (sum(here for _, here in drawn) == quotas).all()
    assert all((before == sum((h for _, h in drawn[:k]), np.zeros(4, int))).all() for k, (before, _) in enumerate(drawn))


def test_shards_of_a_very_large_mix_meet_the_quotas():
    quotas = np.array([6 * 10**12, 0, 3, 2 * 10**12, 10**9])
    shards = int(quotas.sum()) // 16_384
    before, here = shard_counts(quotas, shards, 0)
    assert not before.any() and here.sum() == 16_384 and abs(here[0] - 12_286) < 600
    before, here = shard_counts(quotas, shards, shards - 1)
    assert (before + here == quotas).all() and (here >= 0).all()


def test_mix_meets_its_targets(spark, docs, scratch):
    draw = random.Random(1)
    rows = [(k, " ".join(f"w{k}_{n}" for n in range(draw.randint(0, 400))), "en", draw.choice(["a", "a", "b", None])) for k in range(120)] + [(500, None, None, "a")]
    docs(rows).write.parquet(scratch + "/docs")
    own = spark.read.parquet(scratch + "/docs")
    plan, parts = plan_mix(own)
    taken = parts.groupBy("row").agg(F.sum(F.expr("words * uses")).alias("taken"))
    got = plan.join(taken, "row", "left").fillna(0, "taken").collect()
    assert len(got) == 121 and all(r.taken <= 2 * r.size for r in got)
    for target in {r.target for r in got}:
        assert abs(sum(r.taken for r in got if r.target == target) - target) <= 130
    mixed = mix_documents(own)
    assert mixed.columns == own.columns
    words, texts = {r.id: r.taken for r in got}, {r[0]: r[1] for r in rows}
    seen = dict.fromkeys(words, 0)
    for r in mixed.collect():
        seen[r.doc_id] += len(r.text.split())
        assert set(r.text.split()) <= set(texts[r.doc_id].split())
    assert seen == words


@pytest.fixture
def other_splits(spark):
    """Split files as with another number of cores from the call on."""
    names = ["spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name, None) for name in names}
    spark.conf.set(names[1], "1")
    spark.conf.set(names[0], "2")
    yield lambda: spark.conf.set(names[0], "9")
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_groups(docs, path):
    """600 documents in two files of several row groups."""
    texts = {k: " ".join(f"w{k}_{n}" for n in range(1 + k % 50)) for k in range(600)}
    docs([(k, t, "en", "ab"[k % 2]) for k, t in texts.items()]).repartition(2).write.option("parquet.block.size", 4096).parquet(path)
    return texts


def test_mix_when_cores_change(spark, docs, scratch, other_splits):
    texts = small_groups(docs, scratch + "/docs")
    mixed = mix_documents(spark.read.parquet(scratch + "/docs"))
    expected = sorted((r.doc_id, r.text) for r in mixed.collect())
    other_splits()
    got = sorted((r.doc_id, r.text) for r in mixed.select("*").collect())
    assert got == expected and all(set(text.split()) <= set(texts[k].split()) and text for k, text in got)


def test_shards_when_cores_change(spark, docs, scratch, other_splits, monkeypatch):
    texts = small_groups(docs, scratch + "/docs")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

    def then_change(df, label, **options):
        out = stored(df, label, **options)
        other_splits()
        return out
    monkeypatch.setattr(token_shards, "stored", then_change)
    placed = write_training_order(spark.read.parquet(scratch + "/docs"), ranks, scratch + "/shards", sequence_tokens=64)
    assert placed.count() == len(texts) and spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_shards_read_back(spark, docs, scratch):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = {k: t for k, t in enumerate(["Two words", None, "", "A\nline  and é 日本 " * 40, "word " * 3000, *(f"text {k}" for k in range(60))])}
    docs(texts.items()).repartition(3).write.parquet(scratch + "/docs")
    placed = write_training_order(spark.read.parquet(scratch + "/docs"), ranks, scratch + "/shards", sequence_tokens=64, shard_sequences=16, seed=9).collect()
    slots, record = {}, [("ids", "<u2", 64), ("end", "u1")]
    for path in glob.glob(scratch + "/shards/shard=*/*.txt"):
        first = int(path.split("shard=")[1].split("/")[0]) * 16
        slots |= {first + k: r["ids"] for k, r in enumerate(np.fromfile(path, dtype=record))}
    assert sorted(slots) == list(range(len(slots)))
    stream = np.concatenate([slots[k] for k in permute(np.arange(len(slots)), len(slots), 9)])
    encoding = Encoder(ranks).encoding
    for r in placed:
        ids = stream[r.sequence * 64 + r.position:][:r.n_tokens + 1]
        assert ids[-1] == ranks.end and encoding.decode(ids[:-1].tolist()) == (texts[r.id] or "")
    assert len(placed) == len(texts)


def test_words_encode_like_whole_texts():
    encoder, draw = Encoder(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))), random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "b ", " ", "\n", "the", "12", ".", "'s", "\t", "é"]) for _ in range(draw.randint(0, 8)))
        assert encoder.encode(text) == encoder.whole(text), text


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    places = hilbert_index(cells, 3)
    assert sorted(places) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1).max() == 1


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(30, 16))
    vectors = centres[draw.integers(0, 30, 9000)] + draw.normal(size=(9000, 16)) * 0.4
    vectors[5000:5040] = vectors[0]  # ties
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] * 16), (9005, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest(rows, F.col("vec_id") % 50 == 0).toPandas()
    assert set(got["query_id"]) == set(range(0, 9000, 50)) and (got.groupby("query_id").size() == 20).all()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        assert np.allclose(own["score"], scores[own["id"]]) and query not in set(own["id"])
        assert list(own["id"]) == [i for _, i in sorted(zip(-own["score"], own["id"]))]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(9000), -scores))[:20]) & set(own["id"]))
    assert hits >= 0.9 * len(got)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert nearest(rows.where("false"), F.lit(True)).count() == 0
