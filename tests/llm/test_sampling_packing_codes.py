"""Importance resampling, packing and vector codes against brute force.  All rows are made up for the tests."""

import hashlib
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tables import data_dir
from tokenizers import Tokenizer

from ledgerline.llm import packing, resampling, vector_codes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LONG = " ".join(random.Random(5).choice(["Grün", "tree", "42", "x\ty", "Σίσυφος", "it's"]) for _ in range(300_000))
TEXTS = [None, "", " .,-\n", "One word", "One word", "naïve CAFÉ-été 12_3 a b", "the river runs " * 30, "the river sleeps " * 8, "z" * 3_000_000, LONG,
         *(" ".join(random.Random(i).choices(["alpha", "beta", "river", "the", "Stone", "ωμέγα"], k=15 + i % 20)) for i in range(80))]


def brute_ranks(texts, target, longest, buckets, percent, least):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [features(x) for x in texts]
    s, t = Counter(b for _, x in found for b in x), Counter(b for x in target for b in features(x)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in s}
    rows = []
    for i, (words, buckets_of) in enumerate(found):
        weight = sum(gain[b] for b in buckets_of) // len(buckets_of) if buckets_of else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(buckets_of), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    best = sorted((-r[4], r[0]) for r in rows if r[1] >= least)
    rank = {i: n + 1 for n, (_, i) in enumerate(best[:percent * len(best) // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_match_brute_force(spark, documents, longest):
    target = ["the river runs by the stone", None, "RIVER stone"]
    docs = documents(enumerate(TEXTS)).repartition(3)
    found = resampling.importance_ranks(docs, documents(enumerate(target)), percent=30, longest=longest, buckets=500)
    assert {tuple(r) for r in found.collect()} == brute_ranks(TEXTS, target, longest, 500, 30, 20)


def test_resampling_of_odd_tables(spark, documents):
    docs = documents(enumerate(TEXTS))
    empty = docs.where("false")
    assert resampling.importance_ranks(empty, empty).count() == 0
    unlike = resampling.importance_ranks(docs, empty, percent=100).collect()
    assert sorted(r["rank"] for r in unlike if r["rank"]) == list(range(1, sum(r.n_words >= 20 for r in unlike) + 1))
    drawn = resampling.resample(docs, docs, percent=50)
    assert drawn.columns == docs.columns and 0 < drawn.count() < len(TEXTS) / 2
    repeated = documents([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)])
    assert resampling.importance_ranks(repeated, repeated, percent=100, least_words=0).select("rank").distinct().count() == 4


def test_drawn_documents_resemble_the_target(documents):
    plain, wanted = "a word of no interest here " * 5, "rivers and stones under old bridges " * 5
    docs = documents((i, wanted if i % 10 == 0 else plain) for i in range(400))
    drawn = resampling.resample(docs, documents([(0, wanted)])).collect()
    assert len(drawn) == 40 and sum(r.text == wanted for r in drawn) > 20


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_pieces_hold_the_ids_of_whole_texts(documents, tokenizer_file):
    texts = [*TEXTS[:8], LONG, "a" * 200_000, "x́ ́y  \r\n\x1c<|endoftext|> ' À.B c\' Ünï--é!! \u212aÅ\u212b, ẞs İ; ÿ÷ x_1 D\'S. l\'été,", "word " * 4095, "word " * 4096, *TEXTS[10:]]
    docs = documents([*enumerate(texts), (None, "without id"), (3, "an id that repeats, with another text")])
    found = packing.in_sequences(packing.decompose(docs, tokenizer_file)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = sorted((r for r in found if r.doc_id == i and (i != 3 or r.doc_tokens == len(expected))), key=lambda r: r.start)
        assert [x for r in pieces for x in r.token_ids] == expected
        assert [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces)])[:-1])
        assert all(r.doc_tokens == len(expected) and r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4")) for r in pieces)
    assert all(r.length == len(r.token_ids) <= 4096 and r.length & r.length - 1 == 0 and r.offset == 0 for r in found)
    assert len({r.sequence_id for r in found}) == len(found)
    assert [r.length for r in sorted(found, key=lambda r: r.sequence_id)] == sorted(r.length for r in found)
    assert packing.in_sequences(packing.decompose(docs.where("false"), tokenizer_file)).count() == 0


def test_binary_lengths():
    assert packing.binary_lengths(2 * 4096 + 9, 4096) == [4096, 4096, 8, 1]
    assert packing.binary_lengths(4096, 4096) == [4096] and packing.binary_lengths(7, 4) == [4, 2, 1]


def brute_codes(rows, parts, entries, rounds, scale):
    """rows: id and vector, in the order of their ids."""
    whole = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    width = len(whole[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in whole[:entries]] for p in range(parts)]

    def nearest(v, p):
        part = v[p * width:(p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            held = [[] for _ in books[p]]
            for _, v in whole:
                held[nearest(v, p)[1]].append(v[p * width:(p + 1) * width])
            books[p] = [[sum(x) // len(x) for x in zip(*h, strict=True)] if h else e for h, e in zip(held, books[p], strict=True)]
    found = {(i, bytes(nearest(v, p)[1] for p in range(parts)), sum(nearest(v, p)[0] for p in range(parts))) for i, v in whole}
    return found, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


@pytest.mark.parametrize("entries, parts", [(16, 2), (5, 4), (1, 8)])
def test_codes_match_brute_force(spark, entries, parts, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_NUMBERS", 8 * 900)
    rng = random.Random(entries)
    centres = [[rng.uniform(-2, 2) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.02) for x in rng.choice(centres)]) for i in range(1500)] + [(i, centres[0]) for i in range(1500, 2500)]
    rows += [(i, [rng.choice([-0.5, 0.25, 0.0]) for _ in range(8)]) for i in range(2500, 2700)]
    odd = [(-1, None), (-2, [None] * 8), (-3, [float("nan")] * 8), (-4, [float("-inf")] * 8), (9999, [1.0]), (9998, [])]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows + odd], "vec_id long, embedding array<double>, rows string, error int")
    codes, books = vector_codes.compress(table.repartition(3), keep=["rows"], parts=parts, entries=entries, rounds=4)
    expected, digest = brute_codes(rows, parts, entries, 4, 4096)
    assert {(r.vec_id, bytes(r.code), r[3]) for r in codes.collect()} == expected
    assert books.sha256() == digest


def test_codes_of_small_and_odd_tables(spark):
    kind = "vec_id long, embedding array<float>"
    empty, _ = vector_codes.compress(spark.createDataFrame([], kind))
    assert empty.columns == ["vec_id", "code", "error"] and empty.count() == 0
    few, _ = vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (None, [0.0] * 3), (2, [5.0])], kind))
    assert sorted((r.vec_id is None, r.error) for r in few.collect()) == [(False, 0), (False, 0), (True, 0)]
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress(spark.createDataFrame([(1, [1e30])], kind))


def test_registered_tables(spark):
    """The digests that the queries add to the operators' results."""
    source = data_dir("sf0.001")
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").orderBy("vec_id").collect()
    expected, digest = brute_codes([(r.vec_id, r.embedding) for r in vectors], 8, 16, 6, 4096)
    label = {r.vec_id: r.label for r in vectors}
    total = Counter()
    for i, _, error in expected:
        total[label[i]] += error
    found = vector_codes.embedding_codes(spark, source).collect()
    assert {tuple(r) for r in found} == {(i, code.hex(), error, total[label[i]], digest) for i, code, error in expected}
    docs, target = ([r.text for r in spark.read.parquet(f"{source}/{n}.parquet").orderBy(k).collect()] for n, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    ranks = resampling.benchmark_like_documents(spark, source).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert {tuple(r) for r in ranks.collect()} == brute_ranks(docs, target, 1, 10_000, 10, 20)
    packed = packing.packed_documents(spark, source)
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
