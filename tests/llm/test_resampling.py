"""Checksums of many spans, and importance resampling, against plain versions on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from meterflow.llm.crc import BLOCK, crc32_spans
from meterflow.llm.resampling import importance_sample

BUCKETS = 50


def test_checksums_equal_zlib():
    rng = np.random.default_rng(1)
    content = rng.integers(0, 256, 40_000).astype(np.uint8)
    sizes = [*range(1, 3 * BLOCK + 3), 10_000, 39_999, 40_000]
    start = np.array([rng.integers(0, 40_001 - n) for n in sizes])
    end = start + sizes
    assert crc32_spans(content, start, end).tolist() == [zlib.crc32(content[a:b].tobytes()) for a, b in zip(start, end)]
    assert len(crc32_spans(content, start[:0], end[:0])) == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_sample(rows, target):
    corpus, wanted = Counter(b for _, t in rows for b in features(t)[1]), Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(BUCKETS)]
    found, able = {}, []
    for key, text in rows:
        n, grams = features(text)
        weight = sum(gains[b] for b in grams) // len(grams) if grams else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found[key] = [len(grams), weight, score, None]
        able += [(-score, key)] if n >= 20 else []
    for rank, (_, key) in enumerate(sorted(able)[: len(able) * 25 // 100], 1):
        found[key][3] = rank
    return found


def test_draw_equals_a_plain_version(spark):
    rng = random.Random(4)
    pool = ["Alpha", "beta2", "γάμμα", "delta_x", "x" * 200, "it's", "ÉTÉ", "omega"]
    rows = [(k, " ".join(rng.choices(pool, k=rng.randint(15, 60)))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, " \n?!"), (203, rows[0][1]), (204, "word " * 30_000), (205, "end"), (206, "one\x00two\x7fthree")]
    target = ["omega beta2 omega", None, "", "alpha alpha " * 20]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, rank int").repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in importance_sample(docs, benchmark, buckets=BUCKETS).collect()}
    assert found == plain_sample(rows, target)
    assert sum(r[3] is not None for r in found.values()) > 40


def test_repeated_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "w " * 30)] * 4 + [(1, "w " * 30)] * 4, "doc_id long, text string")
    none = docs.where("false")
    assert sorted(r["rank"] for r in importance_sample(docs, none).collect() if r["rank"]) == [1, 2]
    assert importance_sample(none, docs).count() == 0
