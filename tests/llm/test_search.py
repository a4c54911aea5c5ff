"""Vector search, document ranking and token alignment against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainloom.llm import alignment, nearest, ranking
from chainloom.llm.byte_pairs import byte_tokenizer
from chainloom.llm.pieces import MODEL

VECTORS = "vec_id long, embedding array<float>, vector string, rank int"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_nearest_vectors_equal_brute_force(spark):
    """Two clusters, a third of all rows equal, and vectors that can't take part."""
    pick = np.random.default_rng(1)
    rows = [(i, (pick.normal(i % 2 * 3, 1, 8) if i % 3 else np.full(8, 0.5)).tolist(), "clash", 7) for i in range(600)]
    rows += [(600, None, None, None), (601, [float("nan")] * 8, None, None), (602, [None] * 8, None, None), (603, [float("inf")] * 8, None, None), (None, [1.0] * 8, None, None)]
    table = spark.createDataFrame(rows, VECTORS)
    ids = np.arange(600)
    vectors = np.floor(np.array([np.float32(r[1]) for r in rows[:600]], float) * 256).astype(int)
    want = []
    for q in range(0, 600, 5):
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:4]
        want += [(q, n + 1, int(i), int(score[i])) for n, i in enumerate(order)]
    found = nearest.nearest(table.withColumn("vector", nearest.quantised(F.col("embedding"))), F.col("vec_id") % 5 == 0, k=4, pivots=5, block=50, queries_at_once=30)
    assert sorted(map(tuple, found.collect())) == want


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, [])], "vec_id long, vector array<int>")
    found = nearest.nearest(table, F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert nearest.nearest(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_far_vectors_are_not_compared(monkeypatch):
    """With well separated groups, the bound stops the search early."""
    compared = []
    products = nearest.inner_products
    monkeypatch.setattr(nearest, "inner_products", lambda v, q: compared.append(len(v)) or products(v, q))
    pick = np.random.default_rng(2)
    vectors = np.concatenate([pick.integers(-9, 9, (2000, 8)) + 1000 * np.eye(8, dtype=int)[g] for g in range(8)])
    far = np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in nearest.choose_pivots(vectors.astype(float), 8)], 1)
    squares = (vectors**2).sum(1)
    block = nearest.Block(pd.DataFrame({"vec_id": range(16_000), "vector": list(vectors), "square": squares, "far": list(far)}))
    ids, _ = block.best(5, vectors[5], squares[5], far[5], -np.inf, 5)
    assert (ids < 2000).all() and sum(compared) < 4000


def scores(texts: dict, item: str) -> list[tuple[int, int]]:
    """(-score, id) of all documents by the plain formula, best first."""
    words = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in texts.items()}
    words = {i: w for i, w in words.items() if w}
    n, total = len(words), sum(sum(w.values()) for w in words.values())
    out = []
    for i, w in words.items():
        norm = 75 + 25 * sum(w.values()) * n // total
        weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in v for v in words.values()) + 1)))
        out.append((-sum(weight(t) * (10**9 * w[t] // (1000 * w[t] + 12 * norm)) for t in item.lower().split()), i))
    return sorted(x for x in out if x[0])


def test_ranking_equals_the_formula(spark):
    """Frequent and rare words, copies that tie, texts without terms, and items with repeats."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(pick.choices(words, [1 / (j + 1) for j in range(60)], k=pick.randrange(1, 60))) for i in range(500)}
    texts |= {i: texts[7] for i in range(500, 600)} | {600: None, 601: "", 602: "!? -", 603: "W1,w2;É w1", 604: "w3 " * 50_000}
    items = {1: "w1 w2 w40 w40", 2: "w59", 3: "é nothing", 4: "absent", 5: None, 6: texts[7]}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = [(i, n + 1, d, -s) for i, t in items.items() for n, (s, d) in enumerate(scores(texts, t or "")[:10])]
    for settings in ({}, {"items_at_once": 2, "tree": 100}):
        assert sorted(map(tuple, ranking.rank(docs, asked, k=10, **settings).collect())) == want
    assert ranking.rank(docs.limit(0), asked).collect() == [] == ranking.rank(docs, asked.limit(0)).collect()


def test_documents_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (9, "a b"), (3, "a b")], "doc_id long, text string")
    found = ranking.rank(docs, spark.createDataFrame([(1, "a")], "item_id long, text string"))
    assert [r["doc_id"] for r in found.orderBy("rank").collect()] == [3, 9, None]


def test_long_blank_runs_equal_the_library(plain_tokenizer):
    run = " " * 1_500_000
    for text in (run, f"a{run}b", f"x\n{run}", f"{run}\n\n　é" + "\n" * 60_000 + "!"):
        assert byte_tokenizer().encode(text).tolist() == plain_tokenizer.encode(text, add_special_tokens=False).ids
    marked = f"{run}<|endoftext|>{run}x<|endoftext|>"
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert byte_tokenizer().encode(marked, special=True).tolist() == library.encode(marked, add_special_tokens=False).ids


def merged(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> tuple[list, list]:
    """Links and groups of two tokenizations, by walking along both."""
    links, groups, i, j = [], [([a[0]], [b[0]])], 0, 0
    end_a, end_b = size_a[0], size_b[0]
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        i, j = i + step_a, j + step_b
        if i == len(a):
            return links, groups
        if step_a and step_b:
            groups.append(([], []))
        if step_a:
            groups[-1][0].append(a[i])
            end_a += size_a[i]
        if step_b:
            groups[-1][1].append(b[j])
            end_b += size_b[j]


def test_alignment_equals_a_walk_along_both(spark, plain_tokenizer):
    texts = ["a plain text about tokenizers", "a plain text", "  leading  blanks\tand\nlines ", "naïve 😀 日本語 <|endoftext|> </s>", "marks ▁ are lost", "", None, "tokenizers " * 30_000, "plain"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    own = byte_tokenizer().token_bytes
    cut: dict = {}
    for i, text in enumerate(texts):
        a, b = plain_tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text or "")
        second = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(model.id_to_piece, b)]
        if text and b"".join(second) == f" {text}".encode():
            cut[i] = (a, b, *merged(a, b, [len(own[t]) for t in a], list(map(len, second))))
    assert set(cut) == {0, 1, 2, 3, 7, 8}
    held = Counter(pair for *_, links, _ in cut.values() for pair in set(links))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    for r in alignment.align_documents(docs, block_chars=40).collect():
        a, b, links, groups = cut.get(r["doc_id"], ([], [], [], []))
        printed = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(links))
        assert r["groups_sha256"] == (hashlib.sha256(printed.encode()).hexdigest() if a else "")
        assert (r["n_best"], r["count_sum"]) == (sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
    assert alignment.align_documents(docs.limit(0)).collect() == []
