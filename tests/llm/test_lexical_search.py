"""Ranked search against scoring every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from finlake.llm import lexical_search
from finlake.llm.lexical_search import Best, Query, Vectors, ball_tree, benchmark_neighbours, rank_documents, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, top=20):
    counts = [(doc_id, Counter(words_of(text))) for doc_id, text in docs]
    counts = [(doc_id, words) for doc_id, words in counts if words]
    number, length = len(counts), sum(sum(words.values()) for _, words in counts)
    holding = Counter(word for _, words in counts for word in words)
    rows = set()
    for item_id, text in items:
        scored = []
        for doc_id, words in counts:
            m = 75 + 25 * sum(words.values()) * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[w] + 1))) *
                        (10**9 * words[w] // (1000 * words[w] + 12 * m)) for w in words_of(text))
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -minus) for rank, (minus, doc_id) in enumerate(sorted(scored)[:top], 1)}
    return rows


def corpus(seed, size):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 4))) for _ in range(200)]
    docs = [(i, " ".join(rng.choices(words, k=int(rng.paretovariate(0.8)) * 5 % 400))) for i in range(size)]
    docs += [(size + i, docs[7][1] + " extra" * (i % 3)) for i in range(150)]  # copies, with ties
    docs += [(5000, None), (5001, ""), (5002, "..!?"), (5003, "A-b_C\x7fd 日本 İi"), (5004, "aa " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(12)] + [(20, docs[7][1]), (21, "Extra, 日本"), (22, "unheard"), (23, " ")]
    return docs, items


@pytest.mark.parametrize("query_chars, tree_values", [(1_000_000, 2_000_000), (300, 500)])
def test_ranking(spark, scratch, monkeypatch, query_chars, tree_values):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(lexical_search, "TREE_VALUES", tree_values)
    docs, items = corpus(3, 700)
    spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, term int").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([*items, (None, "aa"), (30, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = benchmark_neighbours(spark, scratch)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, rows.collect())) == sorted(expected(docs, items))


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (5, "three")], "doc_id long, text string")
    found = rank_documents(docs, spark.createDataFrame([(1, "ONE")], "item_id int, text string")).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 4), (2, 4), (3, None)]


def test_no_rows(spark):
    docs, items = (spark.createDataFrame([(1, "one")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0


def test_search_skips_far_balls():
    rng = np.random.default_rng(1)
    # 25 groups of 80 documents that are nearly alike.
    term = np.concatenate([np.arange(8) + 40 * (i % 25) for i in range(2000)])
    values = Vectors(np.arange(0, 16_001, 8), term, 900 + rng.integers(1, 50, len(term)))
    scale = np.ones(1000)
    best, query = Best(5), Query(1, np.arange(80, 90), np.ones(10, np.int64), np.ones(10, np.int64))
    leaves = search(ball_tree(values, scale), list(range(2000)), query, scale, best)
    dense = np.zeros(1000, np.int64)
    dense[query.term] = 1
    scores = values.product(dense)
    assert sorted(best.pairs(), key=lambda p: (-p[0], p[1])) == sorted(((int(s), i) for i, s in enumerate(scores)), key=lambda p: (-p[0], p[1]))[:5]
    assert leaves <= 3  # of more than 30
