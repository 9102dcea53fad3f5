"""Ranked search against plain scoring of every document, on texts that the tests make up."""

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from arrears.llm import lexical_search

LOWER = {k: k + 32 for k in range(65, 91)}
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute(texts, items, top=10):
    found = [(doc_id, Counter(TERMS.findall((text or "").translate(LOWER)))) for doc_id, text in texts]
    n_documents, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holding = Counter(term for _, c in found for term in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(TERMS.findall((text or "").translate(LOWER)))
    rows = set()
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, c in found:
            m = 10 + 90 * sum(c.values()) * n_documents // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]), doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(
            sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:top], 1)}
    return rows


def test_ranks_equal_plain_scoring(spark, monkeypatch):
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "ça", "X1", "中文"]
    weights = [1 / (k + 1) for k in range(64)]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randrange(1, 60))) for _ in range(600)]
    texts += [texts[0]] * 300 + [None, "", "... !", texts[1].upper(), "É" * 9, "w0_w1\x1cw2\x00w3"]
    documents = [*enumerate(texts), (None, texts[2])]
    items = [(f"i{k}", ", ".join(draw.choices(vocabulary, k=12))) for k in range(30)]
    items += [("i0", "w1 w2"), ("i1", items[1][1]), ("none", "unheard"), ("null", None), (None, "w5 W7"), ("copies", texts[0])]
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("score", "terms", "rank")}).repartition(4)
    wanted = spark.createDataFrame(items, "item_id string, text string")
    expected = brute(documents, items)
    assert set(map(tuple, lexical_search.search_documents(df, wanted).collect())) == expected
    # The same in many blocks of items and small portions of documents.
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)
    monkeypatch.setattr(lexical_search, "CELLS", 200)
    assert set(map(tuple, lexical_search.search_documents(df, wanted).collect())) == expected


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id long, text string")
    assert lexical_search.search_documents(documents, items.limit(0)).count() == 0
    assert lexical_search.search_documents(documents.limit(0), items).count() == 0
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search_documents(documents, items).collect()] == [(7, 1, 1)]
