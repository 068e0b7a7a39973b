"""Ranked lexical search against scores of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from macroseries.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, items, top=10):
    counts = [(i, Counter(terms(text))) for i, text in documents]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) for t in set(terms(text))}
        scores = []
        for i, c in counts:
            if i is not None and c:
                m = 10 + 90 * c.total() * n // total
                scores.append((-sum(w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items()), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return rows


def prose(draw, n):
    return " ".join(f"{draw.choice('Ka lo mi Éu pe ra'.split())}{int(draw.expovariate(0.05))}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    rows = [(i, prose(draw, draw.randrange(1, 60))) for i in range(600)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # more copies than a ball may hold
    rows += [(None, "ka1 ka2"), (5, "the same id"), (5, "the same id"), (2000, None), (2001, ""), (2002, " .,\x00"), (2003, "don't_stop\x7fNOW ñandú—x"), (2004, prose(draw, 50_000))]
    items = [(i, rows[7 * i][1]) for i in range(12)] + [(None, "ka1 KA2 same"), (50, None), (51, "absent"), (52, "the stop now ñandú—x"), (52, "the stop now ñandú—x")]
    return rows, items


def test_ranks_and_scores_equal_those_of_all_documents(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 8)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts[0]], "doc_id long, text string, score int, terms string")
    items = spark.createDataFrame([(i, t, 0) for i, t in texts[1]], "item_id long, text string, rank int")
    key = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    expected = sorted(ranked(*texts), key=key)
    assert sorted((tuple(r) for r in lexical_search.search_documents(docs, items).collect()), key=key) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1500)  # several blocks of items
    assert sorted((tuple(r) for r in lexical_search.search_documents(docs, items).collect()), key=key) == expected
    assert lexical_search.search_documents(docs.limit(0), items).count() == lexical_search.search_documents(docs, items.limit(0)).count() == 0


def test_balls_that_cannot_hold_a_better_document_are_not_scored():
    draw = np.random.default_rng(2)
    points = np.where(draw.random((5000, 20)) < 0.15, draw.integers(1, 1000, (5000, 20)), 0)
    points[::500] = 10 ** 6
    best = lexical_search.Best(10)
    assert lexical_search.search_balls(points, np.arange(5000), best) < 1000
    assert best.doc_ids.tolist() == list(range(0, 5000, 500)) and set(best.scores) == {20 * 10 ** 6}
