"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranking(docs: dict[int, str | None], query: str | None, most: int) -> list[tuple[int, int]]:
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs.items()}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(map(Counter.total, counts.values()))
    scores = []
    for doc_id, held in counts.items():
        score = 0
        for term in set(terms(query)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            score += weight * (10**9 * held[term] // (1000 * held[term] + 20 * (50 + 50 * held.total() * n_docs // n_terms)))
        if score > 0:
            scores.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(scores)[:most]]


def test_equals_scoring_everything(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "PLACES", 16)  # so that terms share places
    monkeypatch.setattr(search, "QUERIES", 5)
    rng = np.random.default_rng(7)
    vocabulary = [f"{letter}{i}" for i in range(30) for letter in "äBc"]
    texts = {i: " -\n".join(rng.choice(vocabulary, rng.integers(1, 40))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " .,;", 303: texts[5], 304: texts[5].upper(), 305: "ÄB c1 " * 30_000}
    queries = {i: " ".join(rng.choice(vocabulary, 6)) for i in range(12)} | {12: None, 13: "?!", 14: "nowhere", 15: texts[5]}
    docs = documents([(i, text, "en", "a") for i, text in texts.items()]).repartition(5)
    asked = spark.createDataFrame([*queries.items(), (0, queries[0])], "item_id long, text string")
    found = search.best_documents(docs, asked, 20).orderBy("item_id", "rank").collect()
    for item, query in queries.items():
        rows = [row for row in found if row["item_id"] == item]
        assert [(row["doc_id"], row["score"]) for row in rows] == plain_ranking(texts, query, 20)
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))


def test_empty_tables(spark, odd):
    queries = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert search.best_documents(odd.limit(0), queries).count() == 0
    assert search.best_documents(odd, queries.limit(0)).count() == 0
    assert {row["doc_id"] for row in search.best_documents(odd, queries).collect()} == {1, 2, 8}
