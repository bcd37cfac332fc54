"""Ranked search against a plain loop over all documents; texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, keep=10):
    read = [(i, Counter(terms(t))) for i, t in docs]
    N, L = sum(bool(c) for _, c in read), sum(sum(c.values()) for _, c in read)
    df = Counter(w for _, c in read for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, c in read:
            m = 100 - 75 + 75 * sum(c.values()) * N // L
            score = 0
            for w in terms(text):
                if c[w]:
                    weight = math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1)))
                    score += weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out)


@pytest.mark.parametrize("item_bytes", [search.ITEM_BYTES, 40])
def test_ranking_equals_a_plain_loop(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)  # with few bytes, items are searched for in many blocks
    rng = random.Random(2)
    words = ["Ann", "ann", "été", "ÉTÉ", "x1", "of", "the", "the", "the", "naïve", "b_c", "日本"]
    docs = [(i, "".join(rng.choice(words) + rng.choice([" ", "-", "\x7f", ". "]) for _ in range(rng.randint(1, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "--"), (203, docs[0][1]), (204, "ann " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)] + [(20, "nothing here"), (21, "")]
    found = search.search_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long").repartition(3),
        spark.createDataFrame([*items, items[0], (22, None)], "item_id long, text string"),
    )
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, items)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "ann"), (1, "ann bo"), (2, "bo")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "ann")], "item_id long, text string")
    assert [r.doc_id for r in search.search_documents(docs, items).collect()] == [1]
    assert search.search_documents(docs.limit(0), items).collect() == []
    assert search.search_documents(docs, items.limit(0)).collect() == []
