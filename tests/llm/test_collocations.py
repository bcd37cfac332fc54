"""Phrase mining against a count of every phrase in plain Python; texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from tarmac.llm import collocations


def brute_force(rows, least, keep):
    f, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3, 4):
                f.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *words), a in candidates.items():
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        inside = any(
            other[0] == lang
            and len(other) - 1 > len(words)
            and any(list(other[i : i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
            and 100 * b >= 80 * a
            for other, b in candidates.items()
        )
        if not inside:
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        seen[lang] += 1
        if seen[lang] <= keep:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


def mined(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string, n long, phrase string").repartition(3)
    return sorted(tuple(r) for r in collocations.mine_phrases(docs, **options).collect())


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "über", "a", "x#1", "état"]
    rows = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(40))
        rows.append((text + " new york city hall", ["en", "fr", None][i % 3], i, "x"))
    rows += [("de en xx de en", lang, 0, "x") for lang in ("de", "en", "xx") for _ in range(4)]  # words that name languages
    rows += [(None, "en", 0, None), ("", None, 0, None), (rows[0][0], "en", 0, "x"), ("new york " * 30_000, "xx", 1, "x")]
    for keep in (2000, 7):
        assert mined(spark, rows, least=4, keep=keep) == brute_force([r[:2] for r in rows], 4, keep)


def test_no_documents_have_no_phrases(spark):
    assert mined(spark, []) == []


def test_filters_keep_every_phrase_and_merge():
    rng = np.random.default_rng(3)
    phrases = rng.integers(0, 2**63, (500, 3)).astype(np.uint64)
    phrases[100:300] = phrases[:200]
    assert np.array_equal(collocations.permuted(collocations.permuted(phrases)), phrases)
    keys, counts = collocations.counted(collocations.permuted(phrases), np.ones(500, np.int64))
    assert counts.sum() == 500 and len(keys) == 400
    for shard_bytes in (1, 2, 3):
        read = [collocations.read_filter(*x, shard_bytes) for x in collocations.filter_shards(keys, counts, shard_bytes)]
        assert np.array_equal(np.concatenate([k for k, _ in read]), keys)
        assert np.array_equal(np.concatenate([n for _, n in read]), counts)


def test_phrases_with_equal_first_numbers_are_counted_apart():
    keys = np.array([[7, 2], [7, 1], [7, 2], [3, 9]], np.uint64)
    distinct, counts = collocations.counted(keys, np.ones(4, np.int64))
    assert distinct.tolist() == [[3, 9], [7, 1], [7, 2]] and counts.tolist() == [1, 1, 2]


def test_shards_stay_small_however_large_the_corpus():
    for words in (0, 10**6, 10**9, 10**10, 10**12):
        count, more = collocations.shard_size(words)
        assert 0 <= more < 8 and words <= 2**20 << 8 * count + more
    keys = np.sort(np.random.default_rng(4).integers(0, 2**63, (4000, 1)).astype(np.uint64) << np.uint64(1), axis=0)
    counts = np.arange(4000)
    for size in ((1, 3), (1, 7), (2, 1)):
        filters = list(collocations.filter_shards(keys, counts, *size))
        read = [collocations.read_filter(*x, *size) for x in filters]
        assert np.array_equal(np.concatenate([k for k, _ in read]), keys) and np.array_equal(np.concatenate([n for _, n in read]), counts)
        assert len({x[0] for x in filters}) == len(filters) > 1500
