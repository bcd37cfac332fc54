"""Packing: exact round trips of the tokens; texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing


def pack(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], **options).toPandas()


def test_every_token_lies_in_one_piece_and_windows_are_full(spark):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choice(["one", "two ", "drei\n", "été", "<|endoftext|>", "4"]) for _ in range(rng.randint(0, 90))) for i in range(200)}
    texts |= {300: None, 301: "", 302: "word " * 9_000, 303: " " * 1_200_000 + "x", 304: texts[1]}
    pieces = pack(spark, [(i, t, "x") for i, t in texts.items()], window=64)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert set(own.doc_tokens) == {len(ids)}
    assert set(pieces.doc_id) == set(texts)
    sizes = []
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        sizes.append(own.length.sum())
    assert max(sizes) == 64 and sum(s < 64 for s in sizes) <= 1


def test_repeated_rows_and_missing_ids_are_packed(spark):
    pieces = pack(spark, [(1, "a b", None), (1, "a b", None), (None, "c", None)], window=8)
    assert sorted(pieces.length) == [2, 3, 3] and pieces.doc_id.isna().sum() == 1


def test_no_documents_have_no_pieces(spark):
    assert len(pack(spark, [])) == 0


@pytest.mark.parametrize("lengths", [{5: 1000}, {3: 7, 4: 2, 9: 40}, {1: 1}, {6: 10**9, 7: 10**8, 1: 3}])
def test_plan_fills_all_windows_but_the_last(lengths):
    plan = packing.plan_windows(lengths, window=10)
    windows = sum(k * n for k, n in lengths.items()) / 10
    last = max(p.sequence + -(-(p.place + p.run.number) // p.each) for p in plan)
    assert last == int(np.ceil(windows))
    assert sum(p.length * p.run.number for p in plan) == sum(k * n for k, n in lengths.items())


def test_best_fill_is_the_closest_sum():
    assert packing.best_fill({4: 3, 5: 1, 9: 1}, 13) == {4: 1, 9: 1}
    assert packing.best_fill({4: 3, 7: 1}, 10) == {4: 2}
    assert packing.best_fill({4: 1}, 3) == {}
