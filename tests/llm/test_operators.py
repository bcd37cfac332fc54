"""Corpus operators on small texts, against brute-force versions. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    fertility,
    jaccard_join,
    language,
    line_dedup,
    mixture,
    passages,
    personal_data,
    ranking,
    toxicity,
)
from tarmac.llm.alignment import GAP, MATCH, MISMATCH, local_alignment, padded
from tarmac.llm.components import connected_components
from tarmac.llm.words import LETTERS, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, measures int, mixture int, row_key int"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "ko", "ri", "tu", "sen", "mal"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, short, empty, null and very long texts."""
    base = prose(1, 200)
    edited = [w if i % 90 else "changed" for i, w in enumerate(base)]
    return [
        " ".join(base), " ".join(base), " ".join(edited), " ".join(prose(2, 150)), None, "", " \n\t ", "one", "one", "One two three",
        " ".join(prose(3, 40_000)), "\n".join([" ".join(prose(4, 30))] * 3), " ".join(prose(5, 60) + base[:80] + prose(6, 60)), "é ü ñ",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i == 1 else "a", "x", i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", None, None, None, None, None, None)], SCHEMA).persist()


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def word_list(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_words_of_texts(texts):
    found = split_words(pa.array(texts))
    assert found.counts().tolist() == [len(word_list(t)) for t in texts]
    flat = [w for t in texts for w in word_list(t)]
    assert len(set(found.hashes.tolist())) == len(set(flat))
    assert len(set(zip(found.hashes.tolist(), flat))) == len(set(flat))


def test_fertility(docs, texts, vocabularies):
    got = {r.doc_id: r for r in fertility.fertility_report(docs, vocabularies).collect()}
    for i, text in enumerate(texts):
        words = word_list(text)
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)} if len(runs) < 500 else set()
        lines = [x for x in (text or "").split("\n") if word_list(x)]
        assert got[i].n_words == len(words) and got[i].word_chars == sum(len(w.decode()) for w in words)
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        if len(runs) < 500:
            assert got[i].n_repeat_words == len(repeated)
            assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    kept = fertility.keep_fluent(docs, vocabularies)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_fertility_of_an_empty_table(docs, vocabularies):
    assert fertility.fertility_report(docs.limit(0), vocabularies).count() == 0


def judged(spark, rows):
    """Ids kept of made-up measures ``(lang, source, characters per token)``."""
    names = fertility.MEASURES.names
    usual = dict.fromkeys(names, 0) | {"n_words": 100} | dict.fromkeys(fertility.BANDS, 0.5)
    rows = [
        (i, s, [la and f"language {la}", "script Latin", "all"], tuple((usual | {"english_chars_per_token": x, "multi_chars_per_token": x})[k] for k in names))
        for i, (la, s, x) in enumerate(rows)
    ]
    kinds = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in fertility.MEASURES)
    frame = spark.createDataFrame(rows, f"doc_id long, source string, groups array<string>, measures struct<{kinds}>")
    return {r.doc_id for r in fertility.judge(frame).filter("kept").collect()}


def test_rare_languages_are_judged_by_their_script(spark):
    common = [("en", f"s{i % 10}", 4 + i % 10 / 20) for i in range(200)]
    assert judged(spark, [*common, ("xx", "s1", 4.2), ("xx", "s1", 40.0), (None, "s1", 40.0)]) == set(range(201))


def test_a_large_source_of_junk_does_not_widen_its_band(spark):
    good = [("en", f"s{i % 20}", 4 + i // 20 % 10 / 20) for i in range(400)]
    assert judged(spark, good + [("en", "junk", 8.0)] * 200) == set(range(400))


def test_no_group_size_changes_a_verdict_at_once(spark):
    """Documents at the edge of the band stay on the same side for group sizes around any border."""
    common = [("en", f"s{i % 10}", 4 + i % 10 / 20) for i in range(300)]
    for value, stays in ((5.0, True), (30.0, False)):
        for n in (1, 49, 50, 51):
            rows = [*common, *[("xx", f"s{i % 10}", 4.5 + i % 10 / 20) for i in range(n)], ("xx", "s1", value)]
            assert (len(rows) - 1 in judged(spark, rows)) == stays
    few = [("en", f"s{i}", 4 + i / 20) for i in range(8)]
    assert judged(spark, [*few, ("en", "s1", 400.0)]) == set(range(8))


def test_script_of_a_text(spark):
    texts = {"caf\u00e9 \u2013 1": "Latin", "12 !": "other", "abc \u043c\u0438\u0440": "Cyrillic", "\u6f22 a": "Han", "\U0001f600 b": "Latin"}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.script for r in frame.select("text", fertility.script_of(F.col("text")).alias("script")).collect()} == texts


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 480)]
    root = {i: i for link in links for i in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = {r.node: r.root for r in connected_components(frame).collect()}
    assert {i: got.get(i, i) for i in root} == root


def test_similar_documents_match_brute_force(spark, docs):
    draw = random.Random(8)
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None]
    for group in range(12):
        base = prose(100 + group, draw.choice([4, 7, 12, 30, 90, 200]))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 30))):
                copy[draw.randrange(len(copy))] = f"w{draw.random()}"
            rows.append((1000 + len(rows), " ".join(copy)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {}
    for i, text in rows:
        words = word_list((text or "").encode().lower().decode())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in range(10):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(frame).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_linked_sets_share_an_index_list():
    draw = np.random.default_rng(4)
    for n in [*range(1, 60), 150, 700]:
        common = draw.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2)
        apart = draw.integers(0, n // 4 + 1)
        other = np.concatenate([common, draw.integers(0, 2**63, apart).astype(np.uint64)])
        lists = [set(jaccard_join.block_keys(np.unique(x)).tolist()) for x in (common, other)]
        assert lists[0] & lists[1]


def test_one_document_of_each_group_stays(docs):
    kept = jaccard_join.keep_one_of_each(docs.filter("doc_id is not null"))
    assert kept.columns == docs.columns and not {1, 2, 8} & {r.doc_id for r in kept.collect()}


def test_repeated_lines(docs, texts):
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs.filter("doc_id is not null")).collect()}
    assert kept[0] == texts[0] and 1 not in kept and kept[4] is None and kept[5] == "" and kept[6] == texts[6]
    assert 8 not in kept and kept[11] == texts[11].split("\n")[0]


def test_near_copies_of_lines_go(spark):
    line = " ".join(prose(9, 60))
    rows = [(1, line + "\nfirst ending here"), (2, line.replace(line[100:104], "zzzz", 1) + "\nquite another text")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(frame).orderBy("doc_id").collect()] == [rows[0][1], "quite another text"]


def test_lines_with_one_changed_letter_are_copies(spark):
    draw = random.Random(12)
    first, second = [], []
    for n in range(30, 79):
        for letters in ("abcdefghijklmnopqrstuvwxyz ", "\u0430\u0431\u0432\u0433\u0434\u0435\u0436\u0437\u0438\u043a\u043b\u043c\u043d\u043e\u043f\u0440\u0441\u0442\u0443 "):
            line = "x" + "".join(draw.choice(letters) for _ in range(n - 2)) + "x"
            at = draw.randrange(8, n - 8)
            first.append(line)
            second.append(line[:at] + "7" + line[at + 1 :])
    frame = spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(second))], "doc_id long, text string")
    kept = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert kept[1] == first and len(kept.get(2, [])) <= 1  # signatures miss a pair in a hundred at the shortest


def test_copies_whose_signatures_differ_much_are_found(spark):
    """The changed letter makes up much of these made-up lines' signatures."""
    first = ["xaeucmdmqgfkyqmrrlxtmlqbwjdcbppkgjl", "corymaqflfjwojmtchgzfxigtdraveakjl", "cwodcziofmlfjaayrsbuahlewcvkvrgo", "iprlxaahtbepoecxrwwmkbexvgdoepfdij"]
    second = [line[:at] + "7" + line[at + 1 :] for line, at in zip(first, (12, 17, 13, 14))]
    others = [" ".join(prose(900 + i, 12)) for i in range(300)]
    frame = spark.createDataFrame([(1, "\n".join(first + others)), (2, "\n".join(second))], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.drop_repeated_lines(frame).collect()] == [1]


def test_crowded_bands_give_the_same_groups(spark, monkeypatch):
    lines = [" ".join(prose(700 + i, 12)) for i in range(6)]
    texts = [line[: 9 + k] + "7" + line[10 + k :] for line in lines for k in range(12)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for crowded in (100, 3):
        monkeypatch.setattr(line_dedup, "CROWDED", crowded)
        found.append({r.doc_id for r in line_dedup.drop_repeated_lines(frame).collect()})
    assert found[0] == found[1] == set(range(0, len(texts), 12))


def test_long_lines_of_one_language_are_no_copies():
    a, b = (pa.array([" ".join(prose(seed, 3000)).encode()]) for seed in (61, 62))
    assert line_dedup._alike(a, b, line_dedup.SHORT_RUN)[0] > 0.8 and not line_dedup.are_copies(a, b)[0]


def test_similarity_of_lines_equals_plain_sets():
    lines = [" ".join(prose(s, 5 + s)) for s in range(20)] + ["", "é", "ab", "abc", "日本語の文", "aaaaaaaaaaaaaaaaaa"]
    a, b = lines, [*(x[:9] + "7" + x[10:] for x in lines[:10]), *reversed(lines[10:])]
    for run in (3, 12):
        found = line_dedup._alike(*(pa.array([t.encode() for t in side]) for side in (a, b)), run)
        for x, y, share in zip(a, b, found):
            x, y = ({t[i : i + run] for i in range(max(1, len(t) - run + 1))} - {""} for t in (x, y))
            assert share == (len(x & y) / len(x | y) if x | y else 0)


def test_alignment_matches_plain_smith_waterman():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, 4, (40, 9)), draw.integers(0, 4, (40, 14))
    score, _, _ = local_alignment(a, b)
    for x, y, got in zip(a, b, score):
        table = np.zeros((10, 15), int)
        for i in range(1, 10):
            for j in range(1, 15):
                step = MATCH if x[i - 1] == y[j - 1] else MISMATCH
                table[i, j] = max(0, table[i - 1, j - 1] + step, table[i - 1, j] + GAP, table[i, j - 1] + GAP)
        assert got == table.max()


def test_test_items_are_found(spark, docs):
    item = " ".join(prose(1, 200)[20:60]).upper()
    items = spark.createDataFrame([(1, item), (2, " ".join(prose(77, 40))), (3, None), (4, "one")], "item_id long, text string")
    found = decontamination.find_test_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (2, 1), (12, 1), (7, 4), (8, 4)}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 6
    assert decontamination.find_test_items(docs, items.limit(0)).count() == 0
    assert decontamination.find_test_items(docs.limit(0), items).count() == 0


def test_edited_test_items_are_found_however_many_documents_hold_them(spark):
    item = prose(51, 60)
    edited = [w if i % 6 != 5 else "changed" for i, w in enumerate(item)]
    rows = [(i, " ".join(prose(200 + i, 40) + edited + prose(300 + i, 40))) for i in range(12)]
    rows += [(100 + i, " ".join(prose(400 + i, 40) + item[:5] + prose(500 + i, 40))) for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for n in (8, 12):
        frame = spark.createDataFrame(rows[:n] + rows[12:], "doc_id long, text string")
        assert {r.doc_id for r in decontamination.find_test_items(frame, items).collect()} == set(range(n))


def test_copies_with_every_fourth_word_changed_are_found(spark):
    items = [prose(1000 + i, 60) for i in range(50)]
    rows = []
    for i, item in enumerate(items):
        edited = [w if k % 4 != 3 else f"changed{k}" for k, w in enumerate(item)]
        rows.append((i, " ".join(prose(1100 + i, 40) + edited + prose(1200 + i, 40))))
        rows.append((100 + i, " ".join(prose(1300 + i, 40) + item[10:16] + prose(1400 + i, 40))))  # a short quote
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), [(i, " ".join(item)) for i, item in enumerate(items)]
    found = decontamination.find_test_items(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(50)}


def test_no_alignment_exceeds_the_most_score():
    draw = np.random.default_rng(5)
    texts = pa.array([" ".join(map(str, draw.integers(0, 30, n))) for n in draw.integers(5, 60, 300)])
    items = decontamination.TestItems.read(np.arange(300), texts)
    words, item = split_words(texts[::-1], lower=True, between=~LETTERS), np.arange(300)
    low, length = words.bounds[:-1], words.counts()
    most = items.most_score(item, words.hashes, low, length)
    score = local_alignment(padded(items.words, items.start, items.length, 0), padded(words.hashes, low, length, 1))[0]
    assert (most >= score).all() and (score > 0).any()


def test_shared_passages(docs):
    found = {(r.doc_id, r.other_id): r for r in passages.shared_passages(docs).collect()}
    assert {(1, 0), (2, 0), (12, 0)} <= set(found) and {p for pair in found for p in pair} == {0, 1, 2, 12}
    inserted = found[12, 0]
    assert 60 <= inserted.first_word <= 72 and 125 <= inserted.last_word <= 145 and inserted.other_first == inserted.first_word - 60


def test_passages_are_found_behind_other_owners_of_their_seeds(spark):
    passage = prose(31, 60)
    rows = [(i, " ".join(prose(40 + i, 30) + passage[6 * i : 6 * i + 20] + prose(60 + i, 30))) for i in range(8)]
    rows += [(i, " ".join(prose(80 + i, 30) + passage + prose(90 + i, 30))) for i in (20, 21, 22)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in passages.shared_passages(frame).collect()}
    assert found == {(21, 20), (22, 20), (22, 21)}
    batches = [[(5, 1), (5, 2)], [(5, 2), (5, 3), (5, 4)], [(6, 4)], [(6, 7)]]
    names = ("seed", "doc_id", "word", "near", "far")
    parts = [pa.RecordBatch.from_pylist([dict(zip(names, (*row, 0, 0, 0))) for row in batch]) for batch in batches]
    pairs = [(r["doc_id"], r["other_id"]) for part in passages._matches(iter(parts)) for r in part.to_pylist()]
    assert sorted(pairs) == [(2, 1), (2, 1), (3, 1), (3, 2), (4, 1), (4, 3), (7, 4)]


def test_edited_passages_are_found_behind_other_owners_of_their_seeds(spark):
    passage = prose(31, 60)
    edited = [w if i % 14 != 13 else "changed" for i, w in enumerate(passage)]
    texts = {i: passage[6 * (i % 8) : 6 * (i % 8) + 20] for i in [*range(8), *range(21, 29)]} | {20: passage, 30: edited}
    rows = [(i, " ".join(prose(140 + i, 30) + t + prose(190 + i, 30))) for i, t in texts.items()]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(30, 20)}


def test_all_stretches_of_a_seed_are_compared(monkeypatch):
    """In blocks as well as at once, and whatever batches the rows come in."""
    draw = np.random.default_rng(5)
    kinds = draw.integers(1, 256, (6, passages.STRETCH), np.uint8)
    rows = []
    for doc in range(60):
        codes = kinds[doc % 6].copy()
        codes[draw.integers(6, passages.STRETCH, 3)] = draw.integers(1, 256, 3)
        rows.append((7 + doc // 50, doc, 3, *codes.view(np.int64).tolist()))
    for block, size in ((1000, 60), (7, 60), (7, 9), (1000, 1)):
        monkeypatch.setattr(passages, "BLOCK", block)
        names = ["seed", "doc_id", "word", *passages._CODES]
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows[a : a + size]]) for a in range(0, 60, size)]
        out = pa.Table.from_batches(passages._matches(iter(batches)))
        blocks = out.filter(pc.is_valid(out["mine"])).to_batches()
        later = [r for part in passages._compare_blocks(iter(blocks)) for r in part.to_pylist()]
        assert bool(later) == (block == 7)
        least = list(range(60))
        links = [(r["doc_id"], r["other_id"]) for r in out.to_pylist() + later if r["reach"] and r["reach"] >= passages.MIN_WORDS]
        for _ in range(60):
            for i, j in links:
                least[i] = least[j] = min(least[i], least[j])
        assert least == [i % 6 if i < 50 else 50 + (i - 50) % 6 for i in range(60)]


def test_every_owner_of_a_passage_is_found(spark):
    """Equals a search through all pairs, with short quotes at every place and second copies in one text."""
    draw = random.Random(15)
    passages_ = [prose(700 + i, 60) for i in range(4)]
    texts = []
    for i in range(70):
        text = prose(800 + i, 30)
        for _ in range(2):
            whole, at = draw.choice(passages_), draw.randrange(40)
            text += (whole if draw.random() < 0.2 else whole[at : at + 20]) + prose(900 + draw.randrange(9**9), 15)
        texts.append(text)
    texts += [passages_[0] + prose(1, 80) + passages_[0], []]
    runs = [{tuple(t[k : k + 48]) for k in range(len(t) - 47)} for t in texts]
    want = {i for i, mine in enumerate(runs) if any(mine & theirs for theirs in runs[:i])}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = passages.shared_passages(frame).collect()
    assert {r.doc_id for r in found} == want and len(want) > 10
    for r in found:
        mine, theirs = texts[r.doc_id][r.first_word : r.last_word + 1], texts[r.other_id][r.other_first : r.other_last + 1]
        assert len(set(mine) & set(theirs)) >= 0.6 * len(set(mine))
    assert {r.first_word // 100 for r in found if r.doc_id == 70} == {0, 1}
    assert passages.shared_passages(frame.limit(0)).count() == 0


def test_personal_data_matches_patterns():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    )

    def valid(kind, text):
        digits = re.sub(r"\D", "", text)
        if kind == 1:
            return all(int(part) <= 255 for part in text.split("."))
        if kind == 2:
            return 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
        return kind == 0 or 10 <= len(digits) <= 15

    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice("@+.- ()019a%é") for _ in range(draw.randrange(40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m.group()))
        assert [s for s in personal_data.find_spans(text) if s[1] < 4] == want
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_personal_data_beyond_the_patterns(docs):
    text = "see https://example.com/a, account 1234-5678-90, password=abcdefgh1"
    assert [personal_data.KINDS[s[1]] for s in personal_data.find_spans(text)] == ["url", "account", "secret"]
    assert personal_data.find_personal_data(docs).filter("spans = ''").count() == docs.count()


def test_language(spark, docs):
    rows = [(f"the cat and the dog number {i}", "en") for i in range(30)] + [(f"der Hund und die Katze nummer {i}", "de") for i in range(30)]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.predict(["the dog and a cat", "die Katze und der Hund", "123 !", None, ""])[0] == ["en", "de", "und", "und", "und"]
    assert language.identify_language(docs, model).count() == docs.count()
    assert language.train_language_model(docs.limit(0)).languages == ["und"]


def test_every_language_is_learned(spark):
    rows = [(" ".join(f"{chr(0x4E00 + i)}{chr(0x5E00 + i)}" for _ in range(5)), f"x{i}") for i in range(300)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] + [(0, *rows[0]), (None, "1 2", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(table)
    found = language.identify_language(table, model).collect()
    assert len(found) == 302 and all(r.lang_pred == ("und" if r.doc_id is None else f"x{r.doc_id}") for r in found)
    names, score = model.predict([text for text, _ in rows])
    assert names == [la for _, la in rows]
    assert {r.doc_id: r.score for r in found} == pytest.approx(dict(enumerate(score)) | {None: 0.0})


def test_quality_model_learns_from_every_labelled_document(spark):
    texts = [(i, "first" + " word" * (1 + i % 7), 1 if i % 3 else 0) for i in range(12_000)]
    table = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = ranking.train_quality_model(table, table.select("doc_id", "quality"))
    features = ranking.text_features(pa.array([t for _, t, _ in texts]))
    assert np.allclose(model.center, features.mean(axis=0)) and np.allclose(model.scale, features.std(axis=0) + 1e-6)
    assert model.cut == pytest.approx(np.sort(model.strength(features))[3999])
    examples = spark.createDataFrame([(i, int(i > 0), [float(i)]) for i in range(40)], "doc_id long, label int, features array<double>")
    one = ranking.QualityModel(np.zeros(1), np.full(1, 10.0), np.zeros(1), 0.0)
    gaps = sorted(r.gap[0] for r in ranking.preference_pairs(examples, one, 1).collect())
    assert gaps == pytest.approx([i / 10 for i in range(1, 40) for _ in range(ranking.ROUNDS)])


def test_quality_ranking(spark, docs):
    rows = [(i, " ".join(prose(i, 80)), 1) for i in range(60)] + [(100 + i, " ".join(w + "###" for w in prose(i, 80)), 0) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = ranking.train_quality_model(table, table.filter("doc_id % 4 != 0").select("doc_id", "quality"))
    scored = ranking.score_quality(table, model).join(table, "doc_id").filter("doc_id % 4 = 0")
    assert scored.filter("predicted = quality").count() >= 0.9 * scored.count()
    assert ranking.score_quality(docs, model).filter("score between 0 and 1").count() == docs.count()
    one_class = ranking.train_quality_model(table, table.filter("quality = 1").select("doc_id", "quality"))
    assert ranking.score_quality(table, one_class).filter("predicted = 0").count() == 0


def test_toxicity_gradient_and_learning():
    common = prose(0, 40)  # words that say nothing about a text
    draw = random.Random(6)
    texts = [" ".join([*draw.choices(common, k=70), "grumbling" if i % 2 else "smiling", *draw.choices(common, k=20)]) for i in range(400)]
    labels = np.arange(400) % 2
    network = toxicity.Network()
    inputs = toxicity.Inputs(split_words(pa.array(texts[:8]), lower=True, between=~LETTERS))
    chosen = np.arange(6)
    slopes = network.gradient(inputs, chosen, labels[chosen])

    def loss() -> float:
        return float(np.mean(np.log1p(np.exp(-network.window_scores(inputs)[chosen].astype(float) * (2 * labels[chosen] - 1)))))

    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, found = network.w[name][at], []
        for change in (0.02, -0.02):
            network.w[name][at] = before + change
            found.append(loss())
        network.w[name][at] = before
        assert (found[0] - found[1]) / 0.04 == pytest.approx(float(slope[at]), rel=0.05, abs=2e-5)
    trained = toxicity.train_network(pa.array(texts[:320]), labels[:320], 0.5)
    right = (trained.text_scores(pa.array(texts[320:])) >= toxicity.CUT) == labels[320:]
    assert right.mean() >= 0.9
    assert trained.text_scores(pa.array([None, "", "..."])).tolist() == [0, 0, 0]


def test_mixture_meets_its_targets(spark, docs):
    rows = [(s, lang, t, (i * 37) % 90 + 10) for i, (s, lang, t) in enumerate((s, la, t) for s in "abcd" for la in "xyz" for t in "pq")]
    cells = mixture.tempered_targets(spark.createDataFrame(rows, "source string, lang string, topic string, tokens long"))
    for in_one_task in (False, True):
        raked = mixture.rake(cells, in_one_task).persist()
        for d in mixture.DIMENSIONS:
            off = raked.groupBy(d).agg(F.abs(F.sum("share") - F.first(f"target_{d}")).alias("off")).agg(F.max("off")).first()[0]
            assert off < 1e-3
    everything = mixture.sample_mixture(docs, keep_share=1000.0)
    assert everything.columns == [*docs.columns, "mixture_"]
    assert everything.count() == docs.filter(mixture.count_tokens(F.col("text")) > 0).count()
    assert mixture.sample_mixture(docs.limit(0)).count() == 0


def test_cells_that_lack_tokens_are_made_up_for(spark):
    """The fitted shares meet all targets though some cells give all they have, and stay products of one factor per value."""
    draw = random.Random(4)
    rows = [(s, la, t, draw.randint(50, 5000) // (9 if s == "d" else 1)) for s in "abcd" for la in "xyz" for t in "pq"]
    frame = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    raked = mixture.rake(mixture.tempered_targets(frame, 0.3, 0.5), True)
    assert all(r.share == pytest.approx(r.target, abs=2e-4) for r in mixture.share_report(raked).collect())
    cells = raked.toPandas()
    total = sum(r[3] for r in rows)
    assert np.allclose(cells.most, cells.tokens / (0.5 * total)) and (cells.share <= cells.most).all()
    full = cells.share > 0.999 * cells.most
    assert 0 < full.sum() < len(cells)
    sizes = cells.groupby("source").tokens.sum()
    targets = cells.groupby("source").target_source.first()
    factor = (targets / sizes**0.3)[targets < 0.999 * sizes / (0.5 * total)]
    assert np.allclose(factor, factor.iloc[0]) and targets.sum() == pytest.approx(1)
    inner = cells[~full]
    columns = np.array([[r.source == s for s in "abcd"] + [r.lang == la for la in "xyz"] + [r.topic == t for t in "pq"] for r in inner.itertuples()], float)
    ratio = np.log(inner.share / inner.tokens)
    fitted = columns @ np.linalg.lstsq(columns, ratio, rcond=None)[0]
    assert np.allclose(fitted, ratio, atol=1e-6)


@pytest.mark.parametrize("n", [200, 5_000])
def test_copies_are_candidates_among_many_similar_lines(n):
    draw = random.Random(n)
    words = prose(n, 6 * n + 20)
    lines = [" ".join(w if draw.random() < 0.85 else draw.choice(words) for w in words[:20]) for _ in range(n)]
    copies = {i: lines[i][:40] + "7" + lines[i][41:] for i in draw.sample(range(n), min(n // 5, 200))}
    raw = np.frombuffer("\n".join([*lines, *copies.values()]).encode(), np.uint8)
    end = np.append(np.flatnonzero(raw == 10), len(raw))
    places = line_dedup.band_places(line_dedup.signatures(raw, np.append(0, end[:-1] + 1), end)).view(np.int64)
    rows = np.stack([places.ravel(), np.repeat(np.arange(len(end)), line_dedup.BANDS)], 1)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    halves = [pa.RecordBatch.from_pydict({"place": r[:, 0], "line": r[:, 1]}) for r in np.array_split(rows, 2)]
    found = {pair for out in line_dedup._neighbours(iter(halves)) for pair in zip(out["a"].to_pylist(), out["b"].to_pylist())}
    assert sum((i, n + k) in found for k, i in enumerate(copies)) >= 0.85 * len(copies)


def test_all_lines_of_a_band_are_compared(spark, monkeypatch):
    """Copies far apart in their band are found, also when the band lies in two tasks and in several blocks."""
    texts = [" ".join(prose(500 + i, 20)) for i in range(12)]
    texts += [t[:50] + "7" + t[51:] for t in texts[:6]]
    places = [(7 << line_dedup.ORDER_BITS) + i for i in range(len(texts))]
    members = set()
    for half in (slice(0, 9), slice(9, None)):
        rows = pa.RecordBatch.from_pydict({"place": places[half], "line": list(range(len(texts)))[half]})
        for out in line_dedup._neighbours(iter([rows.slice(0, 4), rows.slice(4)])):
            members |= {(r["band"], r["a"]) for r in out.to_pylist() if r["a"] == r["b"]}
    assert members == {(7, i) for i in range(len(texts))}
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 5)
    lines = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "line long, bytes binary")
    roots = spark.createDataFrame([(12, 0)], "node long, root long")
    found = line_dedup._pairs_between_groups(spark.createDataFrame(sorted(members), "band long, line long"), roots, lines)
    assert sorted(map(tuple, found.collect())) == [(i, 12 + i) for i in range(1, 6)]
