"""Quality rules by tokeniser fertility.

Text that public sub-word vocabularies cut into unusually short or long pieces, spell out
in single bytes, or that repeats or scatters its tokens, is rarely prose. Each document gets

* ``english_chars_per_token``, ``multi_chars_per_token``: characters of its words per token of a
  vocabulary made for English and of one made for many languages,
* ``byte_share``: share of tokens that hold no whole character, where the vocabulary fell back to bytes,
* ``token_entropy``: entropy of its tokens over the most that its token count allows,

and is rejected when one lies outside the band of its language (of its script where the
language is unknown or rare, and of all documents where the script is rare too). A band is the
median of all documents of the group, give or take a multiple of their typical deviation, so it
follows the corpus instead of a fixed table. A source counts for a bounded part of its group,
so a large source of junk does not widen the band it is judged by.
Plain text rules (:func:`text_counts`) go first: too few words, or too many repeated ones.

A word is encoded with one leading space, as inside running text, and once for each stretch of text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tarmac.llm.tables import broadcast_if_small, free_name, stored
from tarmac.llm.words import SPACES, Words, mix, per_text_sum, slices, split_words

VOCABULARIES = {"english": "byte_bpe_50k.tiktoken", "multi": "byte_bpe_multi_50k.tiktoken"}
# The published split pattern of these vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
GROUP_WEIGHT = 50  # documents of the wider group that count beside those of a language or script
MAX_SOURCE_SHARE = 0.05  # of a group's documents, as which the largest source counts at most
# Width of each band: standard deviations to either side of the median, and the least width.
BANDS = {
    "english_chars_per_token": (6.0, 0.05),
    "multi_chars_per_token": (4.0, 0.05),
    "byte_share": (4.0, 0.05),
    "token_entropy": (4.0, 0.05),
}
NORMAL_QUARTILES = 1.349  # distance of the quartiles of a normal distribution in standard deviations
WEIGHT_ONE = 1_000_000  # weights are whole numbers
SCRIPTS = ("Han", "Hiragana", "Katakana", "Hangul", "Arabic", "Hebrew", "Cyrillic", "Greek", "Devanagari", "Thai", "Latin")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = StructType([*(StructField(k, LongType()) for k in COUNTS), *(StructField(k, DoubleType()) for k in BANDS)])

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


class Vocabulary:
    """Tokens of single words under one byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        size = max(ranks.values()) + 1
        self.begins_word, self.is_bytes = np.zeros(size, bool), np.zeros(size, bool)
        for token, rank in ranks.items():
            self.begins_word[rank] = token.startswith(b" ")
            # No whole character: the text had no better entry than parts of one.
            self.is_bytes[rank] = not token.decode("utf-8", "ignore")

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the words in a row, and how many each word has."""
        tokens = np.array(self.encoding.encode_ordinary("".join([" " + w for w in words])), np.int64)
        begins = np.flatnonzero(self.begins_word[tokens])
        if len(begins) == len(words):
            return tokens, np.diff(np.append(begins, len(tokens)))
        # Rare spaces inside a word can merge with the one before the next word.
        single = [self.encoding.encode_ordinary(" " + w) for w in words]
        return np.array(sum(single, []), np.int64), np.array([len(x) for x in single])


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Per text, the words inside ``window``-word runs that occur twice or more in it."""
    runs, at = words.ngrams(window)
    keys = mix(runs + words.text_of_word()[at].astype(np.uint64)) if len(at) else runs
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    repeated = at[times[back] > 1]
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + window, -1)
    return per_text_sum(np.cumsum(covered)[:-1] > 0, words.bounds)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def entropy_share(texts: np.ndarray, tokens: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Token entropy of each text over the logarithm of its token count; NaN below two tokens."""
    keys, times = np.unique(texts * 2**20 + tokens, return_counts=True)
    inner = np.bincount(keys >> 20, times * np.log2(times), len(count))
    with np.errstate(divide="ignore", invalid="ignore"):
        most = np.log2(count)
        return np.where(count > 1, (most - inner / count) / most, np.nan)


def _measure(texts: pa.Array, folder: str) -> dict[str, np.ndarray]:
    words = split_words(texts)
    chars = np.concatenate([[0], np.cumsum((words.raw & 0xC0) != 0x80)])
    word_chars = per_text_sum(chars[words.last] - chars[words.first], words.bounds)
    out = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": per_text_sum(_SYMBOL[words.raw], words.offsets),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": repeated_words(words),
    }
    _, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    raw = words.raw.tobytes()
    spans = zip(words.first[at].tolist(), words.last[at].tolist())
    distinct = [raw[a:b].decode("utf-8", "replace") for a, b in spans]
    for name, file in VOCABULARIES.items():
        vocabulary = _vocabulary(os.path.join(folder, file))
        tokens, length = vocabulary.encode(distinct)
        count = per_text_sum(length[back], words.bounds)
        with np.errstate(divide="ignore", invalid="ignore"):
            out[f"{name}_chars_per_token"] = word_chars / count
            if name == "multi":
                fallback = np.diff(np.concatenate([[0], np.cumsum(vocabulary.is_bytes[tokens])])[np.append(0, np.cumsum(length))])
                out["byte_share"] = per_text_sum(fallback[back], words.bounds) / count
                per_word = length[back]
                begin = np.cumsum(length) - length
                within = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
                flat = tokens[np.repeat(begin[back], per_word) + within]
                out["token_entropy"] = entropy_share(np.repeat(words.text_of_word(), per_word), flat, count)
    return out


def measure_documents(docs: DataFrame, vocabularies: str, keep: list[str], name: str = "measures") -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` and a struct ``name`` with its text's measures.

    ``vocabularies`` is the folder of the vocabulary files, present on every executor.
    A null text counts as empty; a measure that needs a token is null without one.
    """
    columns = list(dict.fromkeys([*keep, "text"]))
    kept = StructType([docs.schema[c] for c in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _measure(part.column("text"), vocabularies)
                arrays = [pa.array(found[k], from_pandas=True) for k in MEASURES.names]
                measures = pa.StructArray.from_arrays(arrays, MEASURES.names)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), measures], [*keep, name])

    return docs.select(*columns).mapInArrow(run, StructType([*kept, StructField(name, MEASURES)]))


def script_of(text: Column) -> Column:
    """The first script of a fixed list that a text has a letter of, as a stand-in for its language."""
    found = F.lit("other")
    for script in reversed(SCRIPTS):
        found = F.when(text.rlike(rf"\p{{Is{script}}}"), script).otherwise(found)
    # One search settles most texts: these characters are Latin or of no script.
    beyond = text.rlike(r"[^\x{0}-\x{36F}\x{2010}-\x{2027}]")
    return F.when(~beyond, F.when(text.rlike(r"\p{IsLatin}"), "Latin").otherwise("other")).otherwise(found)


def band_groups(lang: Column, text: Column) -> Column:
    """The groups whose bands can judge a document, the closest first: language, script, all."""
    return F.array(F.concat(F.lit("language "), lang), F.concat(F.lit("script "), F.coalesce(script_of(text), F.lit("other"))), F.lit("all"))


def _quartiles(good: DataFrame) -> DataFrame:
    """``band_group``, its number of rows ``n`` and the quartiles of its measures, for each group of ``good`` (``groups``, ``source``, measures)."""
    rows = good.select(F.explode("groups").alias("band_group"), F.coalesce("source", F.lit("")).alias("source"), *BANDS)
    rows = rows.filter("band_group is not null")
    sources = stored(rows.groupBy("band_group", "source").agg(F.count("*").alias("n")), "fertility-sources")
    groups = sources.groupBy("band_group").agg(F.sum("n").alias("total"))
    weight = F.ceil(WEIGHT_ONE * F.least(F.lit(1.0), MAX_SOURCE_SHARE * F.col("total") / F.col("n")))
    weights = stored(sources.join(groups, "band_group").select("band_group", "source", weight.alias("weight")), "fertility-weights")
    # Rounded values keep the tables of distinct ones small.
    quartiles = [F.percentile(F.round(k, 3), [0.25, 0.5, 0.75], F.col("weight")).alias(k) for k in BANDS]
    found = rows.join(broadcast_if_small(weights), ["band_group", "source"]).groupBy("band_group").agg(F.count("*").alias("n"), *quartiles)
    return stored(found.select("band_group", F.struct("n", *BANDS).alias("band")), "fertility-bands")


def judge(measured: DataFrame, name: str = "measures") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to stored measures with their ``groups`` (:func:`band_groups`) and ``source``.

    Bands come from the documents that pass the plain rules. The quartiles of a language are mixed with
    those of the script, and these with those of all documents: a group of ``n`` documents counts ``n``
    against ``GROUP_WEIGHT`` for the wider one, so that nothing changes at once as a group grows. In the
    same way the bands of a whole table of few documents are wider.
    """
    m = F.col(name)
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    bands = _quartiles(measured.filter(~failed).select("groups", "source", *[m[k].alias(k) for k in BANDS]))
    judged, levels = measured, ["band_0", "band_1", "band_2"]
    for i, level in enumerate(levels):
        of_level = bands.select("band_group", F.col("band").alias(level))
        judged = judged.join(broadcast_if_small(of_level), F.col("groups")[i] == F.col("band_group"), "left").drop("band_group")

    def quartile(k: str, i: int) -> Column:
        mixed = F.col(levels[-1])[k][i]
        for level in reversed(levels[:-1]):
            own, n = F.col(level)[k][i], F.col(level).n
            mixed = F.coalesce((n * own + GROUP_WEIGHT * mixed) / (n + GROUP_WEIGHT), mixed, own)
        return mixed

    inside = F.lit(True)
    for k, (deviations, least) in BANDS.items():
        width = F.greatest(deviations * (quartile(k, 2) - quartile(k, 0)) / NORMAL_QUARTILES, F.lit(least))
        width *= 1 + GROUP_WEIGHT / F.col(levels[-1]).n
        inside &= F.coalesce(F.abs(m[k] - quartile(k, 1)) <= width, F.lit(True))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & inside}).drop(*levels)


def fertility_report(docs: DataFrame, vocabularies: str) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``): its measures and the verdict.

    Repeated rows are judged each on their own; an empty or null text fails the plain rules.
    """
    grouped = docs.select("doc_id", "text", "source", band_groups(F.col("lang"), F.col("text")).alias("groups"))
    measured = stored(measure_documents(grouped, vocabularies, ["doc_id", "source", "groups"]), "fertility")
    return judge(measured).select("doc_id", "measures.*", "base_failed", "kept")


def keep_fluent(docs: DataFrame, vocabularies: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns as they were."""
    groups, name = free_name(docs, "groups"), free_name(docs, "measures")
    grouped = docs.withColumn(groups, band_groups(F.col("lang"), F.col("text")))
    measured = stored(measure_documents(grouped, vocabularies, grouped.columns, name), "fluent")
    row = F.struct(*docs.columns).alias("row")
    return judge(measured.select(row, "source", F.col(groups).alias("groups"), F.col(name).alias("measures"))).filter("kept").select("row.*")
