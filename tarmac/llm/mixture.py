"""Mixing sources to target weights by iterative proportional fitting.

The tokens of the corpus form a table of cells, one for each combination of source, language
and topic. Raking scales the cells so that the sums over each dimension meet its target
shares while the cells stay as close to the corpus as they can. No cell can give more tokens
than it has: what it lacks is taken from other cells of the same source, language and topic.
A document is then sampled with the probability that gives its cell the fitted tokens in
expectation. :func:`share_report` tells which targets the corpus cannot meet.

Everything is DataFrame expressions. A null value of a dimension is its own value ``unknown``;
a document without a word has no tokens to give and is not sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import broadcast_if_small, free_name, stored

DIMENSIONS = ("source", "lang", "topic")
EXPONENT = 0.5  # 1 keeps the corpus's shares, 0 makes all values equal
KEEP_SHARE = 0.5  # of the corpus's tokens
SWEEPS_AT_ONCE, MOST_SWEEPS = 4, 40
TOLERANCE = 1e-4
BROADCAST_CELLS = 100_000
# Words that tell a topic, the first topic with a match counts.
TOPIC_WORDS = {
    "software": ("License", "Copyright", "password", "token"),
    "tables": (" | ",),
    "contacts": ("@", "+1 ("),
}


def count_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def topic_of(text: Column) -> Column:
    """The first topic of ``TOPIC_WORDS`` that a text has a word of, else ``prose``."""
    topic = F.lit("prose")
    for name, words in reversed(TOPIC_WORDS.items()):
        found = F.lit(False)
        for word in words:
            found |= F.contains(text, F.lit(word))
        topic = F.when(found, name).otherwise(topic)
    return topic


def tempered_targets(cells: DataFrame, exponent: float = EXPONENT, keep_share: float = KEEP_SHARE) -> DataFrame:
    """Add ``most`` and ``target_<dimension>`` to each cell with ``tokens``, all as shares of the tokens to keep.

    ``most`` is what the cell has. The target of a value is the power ``exponent`` of its tokens, times a
    factor that makes the targets of a dimension sum to 1. A value with fewer tokens than that gives all
    of them, and the factor of the others is higher.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    wanted = max(1.0, keep_share * total)
    whole = min(1.0, total / wanted)
    cells = cells.withColumn("most", F.col("tokens") / F.lit(wanted))
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]))
    sizes = cells.select("tokens", values.alias("v")).groupBy("v.dimension", "v.value").agg(F.sum("tokens").alias("size"))
    sizes = sizes.filter("size > 0").withColumns({"most": F.col("size") / F.lit(wanted), "raised": F.pow("size", F.lit(exponent))})
    sizes = stored(sizes, "dimension-sizes")
    factors = dict.fromkeys(DIMENSIONS, 0.0)
    while True:
        factor = F.coalesce(*[F.when(F.col("dimension") == d, F.lit(f)) for d, f in factors.items()])
        short = F.col("most") <= factor * F.col("raised")
        sums = sizes.groupBy("dimension").agg(
            F.sum(F.when(short, F.col("most")).otherwise(0.0)).alias("given"), F.sum(F.when(short, 0.0).otherwise(F.col("raised"))).alias("raised")
        )
        higher = {r.dimension: (whole - r.given) / r.raised for r in sums.collect() if r.raised > 0}
        if all(f <= factors[d] * (1 + 1e-12) for d, f in higher.items()):
            break
        factors |= {d: max(f, factors[d]) for d, f in higher.items()}
    targets = sizes.select("dimension", "value", F.least("most", factor * F.col("raised")).alias("target"))
    for d in DIMENSIONS:
        cells = cells.join(targets.filter(F.col("dimension") == d).select(F.col("value").alias(d), F.col("target").alias(f"target_{d}")), d, "left")
    return cells


def rake(cells: DataFrame, in_one_task: bool = False) -> DataFrame:
    """Add ``share``, at most ``most``, to the cells of :func:`tempered_targets`: the fitted share of the tokens to keep.

    Each step multiplies the cells of a value by one factor, also those that then have more than they
    can give; so the fitted shares stay products of one factor per value, cut at ``most``.
    ``in_one_task`` saves a few cells the shuffle that each sum over a dimension takes otherwise.
    """
    cells, share = cells.withColumn("free", F.col("most")), F.least("free", "most")
    for _ in range(MOST_SWEEPS // SWEEPS_AT_ONCE):
        cells = cells.coalesce(1) if in_one_task else cells
        for _ in range(SWEEPS_AT_ONCE):
            for d in DIMENSIONS:
                of_value, target = Window.partitionBy(d), F.col(f"target_{d}")
                cells = cells.withColumns(
                    {
                        "size": F.sum(share).over(of_value),
                        "full": F.sum(F.when(F.col("free") >= F.col("most"), F.col("most")).otherwise(0.0)).over(of_value),
                    }
                )
                # Only cells with tokens left can grow.
                grow = (target > F.col("size")) & (F.col("size") - F.col("full") > 1e-12)
                factor = F.when(grow, (target - F.col("full")) / (F.col("size") - F.col("full"))).otherwise(target / F.col("size"))
                free = F.least(F.col("free") * factor, F.col("most") * 1e6)
                cells = cells.withColumn("free", F.when(F.col("size") > 0, free).otherwise(0.0)).drop("size", "full")
        cells = stored(cells, "raked-cells")
        if (share_report(cells.withColumn("share", share)).agg(F.max(F.abs(F.col("target") - F.col("share")))).first()[0] or 0.0) < TOLERANCE:
            break
    return cells.withColumn("share", share).drop("free")


def share_report(raked: DataFrame) -> DataFrame:
    """``dimension``, ``value``, its ``target`` and the fitted ``share``, which is off where the corpus cannot meet all targets."""
    one = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col(f"target_{d}").alias("target")) for d in DIMENSIONS]
    rows = raked.select(F.explode(F.array(*one)).alias("v"), "share").filter("v.target is not null")
    return rows.groupBy("v.dimension", "v.value").agg(F.first("v.target").alias("target"), F.sum("share").alias("share"))


def fitted_cells(counted: DataFrame, cell: str, tokens: str, keep_share: float, exponent: float) -> DataFrame:
    """The raked cells of rows with a struct ``cell`` of the dimensions and their number of ``tokens``."""
    cells = stored(counted.groupBy(F.col(cell).alias("cell")).agg(F.sum(tokens).alias("tokens")), "cells")
    few = cells.count() <= BROADCAST_CELLS
    return rake(tempered_targets((cells.coalesce(1) if few else cells).select("cell.*", "tokens"), exponent, keep_share), few)


def sample_mixture(docs: DataFrame, keep_share: float = KEEP_SHARE, exponent: float = EXPONENT) -> DataFrame:
    """The sampled rows of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``) with all their columns.

    ``mixture`` is a struct of the topic, tokens and sampling probability; its name gets underscores
    where ``docs`` has such a column. Equal rows are sampled together.
    """
    name, key = free_name(docs, "mixture"), free_name(docs, "cell_key")
    known = [F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias(d) for d in DIMENSIONS[:2]]
    cell = F.struct(*known, topic_of(F.coalesce("text", F.lit(""))).alias("topic"))
    counted = docs.withColumns({key: cell, name: count_tokens(F.col("text"))})
    raked = fitted_cells(counted, key, name, keep_share, exponent)
    chances = raked.filter("tokens > 0").select(F.struct(*DIMENSIONS).alias("wanted_cell"), (F.col("share") / F.col("most")).alias("chance"))
    drawn = F.pmod(F.xxhash64("doc_id", "text", F.lit("mixture")), F.lit(2**40)) / F.lit(float(2**40))
    joined = counted.join(broadcast_if_small(stored(chances, "chances"), BROADCAST_CELLS), F.col(key) == F.col("wanted_cell"))
    mixture = F.struct(F.col(key).topic.alias("topic"), F.col(name).alias("tokens"), F.col("chance").alias("probability"))
    return joined.filter((drawn < F.col("chance")) & (F.col(name) > 0)).select(*[docs[c] for c in docs.columns], mixture.alias(name))
