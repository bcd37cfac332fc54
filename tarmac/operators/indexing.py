"""Frequency-rank indexing of text categories.

Each distinct value of a text column gets the index k = the number of values with
a larger row count, plus those with an equal count that sort before it in binary
(code point) order; the most frequent value gets 0. Counting is one scan for all
columns at once: the columns are unpivoted to (column_name, value) pairs and
counted with a partial aggregation before the shuffle, so a value holding a third
of all rows costs no more than any other. Ranking is distributed as well, so a
column with very many distinct values never lands in one task. The dictionaries
are then checkpointed to the shared folder (no lineage back to the scan) and
joined back to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.scratch import checkpoint_root, stored

# Dictionaries up to this many bytes of text are broadcast to every task; larger
# ones are joined with a shuffle, where adaptive execution splits skewed values.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, row_count) for every non-NULL value of each column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def rank_categories(counts: DataFrame, within: tuple[str, ...] = ("column_name",)) -> DataFrame:
    """Add ``category_index`` (int): rank by count descending, then value ascending.

    Values are ranked within equal columns ``within``. The ranking is distributed, so no
    dictionary has to fit in one task however many distinct values it holds: the rows are range
    partitioned in rank order, each range numbers its own rows, and each range is offset by the
    row counts of the lower ranges of the same dictionary (one small row per range and dictionary).
    The ranges are written down first, so that both steps see the same ones, also when a lost
    executor's work is done again.
    """
    within = list(within)
    ranged = counts.repartitionByRange(*within, F.desc("row_count"), F.asc("value"))
    ranged = stored(ranged.withColumn("__range", F.spark_partition_id()), "ranked-categories")
    own = Window.partitionBy("__range", *within).orderBy(F.desc("row_count"), F.asc("value"))
    local = ranged.withColumn("__local", F.row_number().over(own) - 1)
    sizes = ranged.groupBy("__range", *within).agg(F.count(F.lit(1)).alias("__n"))
    lower = Window.partitionBy(*within).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", *within, F.coalesce(F.sum("__n").over(lower), F.lit(0)).alias("__offset"))
    return local.join(F.broadcast(offsets), ["__range", *within]).select(
        *counts.columns, (F.col("__offset") + F.col("__local")).cast("int").alias("category_index")
    )


# Number of ways a large dictionary is replicated so that one very frequent value
# is spread over that many join tasks instead of one.
SALT_WAYS = 32


def salted_lookup(rows: DataFrame, column: str, dictionary: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to a dictionary too large to broadcast, skew-safe.

    Each row draws a salt from a hash of its own content; the dictionary is
    replicated once per salt value, so a value held by a third of all rows is
    split over ``SALT_WAYS`` tasks. The result is the same as a plain left join.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(SALT_WAYS)).cast("int")
    salted_rows = rows.withColumn("__salt", salt)
    salted_dict = dictionary.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_WAYS - 1))))
    joined = salted_rows.join(
        salted_dict,
        (salted_rows[column] == salted_dict[key]) & (salted_rows["__salt"] == salted_dict["__salt"]),
        "left",
    )
    return joined.drop(salted_rows["__salt"]).drop(salted_dict["__salt"]).drop(key)


@dataclass
class CategoryDictionaries:
    """Fitted dictionaries: ``table`` has (column_name, value, row_count, category_index)."""

    table: DataFrame
    columns: list[str]
    sizes: dict[str, tuple[int, int]]

    def dictionary(self, column: str) -> DataFrame:
        """(value, category_index) of one column."""
        return self.table.where(F.col("column_name") == column).select("value", "category_index")

    def transform(
        self,
        df: DataFrame,
        columns: list[str] | None = None,
        mode: str = "replace",
        on_unseen: str = "error",
    ) -> DataFrame:
        """Replace (``mode='replace'``) or extend (``mode='append'``, as ``<col>_index``)
        each column with its index as a double.

        ``replace`` moves the index columns after all other columns, in ``columns``
        order. A non-NULL value missing from the dictionary raises an error when
        ``on_unseen='error'`` and becomes NULL when ``on_unseen='null'``.
        """
        columns = list(self.columns if columns is None else columns)
        out = df
        for c in columns:
            entries, text_bytes = self.sizes.get(c, (0, 0))
            d = self.dictionary(c).select(
                F.col("value").alias(f"__key_{c}"), F.col("category_index").cast("double").alias(f"__idx_{c}")
            )
            if text_bytes + 16 * entries <= BROADCAST_LIMIT_BYTES:
                out = out.join(F.broadcast(d), out[c] == d[f"__key_{c}"], "left").drop(f"__key_{c}")
            else:
                out = salted_lookup(out, c, d, f"__key_{c}")
            idx = F.col(f"__idx_{c}")
            if on_unseen == "error":
                idx = F.when(
                    idx.isNull() & F.col(c).isNotNull(),
                    F.raise_error(F.concat(F.lit(f"unseen category in {c}: "), F.col(c))),
                ).otherwise(idx).cast("double")
            out = out.withColumn(f"__idx_{c}", idx)
        keep = [c for c in df.columns if not (mode == "replace" and c in columns)]
        if mode == "replace":
            return out.select(*keep, *[F.col(f"__idx_{c}").alias(c) for c in columns])
        return out.select(*keep, *[F.col(f"__idx_{c}").alias(f"{c}_index") for c in columns])


def fit_category_dictionaries(df: DataFrame, columns: list[str]) -> CategoryDictionaries:
    """Count and rank the values of ``columns`` in one scan; checkpoint the result.

    Only the per-column entry count and text size reach the driver, to decide
    whether a dictionary is small enough to broadcast.
    """
    if not columns:
        empty = df.sparkSession.createDataFrame(
            [], "column_name string, value string, row_count bigint, category_index int"
        )
        return CategoryDictionaries(table=empty, columns=[], sizes={})
    checkpoint_root(df.sparkSession)
    ranked = rank_categories(category_counts(df, columns)).persist()
    # Persisting first lets the checkpoint write reuse the counted rows instead of
    # counting again; afterwards the table has no lineage back to the scan.
    table = ranked.checkpoint(eager=True)
    sizes = dictionary_sizes(ranked)
    ranked.unpersist()
    return CategoryDictionaries(table=table, columns=list(columns), sizes=sizes)


def dictionary_sizes(table: DataFrame) -> dict[str, tuple[int, int]]:
    """{column: (entries, bytes of text)}"""
    found = table.groupBy("column_name").agg(F.count(F.lit(1)).alias("entries"), F.sum(F.octet_length("value")).alias("text_bytes"))
    return {r["column_name"]: (int(r["entries"]), int(r["text_bytes"] or 0)) for r in found.collect()}


def load_category_dictionaries(table: DataFrame) -> CategoryDictionaries:
    """Dictionaries from a stored copy of their ``table``."""
    sizes = dictionary_sizes(table)
    return CategoryDictionaries(table=table, columns=sorted(sizes), sizes=sizes)


def add_lookup(rows: DataFrame, column: str, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to a lookup table with a unique ``key``, which is dropped.

    The lookup is broadcast below a measured size; a larger one is joined skew-safe.
    """
    size = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()["bytes"] or 0
    if size <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(lookup), rows[column] == lookup[key], "left").drop(key)
    return salted_lookup(rows, column, lookup, key)


class FrequencyIndexer:
    """Estimator form: ``FrequencyIndexer(cols).fit(df).transform(df)``."""

    def __init__(self, columns: list[str], mode: str = "replace", on_unseen: str = "error"):
        self.columns = list(columns)
        self.mode = mode
        self.on_unseen = on_unseen

    def fit(self, df: DataFrame) -> "FrequencyIndexerModel":
        return FrequencyIndexerModel(fit_category_dictionaries(df, self.columns), self.mode, self.on_unseen)


class FrequencyIndexerModel:
    def __init__(self, dictionaries: CategoryDictionaries, mode: str, on_unseen: str):
        self.dictionaries = dictionaries
        self.mode = mode
        self.on_unseen = on_unseen

    def transform(self, df: DataFrame) -> DataFrame:
        return self.dictionaries.transform(df, mode=self.mode, on_unseen=self.on_unseen)


def text_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    """Names of the string columns of ``df`` other than ``exclude``, in column order."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]
