"""Cleaning of raw on-time records into typed flight rows.

The steps run in a fixed order that matters: sparse and post-departure columns go
first (an empty ``CancellationCode`` would otherwise remove every flown row), the
text is parsed leniently, cancelled flights go, then rows missing any value, and
finally the late-arrival class is derived. Every step is a projection or a
filter, so the whole job is one narrow stage with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schema as S
from tarmac.functions.casts import lenient_int


def require_columns(df: DataFrame, required: list[str] = S.REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` when a required column is missing. Reads only the schema."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def schema_report(
    spark: SparkSession, df: DataFrame, required: list[str] = S.REQUIRED_COLUMNS
) -> DataFrame:
    """One row per required column: is it present, and with which source type.

    Built from the schema alone; no data row is read.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, c in types, types.get(c)) for c in required]
    return spark.createDataFrame(
        rows, "column_name string, present boolean, source_type string"
    )


def drop_unusable_columns(df: DataFrame, columns: list[str] = S.UNUSABLE_COLUMNS) -> DataFrame:
    """Remove columns unknown at take-off or too sparse to keep; rows are untouched."""
    return df.drop(*columns)


def _as_int(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return lenient_int(name)
    # Numbers from type inference keep their integer part (toward zero) when it fits.
    return F.col(name).try_cast("int")


def lenient_cast(
    df: DataFrame,
    int_columns: list[str] = S.INTEGER_COLUMNS,
    text_columns: list[str] = S.TEXT_COLUMNS,
) -> DataFrame:
    """Parse number columns to integers (unparsable text becomes NULL) and keep text as text.

    Text input goes through :func:`tarmac.functions.lenient_int`; numeric input (a
    CSV read with inferred types) is narrowed to ``int``. Other columns pass through.
    """
    casts = {c: _as_int(df, c) for c in int_columns}
    casts.update({c: F.col(c).cast("string") for c in text_columns})
    return df.withColumns(casts)


def filter_cancelled(df: DataFrame, flag: str = S.CANCELLED) -> DataFrame:
    """Keep rows whose parsed cancellation flag is 0, then drop the flag; NULL flags go."""
    return df.where(F.col(flag) == 0).drop(flag)


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Remove rows with a NULL (or NaN) in any of ``subset`` (default: every column)."""
    return df.dropna(how="any", subset=subset)


def derive_delay_status(
    df: DataFrame, delay: str = S.ARR_DELAY, status: str = S.DELAY_STATUS
) -> DataFrame:
    """Add the late-arrival class: 1.0 when the delay is strictly above 0, else 0.0."""
    return df.withColumn(status, F.when(F.col(delay) > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def order_columns(
    df: DataFrame, columns: list[str] = S.CLEAN_COLUMNS, keys: list[str] = (S.ROW_ID,)
) -> DataFrame:
    """Project the key columns followed by ``columns`` in that order."""
    return df.select(*[k for k in keys if k in df.columns], *columns)


def select_target(df: DataFrame, target: str, drop: list[str] = ()) -> DataFrame:
    """Drop the other targets and rename ``target`` to ``label``, moved last."""
    rest = [c for c in df.columns if c != target and c not in drop]
    return df.select(*rest, F.col(target).alias("label"))


def target_for_model(model_name: str) -> tuple[str, str]:
    """(target, other target) for a model name: the classifier predicts the late class."""
    if model_name in S.CLASSIFICATION_MODELS:
        return S.DELAY_STATUS, S.ARR_DELAY
    return S.ARR_DELAY, S.DELAY_STATUS


def _all_present(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def clean_flights(df: DataFrame, keys: list[str] = (S.ROW_ID,)) -> DataFrame:
    """Raw on-time records to typed flight rows with the late-arrival class.

    Fails on a missing required column before any row is read. The raw
    not-NULL test on required columns is implied by the parsed one; stating it
    on the raw text lets the scan evaluate it (``PushedFilters``) before parsing.
    """
    require_columns(df)
    df = drop_unusable_columns(df)
    df = df.where(_all_present(S.REQUIRED_COLUMNS))
    df = lenient_cast(df)
    df = filter_cancelled(df)
    df = drop_incomplete_rows(df, subset=[c for c in S.REQUIRED_COLUMNS if c != S.CANCELLED])
    df = derive_delay_status(df)
    return order_columns(df, S.CLEAN_COLUMNS, keys)


def _parsed_flags(df: DataFrame) -> DataFrame:
    """Parsed values plus the cleaning outcome of every raw row."""
    require_columns(df)
    parsed = lenient_cast(drop_unusable_columns(df))
    first_missing = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in S.COMPLETENESS_ORDER]
    )
    reason = (
        F.when(F.col(S.CANCELLED).isNull(), F.lit("cancel_flag_missing"))
        .when(F.col(S.CANCELLED) != 0, F.lit("cancelled"))
        .when(first_missing.isNotNull(), F.lit("missing_value"))
    )
    return parsed.withColumns({"reason": reason, "missing_column": first_missing})


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows cleaning removes, each with the first reason it fails.

    ``reason`` is ``cancel_flag_missing``, ``cancelled`` or ``missing_value``; for
    the last, ``missing_column`` names the first required value that is NULL.
    Together with :func:`clean_flights` every input row is accounted for once.
    """
    flagged = _parsed_flags(df)
    return flagged.where(F.col("reason").isNotNull()).select(
        S.ROW_ID,
        S.INGEST_FILE,
        "reason",
        F.when(F.col("reason") == "missing_value", F.col("missing_column")).alias("missing_column"),
    )


def cleaning_funnel(df: DataFrame, group: str = S.INGEST_FILE) -> DataFrame:
    """Rows left after each cleaning step, per delivery file plus a NULL-keyed total row.

    One scan and one aggregation; ``rollup`` adds the grand total. Partial
    aggregation runs before the shuffle, so a very large file stays cheap.
    """
    flagged = _parsed_flags(df)
    clean = F.col("reason").isNull()
    return (
        flagged.rollup(group)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col(S.CANCELLED) == 0).alias("not_cancelled"),
            F.count_if(clean).alias("clean_rows"),
            F.count_if(clean & (F.col(S.ARR_DELAY) > 0)).alias("late_rows"),
            F.count_if(clean & (F.col("TailNum") == "NA")).alias("tail_na_rows"),
        )
    )
