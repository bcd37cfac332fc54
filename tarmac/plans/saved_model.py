"""Keeping a fitted linear delay model, and predicting with it in a later session.

A saved model is a folder of two Parquet tables: ``dictionaries`` with the category indexes of
the kept text columns, and ``terms`` with the weight and range of every feature in vector order
and the intercept. ``terms`` is written last, so a folder without it holds no model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.operators.indexing import load_category_dictionaries
from tarmac.operators.models import LinearDelayModel, fit_ridge
from tarmac.plans.features import FeatureModel
from tarmac.plans.flights import clean_flight_rows, model_table, raw_flight_records, with_split
from tarmac.scratch import new_scratch_path
from tarmac.storage import exists

_TERMS = "position int, term string, weight double, low double, high double, threshold double, penalty double"


@dataclass
class DelayPredictor:
    """Fitted feature preparation and the linear model trained on it."""

    features: FeatureModel
    model: LinearDelayModel

    def predict(self, flights: DataFrame, keys: list[str]) -> DataFrame:
        """``keys`` and ``predicted_delay`` for parsed flights (see :func:`tarmac.operators.cleaning.lenient_cast`).

        The prediction is NULL where a kept feature is missing or a text value is unknown;
        other columns do not matter.
        """
        known = self.features.dictionaries.transform(flights, self.features.text_kept, on_unseen="null")
        scaled = self.features.scaled_features()
        return known.select(*keys, scaled.alias("features")).select(*keys, self.model.prediction().alias("predicted_delay"))


def save_predictor(predictor: DelayPredictor, folder: str) -> None:
    features, model = predictor.features, predictor.model
    spark = features.dictionaries.table.sparkSession
    features.dictionaries.table.where(F.col("column_name").isin(features.text_kept)).write.parquet(f"{folder}/dictionaries")
    shared = (features.threshold, model.penalty)
    rows = [(i, t, w, *features.ranges[t], *shared) for i, (t, w) in enumerate(zip(model.terms, model.weights))]
    rows.append((None, "intercept", model.intercept, None, None, *shared))
    spark.createDataFrame(rows, _TERMS).coalesce(1).write.parquet(f"{folder}/terms")


def load_predictor(spark: SparkSession, folder: str) -> DelayPredictor:
    rows = spark.read.schema(_TERMS).parquet(f"{folder}/terms").collect()
    terms = sorted((r for r in rows if r.position is not None), key=lambda r: r.position)
    last = next(r for r in rows if r.position is None)
    kept = [r.term for r in terms]
    dictionaries = load_category_dictionaries(spark.read.parquet(f"{folder}/dictionaries"))
    features = FeatureModel("label", [S.ROW_ID], dictionaries, kept, {}, last.threshold, kept, {r.term: (r.low, r.high) for r in terms})
    return DelayPredictor(features, LinearDelayModel(kept, [r.weight for r in terms], last.weight, last.penalty))


def train_predictor(spark: SparkSession, data_dir: str) -> DelayPredictor:
    """The linear delay model over all clean flights, trained on the training side of the split."""
    clean = clean_flight_rows(spark, data_dir).persist()
    table, features = model_table(clean, S.ARR_DELAY)
    model = fit_ridge(with_split(table).where("is_training"), features.kept)
    clean.unpersist()
    return DelayPredictor(features, model)


def predict_missing_arrivals(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted arrival delay of every flight that took off but has no recorded one.

    The model is read from ``model_dir``. Only if that folder holds none yet is one trained on
    the clean flights and saved there.
    """
    model_dir = model_dir or new_scratch_path(spark, "delay_model")
    if not exists(spark, f"{model_dir}/terms/_SUCCESS"):
        save_predictor(train_predictor(spark, data_dir), model_dir)
    parsed = C.lenient_cast(raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS]))
    missing = parsed.where((F.col(S.CANCELLED) == 0) & F.col(S.ARR_DELAY).isNull())
    return load_predictor(spark, model_dir).predict(missing, [S.ROW_ID])
