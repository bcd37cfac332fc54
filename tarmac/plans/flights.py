"""The flight-delay job: raw records to a cleaned table, a model table, a model and metrics.

``delay_job`` is the whole job for one model name. The name is checked before any
data is read. Cleaning is one narrow stage; feature fitting reads the clean rows
twice (category counts, then correlations and ranges in one aggregation);
the 70/30 split is a hash of the row key; training is MLlib's.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.operators import metrics as M
from tarmac.operators import models as ML
from tarmac.operators.split import is_training, split_fraction
from tarmac.plans.features import FeatureModel, build_feature_table
from tarmac.scratch import stored
from tarmac.sources.tables import read_table


# Rows that one task of a training pass holds. A small Parquet file can have many millions.
ROWS_PER_TASK = 500_000


def check_model_name(model_name: str) -> str:
    """Raise ``ValueError`` unless ``model_name`` is exactly one the job trains."""
    if model_name not in S.MODEL_NAMES:
        raise ValueError(f"unknown model {model_name!r}; expected one of {', '.join(S.MODEL_NAMES)}")
    return model_name


def raw_flight_records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The delivered records, or only ``columns`` of them.

    The required columns are checked on the schema first, before any row is read.
    """
    records = read_table(spark, data_dir, "flight_records")
    C.require_columns(records)
    if columns is not None:
        records = records.select(*columns)
    return records


def clean_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flight table; only the columns cleaning uses are read."""
    return C.clean_flights(raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS]))


def stored_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flight table, parsed once and written down for jobs that pass over it several times."""
    return stored(clean_flight_rows(spark, data_dir), "clean-flights")


def targeted(clean: DataFrame, target: str) -> DataFrame:
    """The clean table with ``target`` as ``label`` and the other target removed."""
    other = S.DELAY_STATUS if target == S.ARR_DELAY else S.ARR_DELAY
    return C.select_target(clean, target, drop=[other])


def model_table(clean: DataFrame, target: str, threshold: float = S.FLIGHT_THRESHOLD) -> tuple[DataFrame, FeatureModel]:
    """Model table fitted on all clean rows (row_id, label, kept scaled columns, features)."""
    return build_feature_table(targeted(clean, target), threshold)


def spread(table: DataFrame) -> DataFrame:
    """``table`` in tasks of about ``ROWS_PER_TASK`` rows; a table that fits one task stays as it is."""
    tasks = -(-table.count() // ROWS_PER_TASK)
    return table.repartition(tasks, S.ROW_ID) if tasks > 1 else table


def with_split(table: DataFrame, weights=(S.TRAIN_FRACTION, 1 - S.TRAIN_FRACTION)) -> DataFrame:
    """Add ``is_training`` from the row-key hash."""
    return table.withColumn("is_training", is_training(S.ROW_ID, split_fraction(weights), S.SPLIT_SEED))


def baseline_metrics(split_clean: DataFrame) -> DataFrame:
    """Errors of the best constant predictions on test rows, from one aggregation.

    ``split_clean`` holds ArrDelay, ArrDelayStatus and is_training.
    """
    tr = F.col("is_training")
    y = F.col(S.ARR_DELAY).cast("double")
    late = F.col(S.DELAY_STATUS)
    agg = split_clean.agg(
        F.avg(F.when(tr, y)).alias("mean_training_label"),
        F.avg(F.when(tr, late)).alias("train_late_share"),
        F.count_if(~tr).alias("test_rows"),
        F.avg(F.when(~tr, y)).alias("test_mean"),
        F.var_pop(F.when(~tr, y)).alias("test_var"),
        F.avg(F.when(~tr, late)).alias("test_late_share"),
    )
    majority_late = F.col("train_late_share") >= 0.5
    return agg.select(
        "test_rows",
        "mean_training_label",
        F.sqrt(F.col("test_var") + F.pow(F.col("test_mean") - F.col("mean_training_label"), 2)).alias("baseline_rmse"),
        F.when(majority_late, F.col("test_late_share")).otherwise(1.0 - F.col("test_late_share")).alias("majority_share"),
    )


@dataclass
class DelayJobResult:
    """Everything one run of the delay job produces."""

    model_name: str
    features: FeatureModel
    model: object
    scored_test: DataFrame
    metrics: DataFrame
    preview: DataFrame | None = None
    extra: dict = field(default_factory=dict)
    cached: list = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached model-table rows once the reports have been computed."""
        for df in self.cached:
            df.unpersist()
        self.cached = []


def train_named_model(table: DataFrame, model_name: str, terms: list[str], weights=(0.7, 0.3)) -> DelayJobResult:
    """Split a model table by row hash, train the named model and build its reports.

    ``lr`` reports the intercept, one weight per feature, training RMSE and R², and
    the test ROC area; ``gbtr`` and ``rfr`` the test RMSE and a five-row preview;
    ``rfc`` the test accuracy.
    """
    check_model_name(model_name)
    fraction = split_fraction(weights)
    # Training and every report pass over these rows; keep them (memory, then disk)
    # instead of re-cleaning and re-joining the records for each pass.
    split = spread(table).withColumn("is_training", is_training(S.ROW_ID, fraction, S.SPLIT_SEED)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    train = split.where("is_training")
    test = split.where("NOT is_training")
    spark = table.sparkSession
    if model_name == "lr":
        model = ML.fit_ridge(train, terms)
        pred = model.prediction()
        scored_train = train.select("label", pred.alias("prediction"))
        summary = scored_train.agg(M.rmse().alias("training_rmse"), M.r2().alias("training_r2")).first()
        scored_test = test.select(S.ROW_ID, "label", pred.alias("prediction"))
        auc = M.roc_auc(scored_test)
        rows = [("intercept", model.intercept)]
        rows += [(f"weight:{t}", w) for t, w in zip(terms, model.weights)]
        rows += [
            ("training_rmse", summary["training_rmse"]),
            ("training_r2", summary["training_r2"]),
            ("test_roc_auc", auc),
        ]
        metrics = spark.createDataFrame(rows, "metric string, value double")
        return DelayJobResult(model_name, None, model, scored_test, metrics, cached=[split])
    model = ML.MODEL_TRAINERS[model_name](train)
    scored = ML.score(model, test)
    if model_name == "rfc":
        scored_test = scored.select(
            S.ROW_ID,
            "label",
            F.col("probability")[1].alias("probability_late"),
            F.when(F.col("probability")[1] > 0.5, 1.0).otherwise(0.0).alias("prediction"),
        )
        metrics = scored_test.agg(F.count(F.lit(1)).alias("test_rows"), M.accuracy().alias("accuracy"))
        return DelayJobResult(model_name, None, model, scored_test, metrics, cached=[split])
    scored_test = scored.select(S.ROW_ID, "label", "prediction")
    metrics = scored_test.agg(F.count(F.lit(1)).alias("test_rows"), M.rmse().alias("test_rmse"))
    preview = (
        scored.select(S.ROW_ID, "prediction", "label", "features").orderBy(S.ROW_ID).limit(5)
    )
    return DelayJobResult(model_name, None, model, scored_test, metrics, preview=preview, cached=[split])


def study_model(clean: DataFrame, model_name: str, threshold: float = S.FLIGHT_THRESHOLD) -> DelayJobResult:
    """From a clean flight table to a trained, evaluated model.

    Chooses the target for the model, builds the model table with every part
    fitted on all clean rows, splits 70/30 by row hash, trains and reports. Fitting reads
    ``clean`` twice and the baseline once more, so it should be a stored table.
    """
    check_model_name(model_name)
    target, _ = C.target_for_model(model_name)
    table, features = model_table(clean, target, threshold)
    result = train_named_model(table, model_name, features.kept)
    result.features = features
    result.extra["baseline"] = baseline_metrics(with_split(clean))
    return result


def delay_job(spark: SparkSession, data_dir: str, model_name: str, threshold: float = S.FLIGHT_THRESHOLD) -> DelayJobResult:
    """The whole job over the record table under ``data_dir``: check the name, clean,
    build the model table on all clean rows, split 70/30 by row hash, train and evaluate."""
    check_model_name(model_name)
    return study_model(stored_clean_flights(spark, data_dir), model_name, threshold)


def delay_pipeline_csv(spark: SparkSession, csv_path: str, model_name: str, threshold: float = S.FLIGHT_THRESHOLD) -> DelayJobResult:
    """The whole job over a delivered CSV file (header, inferred types).

    The model name is checked before the file is read."""
    from tarmac.sources.csv import read_delivered_csv

    check_model_name(model_name)
    return study_model(stored(C.clean_flights(read_delivered_csv(spark, csv_path)), "clean-flights"), model_name, threshold)
