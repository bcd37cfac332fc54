"""Feature-preparation jobs: category indexes, correlations, selection, scaling, model tables.

Every function takes ``(spark, data_dir)`` and returns one DataFrame built from the
clean flight rows of the records under ``data_dir``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.casts import lenient_int
from tarmac.functions.vectors import scalar_to_vector as to_vector
from tarmac.functions.vectors import vector_as_array
from tarmac.functions.vectors import vector_to_scalar as first_element
from tarmac.operators import cleaning as C
from tarmac.operators import correlation as CR
from tarmac.operators import scaling as SC
from tarmac.operators import sketches as SK
from tarmac.operators.assembly import feature_array, vector_order
from tarmac.operators.indexing import add_lookup, fit_category_dictionaries
from tarmac.plans.features import fit_feature_model, index_order
from tarmac.plans.flights import clean_flight_rows, model_table, raw_flight_records, stored_clean_flights, targeted
from tarmac.operators.split import is_training
from tarmac.sources.tables import read_table


def scalar_to_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each clean row wrapped in a one-element vector (shown as its array)."""
    clean = clean_flight_rows(spark, data_dir)
    return clean.select(S.ROW_ID, vector_as_array(to_vector("Distance")).alias("vec"))


def vector_to_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """First element of the one-element Distance vector, back as a double."""
    clean = clean_flight_rows(spark, data_dir)
    vectors = clean.select(S.ROW_ID, to_vector("Distance").alias("vec"))
    return vectors.select(S.ROW_ID, first_element("vec").alias("value"))


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin of each clean row with its frequency rank."""
    clean = clean_flight_rows(spark, data_dir).select(S.ROW_ID, "Origin")
    dictionaries = fit_category_dictionaries(clean, ["Origin"])
    return dictionaries.transform(clean, ["Origin"], mode="append")


def _indexed(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, list[str]]:
    table = targeted(stored_clean_flights(spark, data_dir), target)
    candidates, texts = index_order(table, "label", [S.ROW_ID])
    dictionaries = fit_category_dictionaries(table, texts)
    return dictionaries.transform(table, texts, mode="replace"), candidates


def index_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression table with every text column replaced by its frequency rank."""
    return _indexed(spark, data_dir, S.ARR_DELAY)[0]


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of each text column with its row count and index."""
    clean = clean_flight_rows(spark, data_dir)
    return fit_category_dictionaries(clean, S.TEXT_COLUMNS).table


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of ArrDelay with each candidate, category indexes included."""
    indexed, candidates = _indexed(spark, data_dir, S.ARR_DELAY)
    return CR.label_correlations(indexed, "label", candidates)


def label_correlations_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the late-arrival class with each candidate."""
    indexed, candidates = _indexed(spark, data_dir, S.DELAY_STATUS)
    return CR.label_correlations(indexed, "label", candidates)


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's correlation with ArrDelay, whether it is kept at 0.20, and its vector place."""
    table = targeted(stored_clean_flights(spark, data_dir), S.ARR_DELAY)
    fm = fit_feature_model(table, S.FLIGHT_THRESHOLD)
    rows = [
        (c, fm.correlations[c], c in fm.kept, fm.kept.index(c) if c in fm.kept else None)
        for c in fm.candidates
    ]
    return spark.createDataFrame(rows, "feature string, r double, kept boolean, position int")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each clean row scaled to [0, 1] by its range over all rows."""
    clean = clean_flight_rows(spark, data_dir).select(S.ROW_ID, "Distance")
    return SC.minmax_scale(clean, "Distance", "Distance_scaled").select(S.ROW_ID, "Distance_scaled")


def minmax_scale_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of the indexed regression table scaled to [0, 1]; label unchanged."""
    indexed, candidates = _indexed(spark, data_dir, S.ARR_DELAY)
    return SC.RangeScaler(candidates).fit(indexed).transform(indexed)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each candidate over all indexed rows."""
    indexed, candidates = _indexed(spark, data_dir, S.ARR_DELAY)
    return SC.range_table(indexed, candidates)


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed regression table without candidates whose |r| is below 0.20."""
    indexed, candidates = _indexed(spark, data_dir, S.ARR_DELAY)
    model = CR.CorrelationSelector(S.FLIGHT_THRESHOLD, "label", candidates).fit(indexed)
    return model.transform(indexed)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept columns scaled and packed into ``features`` in vector order."""
    indexed, candidates = _indexed(spark, data_dir, S.ARR_DELAY)
    model = CR.CorrelationSelector(S.FLIGHT_THRESHOLD, "label", candidates).fit(indexed)
    selected = model.transform(indexed)
    order = vector_order(candidates, model.kept)
    scaled = SC.RangeScaler(order).fit(selected).transform(selected)
    return scaled.select(S.ROW_ID, "label", *order, feature_array(order).alias("features"))


def build_feature_table_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table for delay regression, fitted on all clean rows (threshold 0.20)."""
    return model_table(stored_clean_flights(spark, data_dir), S.ARR_DELAY, S.FLIGHT_THRESHOLD)[0]


def build_feature_table_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table for the late-or-not classifier (threshold 0.20)."""
    return model_table(stored_clean_flights(spark, data_dir), S.DELAY_STATUS, S.FLIGHT_THRESHOLD)[0]


def build_feature_table_default_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table for delay regression at the library default threshold of 0.3."""
    return model_table(stored_clean_flights(spark, data_dir), S.ARR_DELAY, S.DEFAULT_THRESHOLD)[0]


def leak_free_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table whose dictionaries, selection and ranges are fitted on training rows only."""
    table = targeted(stored_clean_flights(spark, data_dir), S.ARR_DELAY)
    table = table.withColumn("is_training", is_training(S.ROW_ID, S.TRAIN_FRACTION, S.SPLIT_SEED))
    fm = fit_feature_model(
        table, S.FLIGHT_THRESHOLD, keys=[S.ROW_ID, "is_training"], fit_rows=F.col("is_training")
    )
    return fm.transform(table, on_unseen="error")


SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 11)]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept features at thresholds 0.05 to 0.50 for both targets, from one correlation pass."""
    clean = stored_clean_flights(spark, data_dir)
    keys = [S.ROW_ID, S.ARR_DELAY, S.DELAY_STATUS]
    candidates, texts = index_order(clean, S.ARR_DELAY, keys)
    indexed = fit_category_dictionaries(clean, texts).transform(clean, texts, mode="replace")
    corr = CR.correlation_rows(indexed, [S.ARR_DELAY, S.DELAY_STATUS], candidates)
    order = vector_order(candidates, candidates)
    position = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(i))])
    swept = corr.select(
        "target", "feature", "r",
        F.element_at(position, F.col("feature")).alias("position"),
        F.explode(F.array(*[F.lit(t) for t in SWEEP_THRESHOLDS])).alias("threshold"),
    )
    kept = F.col("r").isNull() | F.isnan("r") | (F.abs("r") >= F.col("threshold"))
    names = F.array_sort(F.collect_list(F.when(kept, F.struct("position", "feature"))))
    return swept.groupBy("target", "threshold").agg(
        F.count_if(kept).cast("int").alias("kept_count"),
        F.array_join(F.transform(names, lambda x: x["feature"]), ",").alias("kept_features"),
    )


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each text column, from HyperLogLog sketches."""
    return SK.approx_distinct(clean_flight_rows(spark, data_dir), S.TEXT_COLUMNS)


def approx_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated row counts of the values holding at least 1 % of clean rows."""
    return SK.frequent_values(clean_flight_rows(spark, data_dir), S.TEXT_COLUMNS, support=0.01)


def lookup_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation with the arrival delay of every candidate feature, facts from the lookups included.

    The aircraft's age, maker and engine type and the positions of both airports join the usual
    candidates. Flights that lack any of these are left out, as in cleaning.
    """
    keys = [S.ROW_ID, "flight_year"]
    records = raw_flight_records(spark, data_dir, [S.ROW_ID, "Year", *S.REQUIRED_COLUMNS])
    flights = C.clean_flights(records.withColumn("flight_year", lenient_int("Year")), keys)
    built = lenient_int("year")
    aircraft = read_table(spark, data_dir, "aircraft_registry").select(
        "tailnum", F.when(built != 0, built).alias("built"), "manufacturer", "engine_type"
    ).withColumnRenamed("tailnum", "registered")
    flights = add_lookup(flights, "TailNum", aircraft, "registered")
    airports = read_table(spark, data_dir, "airport_codes")
    for end in ("origin", "dest"):
        places = airports.select(F.col("iata").alias("code"), F.col("lat").alias(f"{end}_lat"), F.col("long").alias(f"{end}_long"))
        flights = add_lookup(flights, end.capitalize(), places, "code")
    flights = flights.withColumn("aircraft_age", F.col("flight_year") - F.col("built")).drop("built", *keys)
    flights = targeted(flights, S.ARR_DELAY).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    candidates, texts = index_order(flights, "label", [])
    indexed = fit_category_dictionaries(flights, texts).transform(flights, texts)
    wide = indexed.agg(F.count(F.lit(1)).alias("row_count"), *[CR.pearson(c, "label").alias(c) for c in candidates]).first()
    flights.unpersist()
    rows = [(c, wide[c], CR.is_kept(wide[c], S.FLIGHT_THRESHOLD), wide["row_count"]) for c in candidates]
    return spark.createDataFrame(rows, "feature string, r double, kept boolean, row_count bigint")
