"""Cleaning and data-quality jobs over the delivered flight records.

Every function takes ``(spark, data_dir)``, reads the tables under ``data_dir``
and returns one DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.operators import revisions as R
from tarmac.operators import validation as V
from tarmac.operators.periods import WHOLE_TABLE, PeriodTable
from tarmac.operators.spread import expected_late_arrivals
from tarmac.plans.flights import model_table, raw_flight_records, targeted
from tarmac.scratch import new_scratch_path, stored
from tarmac.sources.tables import read_table

MODEL_TABLE = "model"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records as delivered."""
    return read_table(spark, data_dir, "flight_records")


def drop_unusable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without the twelve columns unknown at take-off or too sparse."""
    return C.drop_unusable_columns(_records(spark, data_dir))


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, the twelve number columns parsed leniently, and the five text columns."""
    parsed = C.lenient_cast(raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS]))
    return parsed.select(S.ROW_ID, *S.INTEGER_COLUMNS, *S.TEXT_COLUMNS)


def filter_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of flights not cancelled, without the flag."""
    return C.filter_cancelled(lenient_cast(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown rows with every value present."""
    return C.drop_incomplete_rows(filter_cancelled(spark, data_dir))


def derive_delay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete flown rows with the late-arrival class."""
    return C.derive_delay_status(drop_incomplete_rows(spark, data_dir))


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean columns in their fixed order, targets last."""
    return C.order_columns(derive_delay_status(spark, data_dir))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job in one narrow stage."""
    return C.clean_flights(raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS]))


def select_target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with ArrDelay as the label."""
    return targeted(clean_flights(spark, data_dir), S.ARR_DELAY)


def select_target_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the late-arrival class as the label."""
    return targeted(clean_flights(spark, data_dir), S.DELAY_STATUS)


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which required columns the records carry, and as which type; reads no rows."""
    return C.schema_report(spark, read_table(spark, data_dir, "flight_records"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step per delivery file, plus the total."""
    return C.cleaning_funnel(raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS, S.INGEST_FILE]))


def rejected_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaning removes with their first reason, written to a quarantine table."""
    path = new_scratch_path(spark, "quarantine")
    C.rejected_rows(raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS, S.INGEST_FILE])).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dedupe_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered line; revisions (new row_id) are all kept."""
    return R.dedupe_lines(_records(spark, data_dir), S.ROW_ID)


def latest_flight_revision(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each flight's newest delivered version, upserted into the keyed table at ``table_dir``.

    Name the same folder in every run to merge new deliveries into what is there; without
    one the table is new. Only the flight months that a delivery touches are written again.
    """
    table_dir = table_dir or new_scratch_path(spark, "latest_flights")
    order = [S.INGESTED_AT, S.ROW_ID]
    return R.upsert_latest(spark, table_dir, _records(spark, data_dir), S.FLIGHT_KEY, order, S.FLIGHT_MONTH)


def clean_flights_incremental_latest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each flight once, cleaned from its newest delivered version.

    Deliveries merge into the lasting table at ``table_dir``, which keeps every flight's newest
    version as delivered. The clean rows follow from it, so a flight whose newest version is
    cancelled or incomplete has none, whatever its older versions were. The regression model
    table is built from them and kept beside the flights; read it with :func:`latest_model_table`.
    """
    table_dir = table_dir or new_scratch_path(spark, "latest_flights")
    clean = stored(C.clean_flights(latest_flight_revision(spark, data_dir, table_dir)), "latest-clean-flights")
    try:
        rows, _ = model_table(clean, S.ARR_DELAY)
    except ValueError as error:  # no feature says anything about the delay yet
        logging.getLogger(__name__).warning("model table not built: %s", error)
    else:
        PeriodTable(spark, f"{table_dir}/{MODEL_TABLE}").replace(rows, F.lit(WHOLE_TABLE), [WHOLE_TABLE])
    return clean


def latest_model_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The model table that :func:`clean_flights_incremental_latest` built last."""
    return R.read_latest_version(spark, f"{table_dir}/{MODEL_TABLE}")


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each distinct job request before any training scan."""
    requests = read_table(spark, data_dir, "run_requests")
    files = _records(spark, data_dir).select(S.INGEST_FILE)
    return V.validate_requests(requests, files, S.MODEL_NAMES)


def unknown_code_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, airport and tail codes of the records that the lookups lack, with row counts."""
    flights = _records(spark, data_dir)
    carriers = read_table(spark, data_dir, "carrier_codes").select("Code")
    airports = read_table(spark, data_dir, "airport_codes").select("iata")
    aircraft = read_table(spark, data_dir, "aircraft_registry").select("tailnum")
    return V.unknown_codes(
        flights,
        {"carrier": "UniqueCarrier", "origin": "Origin", "dest": "Dest", "tail": "TailNum"},
        {"carrier": carriers, "origin": airports, "dest": airports, "tail": aircraft},
    )


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the newest delivery: flights delivered again, how many of them
    changed their arrival delay, and by how much on average."""
    from tarmac.functions.casts import lenient_int

    raw = _records(spark, data_dir)
    # Months of delivery in UTC, whatever the session's time zone.
    newest = F.to_utc_timestamp(F.col(f"__last.__order.{S.INGESTED_AT}"), spark.conf.get("spark.sql.session.timeZone"))
    period = F.date_format(newest, "yyyy-MM")
    return R.revision_drift(raw, S.FLIGHT_KEY, lenient_int(S.ARR_DELAY), [S.INGESTED_AT, S.ROW_ID], period)


def delay_spread_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each airport, how many late arrivals to expect in a row once an aircraft leaves it.

    Counts every flight once, in its newest delivered version.
    """
    clean = C.clean_flights(latest_flight_revision(spark, data_dir))
    late = (F.col(S.DELAY_STATUS) == 1).alias("late")
    return expected_late_arrivals(clean.select(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"), late))
