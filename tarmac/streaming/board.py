"""Monthly punctuality of each carrier, kept up to date while deliveries stream in.

Two lasting tables divided by flight month take part: the newest version of every flight, and the
board. A micro-batch merges its records into the first and counts the months that it touched
anew for the second, so that a flight delivered again replaces what its older version added.
Both steps give the same tables when a batch is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.casts import lenient_int
from tarmac.operators.periods import PeriodTable, period_of
from tarmac.operators.revisions import merge_latest
from tarmac.scratch import new_scratch_path
from tarmac.sources.tables import read_table, stream_table

BOARD_KEY = ["UniqueCarrier", "Year", "Month"]


def punctuality(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, arrivals, late arrivals and mean delay per carrier and month."""
    cancelled, delay = lenient_int(S.CANCELLED), lenient_int(S.ARR_DELAY)
    arrived = (cancelled == 0) & delay.isNotNull()
    return flights.groupBy(*BOARD_KEY).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled != 0).alias("cancelled"),
        F.count_if(arrived).alias("arrived"),
        F.count_if(arrived & (delay > 0)).alias("late"),
        F.avg(F.when(arrived, delay)).alias("mean_delay"),
    )


def update_board(records: DataFrame, flights: PeriodTable, board: PeriodTable) -> None:
    """Take new records into both tables."""
    touched = merge_latest(flights, records, S.FLIGHT_KEY, [S.INGESTED_AT, S.ROW_ID], S.FLIGHT_MONTH)
    if touched:
        board.replace(punctuality(flights.read(touched)), period_of(S.FLIGHT_MONTH), touched)


def live_punctuality_board(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The board after all deliveries present have been streamed in.

    The tables and the stream's progress are kept under ``folder``; a later call with the same
    folder takes in what has arrived since.
    """
    base = folder or new_scratch_path(spark, "punctuality_board")
    flights, board = PeriodTable(spark, f"{base}/flights"), PeriodTable(spark, f"{base}/board")
    columns = [*S.FLIGHT_KEY, S.INGESTED_AT, S.ROW_ID, S.CANCELLED, S.ARR_DELAY]
    query = (
        stream_table(spark, data_dir, "flight_records")
        .select(*columns)
        .writeStream.foreachBatch(lambda batch, _: update_board(batch, flights, board))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = board.read()
    if rows is None:  # nothing has been delivered yet
        rows = punctuality(read_table(spark, data_dir, "flight_records").limit(0))
    names = read_table(spark, data_dir, "carrier_codes").select(F.col("Code").alias("UniqueCarrier"), F.col("Description").alias("carrier_name"))
    return rows.join(names, "UniqueCarrier", "left").select(
        *BOARD_KEY, "carrier_name", "flights", "cancelled", "arrived", "late", "mean_delay"
    )
