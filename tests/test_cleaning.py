"""Cleaning of raw on-time records, from a delivered CSV and from the Parquet table."""

import os

import pytest

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.plans import cleaning_jobs

# Ten made-up records covering the cleaning edge cases; five survive.
EDGE_CSV = """Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
2008,1,7,1,930,900,1125,1100,AA,007,N1,115,120,95,25,30,JFK,ORD,740,5,15,0,,0,25,0,0,0,0
2008,1,8,2,1000,1000,1130,1130,UA,12,N2,90,90,75,0,0,ORD,ATL,606,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,9,3,1355,1400,1550,1600,AA,12,NA,115,120,101,-10,-5,ATL,JFK,760,6,8,0,,0,NA,NA,NA,NA,NA
2008,1,10,4,2400,2350,121,120,DL,300,N3,81,90,63,1,10,ORD,ATL,606,6,12,0,,0,NA,NA,NA,NA,NA
2008,1,11,5,NA,800,NA,1000,UA,41,N2,NA,120,NA,NA,NA,JFK,ORD,740,NA,NA,1,B,0,NA,NA,NA,NA,NA
2008,1,12,6,805,800,NA,1000,DL,42,N3,NA,120,NA,NA,5,JFK,ORD,740,NA,20,0,,1,NA,NA,NA,NA,NA
2008,1,13,7,700,700,905,900,AA,43,,125,120,105,5,0,JFK,ORD,740,5,15,0,,0,NA,NA,NA,NA,NA
2008,1,14,1,700,700,905,900,AA,44,N1,125,120,105,5,0,JFK,ORD,740,5,15,,,0,NA,NA,NA,NA,NA
2008,1,15,2,700,700,905,900,AA,45,N1,125,120,105,5,0,JFK,ORD,740,5,NA,0,,0,NA,NA,NA,NA,NA
2008,1,16,3,1815,1800,2012,2000,WN,46,N4,117,120,98,12.7,15,ATL,JFK,760,5,14,0,,0,NA,NA,NA,NA,NA
"""


@pytest.fixture()
def edge_csv(scratch):
    path = os.path.join(scratch, "delivery.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    return path


def test_edge_csv_keeps_five_rows(spark, edge_csv):
    raw = spark.read.option("header", True).option("inferSchema", True).csv(edge_csv)
    rows = C.clean_flights(raw, keys=[]).orderBy("DayofMonth").collect()
    assert [r.DayofMonth for r in rows] == [7, 8, 9, 10, 16]
    assert [r.ArrDelayStatus for r in rows] == [1.0, 0.0, 0.0, 1.0, 1.0]
    assert rows[0].FlightNum == "7"
    assert rows[2].TailNum == "NA"
    assert rows[3].DepTime == 2400
    assert rows[4].ArrDelay == 12
    assert C.clean_flights(raw, keys=[]).columns == S.CLEAN_COLUMNS


def test_missing_required_column_fails_before_reading(spark, edge_csv):
    raw = spark.read.option("header", True).csv(edge_csv).drop("TaxiOut")
    with pytest.raises(ValueError, match="TaxiOut"):
        C.clean_flights(raw)


def test_rejects_and_clean_rows_cover_input(spark, data_root):
    odd = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    clean = C.clean_flights(raw)
    rejected = C.rejected_rows(raw)
    assert clean.count() + rejected.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"cancel_flag_missing", "cancelled", "missing_value"}
    assert rejected.where("reason = 'missing_value' AND missing_column IS NULL").count() == 0


def test_funnel_laws(spark, data_root):
    odd = os.path.join(data_root, "odd")
    funnel = cleaning_jobs.cleaning_funnel(spark, odd).collect()
    total = [r for r in funnel if r.ingest_file is None][0]
    files = [r for r in funnel if r.ingest_file is not None]
    for col in ("raw_rows", "not_cancelled", "clean_rows", "late_rows", "tail_na_rows"):
        assert total[col] == sum(r[col] for r in files)
    for r in funnel:
        assert r.raw_rows >= r.not_cancelled >= r.clean_rows >= r.late_rows
    assert total.clean_rows == cleaning_jobs.clean_flights(spark, odd).count()


def test_schema_report(spark, small_dir):
    report = {r.column_name: r for r in cleaning_jobs.validate_raw_schema(spark, small_dir).collect()}
    assert set(report) == set(S.REQUIRED_COLUMNS)
    assert all(r.present and r.source_type == "string" for r in report.values())
