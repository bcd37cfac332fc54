-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
WITH parsed AS (
  SELECT row_id, ingest_file,
    CASE WHEN regexp_matches(trim(Month), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(Month), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(Month), '^[+-]?[.][0-9]*$') THEN 0 END AS Month,
    CASE WHEN regexp_matches(trim(DayofMonth), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(DayofMonth), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(DayofMonth), '^[+-]?[.][0-9]*$') THEN 0 END AS DayofMonth,
    CASE WHEN regexp_matches(trim(DayOfWeek), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(DayOfWeek), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(DayOfWeek), '^[+-]?[.][0-9]*$') THEN 0 END AS DayOfWeek,
    CASE WHEN regexp_matches(trim(DepTime), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(DepTime), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(DepTime), '^[+-]?[.][0-9]*$') THEN 0 END AS DepTime,
    CASE WHEN regexp_matches(trim(CRSDepTime), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(CRSDepTime), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(CRSDepTime), '^[+-]?[.][0-9]*$') THEN 0 END AS CRSDepTime,
    CASE WHEN regexp_matches(trim(CRSArrTime), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(CRSArrTime), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(CRSArrTime), '^[+-]?[.][0-9]*$') THEN 0 END AS CRSArrTime,
    CASE WHEN regexp_matches(trim(CRSElapsedTime), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(CRSElapsedTime), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(CRSElapsedTime), '^[+-]?[.][0-9]*$') THEN 0 END AS CRSElapsedTime,
    CASE WHEN regexp_matches(trim(ArrDelay), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(ArrDelay), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(ArrDelay), '^[+-]?[.][0-9]*$') THEN 0 END AS ArrDelay,
    CASE WHEN regexp_matches(trim(DepDelay), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(DepDelay), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(DepDelay), '^[+-]?[.][0-9]*$') THEN 0 END AS DepDelay,
    CASE WHEN regexp_matches(trim(Distance), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(Distance), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(Distance), '^[+-]?[.][0-9]*$') THEN 0 END AS Distance,
    CASE WHEN regexp_matches(trim(TaxiOut), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(TaxiOut), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(TaxiOut), '^[+-]?[.][0-9]*$') THEN 0 END AS TaxiOut,
    CASE WHEN regexp_matches(trim(Cancelled), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(Cancelled), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(Cancelled), '^[+-]?[.][0-9]*$') THEN 0 END AS Cancelled,
    FlightNum, TailNum, UniqueCarrier, Origin, Dest
  FROM flight_records
), flagged AS (
  SELECT row_id, ingest_file,
    CASE WHEN Cancelled IS NULL THEN 'cancel_flag_missing'
         WHEN Cancelled <> 0 THEN 'cancelled'
         WHEN COALESCE(CASE WHEN Month IS NULL THEN 'Month' END, CASE WHEN DayofMonth IS NULL THEN 'DayofMonth' END, CASE WHEN DayOfWeek IS NULL THEN 'DayOfWeek' END, CASE WHEN FlightNum IS NULL THEN 'FlightNum' END, CASE WHEN TailNum IS NULL THEN 'TailNum' END, CASE WHEN DepTime IS NULL THEN 'DepTime' END, CASE WHEN CRSDepTime IS NULL THEN 'CRSDepTime' END, CASE WHEN CRSArrTime IS NULL THEN 'CRSArrTime' END, CASE WHEN UniqueCarrier IS NULL THEN 'UniqueCarrier' END, CASE WHEN CRSElapsedTime IS NULL THEN 'CRSElapsedTime' END, CASE WHEN DepDelay IS NULL THEN 'DepDelay' END, CASE WHEN Origin IS NULL THEN 'Origin' END, CASE WHEN Dest IS NULL THEN 'Dest' END, CASE WHEN Distance IS NULL THEN 'Distance' END, CASE WHEN TaxiOut IS NULL THEN 'TaxiOut' END, CASE WHEN ArrDelay IS NULL THEN 'ArrDelay' END) IS NOT NULL THEN 'missing_value' END AS reason,
    COALESCE(CASE WHEN Month IS NULL THEN 'Month' END, CASE WHEN DayofMonth IS NULL THEN 'DayofMonth' END, CASE WHEN DayOfWeek IS NULL THEN 'DayOfWeek' END, CASE WHEN FlightNum IS NULL THEN 'FlightNum' END, CASE WHEN TailNum IS NULL THEN 'TailNum' END, CASE WHEN DepTime IS NULL THEN 'DepTime' END, CASE WHEN CRSDepTime IS NULL THEN 'CRSDepTime' END, CASE WHEN CRSArrTime IS NULL THEN 'CRSArrTime' END, CASE WHEN UniqueCarrier IS NULL THEN 'UniqueCarrier' END, CASE WHEN CRSElapsedTime IS NULL THEN 'CRSElapsedTime' END, CASE WHEN DepDelay IS NULL THEN 'DepDelay' END, CASE WHEN Origin IS NULL THEN 'Origin' END, CASE WHEN Dest IS NULL THEN 'Dest' END, CASE WHEN Distance IS NULL THEN 'Distance' END, CASE WHEN TaxiOut IS NULL THEN 'TaxiOut' END, CASE WHEN ArrDelay IS NULL THEN 'ArrDelay' END) AS first_missing
  FROM parsed
)
SELECT row_id, ingest_file, reason, CASE WHEN reason = 'missing_value' THEN first_missing END AS missing_column
FROM flagged WHERE reason IS NOT NULL
