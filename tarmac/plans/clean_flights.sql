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
), clean AS (
  SELECT row_id, Month, DayofMonth, DayOfWeek, FlightNum, TailNum, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, CRSElapsedTime, DepDelay, Origin, Dest, Distance, TaxiOut, ArrDelay,
    CAST(CASE WHEN ArrDelay > 0 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS ArrDelayStatus
  FROM parsed
  WHERE Cancelled = 0
    AND Month IS NOT NULL
    AND DayofMonth IS NOT NULL
    AND DayOfWeek IS NOT NULL
    AND FlightNum IS NOT NULL
    AND TailNum IS NOT NULL
    AND DepTime IS NOT NULL
    AND CRSDepTime IS NOT NULL
    AND CRSArrTime IS NOT NULL
    AND UniqueCarrier IS NOT NULL
    AND CRSElapsedTime IS NOT NULL
    AND DepDelay IS NOT NULL
    AND Origin IS NOT NULL
    AND Dest IS NOT NULL
    AND Distance IS NOT NULL
    AND TaxiOut IS NOT NULL
    AND ArrDelay IS NOT NULL
)
SELECT * FROM clean
