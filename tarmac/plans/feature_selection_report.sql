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
), dict AS (
  SELECT column_name, value, row_count,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC) - 1 AS INTEGER) AS category_index
  FROM (
    SELECT column_name, value, count(*) AS row_count FROM (
      SELECT 'FlightNum' AS column_name, FlightNum AS value FROM clean
      UNION ALL
      SELECT 'TailNum' AS column_name, TailNum AS value FROM clean
      UNION ALL
      SELECT 'UniqueCarrier' AS column_name, UniqueCarrier AS value FROM clean
      UNION ALL
      SELECT 'Origin' AS column_name, Origin AS value FROM clean
      UNION ALL
      SELECT 'Dest' AS column_name, Dest AS value FROM clean
    ) GROUP BY column_name, value
  )
), indexed AS (
  SELECT c.row_id, c.Month, c.DayofMonth, c.DayOfWeek, c.DepTime, c.CRSDepTime, c.CRSArrTime, c.CRSElapsedTime, c.DepDelay, c.Distance, c.TaxiOut, c.ArrDelay AS label,
    CAST(d_FlightNum.category_index AS DOUBLE) AS FlightNum, CAST(d_TailNum.category_index AS DOUBLE) AS TailNum, CAST(d_UniqueCarrier.category_index AS DOUBLE) AS UniqueCarrier, CAST(d_Origin.category_index AS DOUBLE) AS Origin, CAST(d_Dest.category_index AS DOUBLE) AS Dest
  FROM clean c
  JOIN dict d_FlightNum ON d_FlightNum.column_name = 'FlightNum' AND d_FlightNum.value = c.FlightNum
  JOIN dict d_TailNum ON d_TailNum.column_name = 'TailNum' AND d_TailNum.value = c.TailNum
  JOIN dict d_UniqueCarrier ON d_UniqueCarrier.column_name = 'UniqueCarrier' AND d_UniqueCarrier.value = c.UniqueCarrier
  JOIN dict d_Origin ON d_Origin.column_name = 'Origin' AND d_Origin.value = c.Origin
  JOIN dict d_Dest ON d_Dest.column_name = 'Dest' AND d_Dest.value = c.Dest
), corr AS (
  SELECT 'Month' AS feature, 0 AS ord, covar_pop(Month, label) / NULLIF(stddev_pop(Month) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'DayofMonth' AS feature, 1 AS ord, covar_pop(DayofMonth, label) / NULLIF(stddev_pop(DayofMonth) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'DayOfWeek' AS feature, 2 AS ord, covar_pop(DayOfWeek, label) / NULLIF(stddev_pop(DayOfWeek) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'DepTime' AS feature, 3 AS ord, covar_pop(DepTime, label) / NULLIF(stddev_pop(DepTime) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'CRSDepTime' AS feature, 4 AS ord, covar_pop(CRSDepTime, label) / NULLIF(stddev_pop(CRSDepTime) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'CRSArrTime' AS feature, 5 AS ord, covar_pop(CRSArrTime, label) / NULLIF(stddev_pop(CRSArrTime) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'CRSElapsedTime' AS feature, 6 AS ord, covar_pop(CRSElapsedTime, label) / NULLIF(stddev_pop(CRSElapsedTime) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'DepDelay' AS feature, 7 AS ord, covar_pop(DepDelay, label) / NULLIF(stddev_pop(DepDelay) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'Distance' AS feature, 8 AS ord, covar_pop(Distance, label) / NULLIF(stddev_pop(Distance) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'TaxiOut' AS feature, 9 AS ord, covar_pop(TaxiOut, label) / NULLIF(stddev_pop(TaxiOut) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'FlightNum' AS feature, 10 AS ord, covar_pop(FlightNum, label) / NULLIF(stddev_pop(FlightNum) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'TailNum' AS feature, 11 AS ord, covar_pop(TailNum, label) / NULLIF(stddev_pop(TailNum) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'UniqueCarrier' AS feature, 12 AS ord, covar_pop(UniqueCarrier, label) / NULLIF(stddev_pop(UniqueCarrier) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'Origin' AS feature, 13 AS ord, covar_pop(Origin, label) / NULLIF(stddev_pop(Origin) * stddev_pop(label), 0) AS r FROM indexed
  UNION ALL
  SELECT 'Dest' AS feature, 14 AS ord, covar_pop(Dest, label) / NULLIF(stddev_pop(Dest) * stddev_pop(label), 0) AS r FROM indexed
), k AS (
  SELECT *, r IS NULL OR abs(r) >= 0.20 AS kept FROM corr
)
SELECT feature, r, kept,
  CASE WHEN kept THEN CAST(sum(CASE WHEN kept THEN 1 ELSE 0 END) OVER (ORDER BY ord DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) END AS position
FROM k
