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
), r AS (
  SELECT CAST(min(Month) AS DOUBLE) AS Month_lo, CAST(max(Month) AS DOUBLE) AS Month_hi,
    CAST(min(DayofMonth) AS DOUBLE) AS DayofMonth_lo, CAST(max(DayofMonth) AS DOUBLE) AS DayofMonth_hi,
    CAST(min(DayOfWeek) AS DOUBLE) AS DayOfWeek_lo, CAST(max(DayOfWeek) AS DOUBLE) AS DayOfWeek_hi,
    CAST(min(DepTime) AS DOUBLE) AS DepTime_lo, CAST(max(DepTime) AS DOUBLE) AS DepTime_hi,
    CAST(min(CRSDepTime) AS DOUBLE) AS CRSDepTime_lo, CAST(max(CRSDepTime) AS DOUBLE) AS CRSDepTime_hi,
    CAST(min(CRSArrTime) AS DOUBLE) AS CRSArrTime_lo, CAST(max(CRSArrTime) AS DOUBLE) AS CRSArrTime_hi,
    CAST(min(CRSElapsedTime) AS DOUBLE) AS CRSElapsedTime_lo, CAST(max(CRSElapsedTime) AS DOUBLE) AS CRSElapsedTime_hi,
    CAST(min(DepDelay) AS DOUBLE) AS DepDelay_lo, CAST(max(DepDelay) AS DOUBLE) AS DepDelay_hi,
    CAST(min(Distance) AS DOUBLE) AS Distance_lo, CAST(max(Distance) AS DOUBLE) AS Distance_hi,
    CAST(min(TaxiOut) AS DOUBLE) AS TaxiOut_lo, CAST(max(TaxiOut) AS DOUBLE) AS TaxiOut_hi,
    CAST(min(FlightNum) AS DOUBLE) AS FlightNum_lo, CAST(max(FlightNum) AS DOUBLE) AS FlightNum_hi,
    CAST(min(TailNum) AS DOUBLE) AS TailNum_lo, CAST(max(TailNum) AS DOUBLE) AS TailNum_hi,
    CAST(min(UniqueCarrier) AS DOUBLE) AS UniqueCarrier_lo, CAST(max(UniqueCarrier) AS DOUBLE) AS UniqueCarrier_hi,
    CAST(min(Origin) AS DOUBLE) AS Origin_lo, CAST(max(Origin) AS DOUBLE) AS Origin_hi,
    CAST(min(Dest) AS DOUBLE) AS Dest_lo, CAST(max(Dest) AS DOUBLE) AS Dest_hi
  FROM indexed
) 
SELECT indexed.row_id, indexed.label, CASE WHEN r.UniqueCarrier_hi = r.UniqueCarrier_lo THEN 0.5 ELSE (CAST(indexed.UniqueCarrier AS DOUBLE) - r.UniqueCarrier_lo) / (r.UniqueCarrier_hi - r.UniqueCarrier_lo) END AS UniqueCarrier, CASE WHEN r.TaxiOut_hi = r.TaxiOut_lo THEN 0.5 ELSE (CAST(indexed.TaxiOut AS DOUBLE) - r.TaxiOut_lo) / (r.TaxiOut_hi - r.TaxiOut_lo) END AS TaxiOut, CASE WHEN r.DepDelay_hi = r.DepDelay_lo THEN 0.5 ELSE (CAST(indexed.DepDelay AS DOUBLE) - r.DepDelay_lo) / (r.DepDelay_hi - r.DepDelay_lo) END AS DepDelay,
  [CASE WHEN r.UniqueCarrier_hi = r.UniqueCarrier_lo THEN 0.5 ELSE (CAST(indexed.UniqueCarrier AS DOUBLE) - r.UniqueCarrier_lo) / (r.UniqueCarrier_hi - r.UniqueCarrier_lo) END, CASE WHEN r.TaxiOut_hi = r.TaxiOut_lo THEN 0.5 ELSE (CAST(indexed.TaxiOut AS DOUBLE) - r.TaxiOut_lo) / (r.TaxiOut_hi - r.TaxiOut_lo) END, CASE WHEN r.DepDelay_hi = r.DepDelay_lo THEN 0.5 ELSE (CAST(indexed.DepDelay AS DOUBLE) - r.DepDelay_lo) / (r.DepDelay_hi - r.DepDelay_lo) END] AS features
FROM indexed, r
