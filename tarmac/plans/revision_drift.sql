-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
WITH v AS (
  SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, ingested_at, row_id,
    CASE WHEN regexp_matches(trim(ArrDelay), '^[+-]?[0-9]+([.][0-9]*)?$')
         THEN try_cast(regexp_extract(trim(ArrDelay), '^([+-]?[0-9]+)', 1) AS INTEGER)
         WHEN regexp_matches(trim(ArrDelay), '^[+-]?[.][0-9]*$') THEN 0 END AS d
  FROM flight_records
), vs AS (
  SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, count(*) AS versions, max(ingested_at) AS last_at
  FROM (SELECT DISTINCT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, ingested_at, row_id FROM v)
  GROUP BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin
), fr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin ORDER BY ingested_at, row_id) AS rn FROM v) WHERE rn = 1
), la AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin ORDER BY ingested_at DESC, row_id DESC) AS rn FROM v) WHERE rn = 1
), j AS (
  SELECT vs.versions, strftime(vs.last_at, '%Y-%m') AS period, fr.d AS old, la.d AS new
  FROM vs
  JOIN fr ON vs.Year IS NOT DISTINCT FROM fr.Year AND vs.Month IS NOT DISTINCT FROM fr.Month AND vs.DayofMonth IS NOT DISTINCT FROM fr.DayofMonth AND vs.UniqueCarrier IS NOT DISTINCT FROM fr.UniqueCarrier AND vs.FlightNum IS NOT DISTINCT FROM fr.FlightNum AND vs.Origin IS NOT DISTINCT FROM fr.Origin
  JOIN la ON vs.Year IS NOT DISTINCT FROM la.Year AND vs.Month IS NOT DISTINCT FROM la.Month AND vs.DayofMonth IS NOT DISTINCT FROM la.DayofMonth AND vs.UniqueCarrier IS NOT DISTINCT FROM la.UniqueCarrier AND vs.FlightNum IS NOT DISTINCT FROM la.FlightNum AND vs.Origin IS NOT DISTINCT FROM la.Origin
  WHERE vs.versions > 1
)
SELECT period, count(*) AS revised_flights, CAST(sum(versions - 1) AS BIGINT) AS revisions,
  count(*) FILTER (WHERE old IS DISTINCT FROM new) AS changed_flights, avg(abs(new - old)) AS mean_abs_change
FROM j GROUP BY period
