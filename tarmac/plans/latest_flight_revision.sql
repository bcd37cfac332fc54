-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin
    ORDER BY ingested_at DESC, row_id DESC) AS rn
  FROM flight_records
) WHERE rn = 1
