-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
SELECT row_id, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum,
  TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut, Cancelled, ingest_file, ingested_at
FROM flight_records
