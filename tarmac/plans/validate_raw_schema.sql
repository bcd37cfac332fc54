-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
WITH req(column_name) AS (
  VALUES ('Month'), ('DayofMonth'), ('DayOfWeek'), ('FlightNum'), ('TailNum'), ('DepTime'), ('CRSDepTime'),
         ('CRSArrTime'), ('UniqueCarrier'), ('CRSElapsedTime'), ('ArrDelay'), ('DepDelay'), ('Origin'), ('Dest'),
         ('Distance'), ('TaxiOut'), ('Cancelled')
), cols AS (
  SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'flight_records'
)
SELECT req.column_name, cols.column_name IS NOT NULL AS present,
  CASE cols.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
       WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp'
       ELSE lower(cols.data_type) END AS source_type
FROM req LEFT JOIN cols ON cols.column_name = req.column_name
