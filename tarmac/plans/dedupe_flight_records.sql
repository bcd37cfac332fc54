-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
SELECT DISTINCT * FROM flight_records
