-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
WITH req AS (SELECT DISTINCT request_id, input_file, model FROM run_requests),
files AS (SELECT DISTINCT ingest_file FROM flight_records),
checked AS (
  SELECT request_id, model,
    CASE WHEN model IS NULL OR model NOT IN ('lr', 'gbtr', 'rfr', 'rfc') THEN 'unknown_model'
         WHEN input_file IS NULL OR input_file NOT IN (SELECT ingest_file FROM files) THEN 'missing_file' END AS reason
  FROM req
)
SELECT request_id, model, reason IS NULL AS accepted, reason FROM checked
