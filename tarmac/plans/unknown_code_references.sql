-- DuckDB statement of what the job of the same name returns; tables are views under their own names.
WITH codes AS (
  SELECT 'carrier' AS code_kind, UniqueCarrier AS code FROM flight_records
  UNION ALL SELECT 'origin', Origin FROM flight_records
  UNION ALL SELECT 'dest', Dest FROM flight_records
  UNION ALL SELECT 'tail', TailNum FROM flight_records
), known AS (
  SELECT 'carrier' AS code_kind, Code AS code FROM carrier_codes
  UNION ALL SELECT 'origin', iata FROM airport_codes
  UNION ALL SELECT 'dest', iata FROM airport_codes
  UNION ALL SELECT 'tail', tailnum FROM aircraft_registry
)
SELECT code_kind, code, count(*) AS row_count
FROM codes
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.code_kind = codes.code_kind AND k.code = codes.code)
GROUP BY code_kind, code
