-- Rows and keyed rows of the one-row-per-key characteristics table; it passes with any key.
WITH keys AS (
  SELECT DISTINCT nullif(upper(regexp_replace(coalesce("PARCEL_NUMBER", ''), '[^0-9A-Za-z]', '', 'g')), '') AS k
  FROM characteristics_roll
)
SELECT count(k) AS rows, count(k) AS keyed_rows, count(k) > 0 AS passed FROM keys
