-- Raw side-table rows whose join key is empty after normalization, counted per raw key cell.
SELECT 'characteristics_roll' AS source_table, "PARCEL_NUMBER" AS raw_key, count(*) AS row_count
FROM characteristics_roll
WHERE regexp_replace(coalesce("PARCEL_NUMBER", ''), '[^0-9A-Za-z]', '', 'g') = ''
GROUP BY "PARCEL_NUMBER"
UNION ALL
SELECT 'transfer_list', "PARCEL_NUMBER", count(*)
FROM transfer_list
WHERE regexp_replace(coalesce("PARCEL_NUMBER", ''), '[^0-9A-Za-z]', '', 'g') = ''
GROUP BY "PARCEL_NUMBER"
UNION ALL
SELECT 'rate_areas', tra, count(*)
FROM rate_areas
WHERE regexp_replace(coalesce(tra, ''), '[^0-9]', '', 'g') = ''
GROUP BY tra
