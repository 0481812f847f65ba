SELECT DISTINCT nid, raw_value,
       coalesce(replace(raw_value, begun.code::VARCHAR, begun.label), raw_value) AS legacy_label,
       coalesce(r.label, raw_value) AS intended_label, legacy_label <> intended_label AS damaged
FROM major_rows r
LEFT JOIN major_codes begun
  ON begun.code = coalesce(try_cast(regexp_extract(ltrim(raw_value, ' '), '^[+-]?\d+(\.\d+)?') AS DOUBLE), 0)
WHERE is_latest AND raw_value IS NOT NULL
