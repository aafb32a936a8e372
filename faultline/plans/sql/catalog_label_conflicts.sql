-- Catalog pairs stored with two or more spellings of their label.
SELECT * FROM (
  SELECT sys_code, busi_code, count(*) AS rows,
         count(*) FILTER (WHERE busi_desc IS NULL) AS null_labels,
         count(DISTINCT busi_desc) AS raw_variants,
         count(DISTINCT nullif(lower(regexp_replace(regexp_replace(busi_desc, '^[\t\n\x{0B}\f\r \x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '')) AS clean_labels
  FROM busi_catalog GROUP BY sys_code, busi_code)
WHERE raw_variants >= 2
