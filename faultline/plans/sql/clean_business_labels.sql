-- Catalog rows with trimmed, space-collapsed, lower-cased labels.
SELECT id, sys_code, busi_code, nullif(lower(regexp_replace(regexp_replace(busi_desc, '^[\t\n\x{0B}\f\r \x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS busi_desc_clean FROM busi_catalog
