-- Distinct ids per landing hour from stripped, non-blank manifest lines.
SELECT DISTINCT ingest_date, hour, id FROM (
    SELECT ingest_date, hour,
           regexp_replace(line, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g') AS id
    FROM manifests) WHERE id <> ''
