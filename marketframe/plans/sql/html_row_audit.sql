WITH t AS (
    SELECT page_id, regexp_extract_all(
        regexp_extract(html, '(?is)<table\b[^>]*>(.*?)</table', 1), '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS rws
    FROM listing_pages WHERE regexp_matches(html, '(?i)<table\b')
),
r AS (SELECT page_id, unnest(rws) AS r, unnest(range(len(rws))) AS row_index, rws[1] AS h FROM t)
SELECT page_id, CAST(row_index AS INTEGER) AS row_index,
    CAST(len(regexp_extract_all(r, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)) AS INTEGER) AS n_cells,
    CAST(len(regexp_extract_all(h, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1)) AS INTEGER) AS n_header
FROM r
WHERE row_index > 0
  AND len(regexp_extract_all(r, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1))
      <> len(regexp_extract_all(h, '(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>', 1))
