-- Current pages whose full para-line text equals another page's.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), blk AS (
    SELECT doc_id, page_number, unnest(blocks) AS b, generate_subscripts(blocks, 1) - 1 AS block_pos
    FROM cur
), lns AS (
    SELECT doc_id, page_number, block_pos, b.number AS block_number,
           unnest(b.lines) AS l, generate_subscripts(b.lines, 1) - 1 AS line_index
    FROM blk WHERE b.lines IS NOT NULL
), pt AS (
    SELECT doc_id, page_number, block_pos, block_number, CAST(line_index AS INTEGER) AS line_index,
           regexp_replace(
               coalesce(array_to_string(list_transform(l.spans, lambda s: coalesce(s.text, '')), ''), ''),
               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text,
           coalesce(list_min(list_transform(l.spans, lambda s: s.bbox[2])), 0.0) AS y_position,
           list_max(list_transform(l.spans, lambda s: coalesce(s.size, 12.0))) AS font_size,
           l.bbox[1] AS x0, l.bbox[2] AS y0, l.bbox[3] AS x1, l.bbox[4] AS y1
    FROM lns
), pl AS (
    SELECT *, y1 - y0 AS line_height,
           CAST(row_number() OVER (PARTITION BY doc_id, page_number, block_number
                                   ORDER BY y_position, line_index) - 1 AS INTEGER) AS order_in_block
    FROM pt WHERE length(text) > 0
), prev AS (
    SELECT *,
           lag(y_position) OVER w AS p_y, lag(line_height) OVER w AS p_h, lag(font_size) OVER w AS p_size,
           lag(x0) OVER w AS p_x0, lag(text) OVER w AS p_text, row_number() OVER w AS rn_in_block
    FROM pl WINDOW w AS (PARTITION BY doc_id, page_number, block_number ORDER BY order_in_block)
), flags AS (
    SELECT *,
           y_position - (p_y + p_h) AS gap,
           (length(p_text) < 25 OR NOT regexp_matches(p_text, '[.!?]$')) AS incomplete,
           (regexp_matches(text, '^[\p{Ll}\x{aa}\x{ba}\x{2b0}-\x{2b8}\x{2c0}\x{2c1}\x{2e0}-\x{2e4}\x{345}\x{37a}\x{1d2c}-\x{1d6a}\x{1d78}\x{1d9b}-\x{1dbf}\x{2071}\x{207f}\x{2090}-\x{209c}\x{2170}-\x{217f}\x{24d0}-\x{24e9}\x{2c7c}\x{2c7d}\x{a69c}\x{a69d}\x{a770}\x{a7f8}\x{a7f9}\x{ab5c}-\x{ab5f}]') OR starts_with(text, 'and') OR starts_with(text, 'or')
            OR starts_with(text, 'but') OR starts_with(text, 'when') OR starts_with(text, 'where')
            OR starts_with(text, 'that') OR starts_with(text, 'which') OR starts_with(text, 'who'))
            AS continuation
    FROM prev
), breaks AS (
    SELECT *,
           CASE WHEN rn_in_block = 1 THEN false ELSE
               coalesce(gap > 1.5 * (p_h + line_height) / 2 AND gap > 5, false)
               OR coalesce(abs(font_size - p_size) > 2 AND NOT incomplete AND NOT continuation, false)
               OR coalesce(abs(x0 - p_x0) > 15 AND NOT incomplete, false) END AS is_break
    FROM flags
), grouped AS (
    SELECT *, CAST(sum(CAST(is_break AS INTEGER)) OVER (
                   PARTITION BY doc_id, page_number, block_number ORDER BY order_in_block
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS group_no
    FROM breaks
), pgroups AS (
    SELECT doc_id, page_number, block_number, group_no, min(block_pos) AS block_pos,
           list(text ORDER BY order_in_block) AS texts,
           min(x0) AS x0, min(y0) AS y0, max(x1) AS x1, max(y1) AS y1
    FROM grouped GROUP BY doc_id, page_number, block_number, group_no
), joined AS (
    SELECT *, list_reduce(texts, lambda acc, x:
               CASE WHEN suffix(acc, '-') AND regexp_matches(x, '^[\p{Ll}\x{aa}\x{ba}\x{2b0}-\x{2b8}\x{2c0}\x{2c1}\x{2e0}-\x{2e4}\x{345}\x{37a}\x{1d2c}-\x{1d6a}\x{1d78}\x{1d9b}-\x{1dbf}\x{2071}\x{207f}\x{2090}-\x{209c}\x{2170}-\x{217f}\x{24d0}-\x{24e9}\x{2c7c}\x{2c7d}\x{a69c}\x{a69d}\x{a770}\x{a7f8}\x{a7f9}\x{ab5c}-\x{ab5f}]')
                    THEN left(acc, length(acc) - 1) || x ELSE acc || ' ' || x END) AS raw
    FROM pgroups
), cleaned AS (
    SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw,
               '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '[^\x{00}-\x{7f}]+', ' ', 'g'),
               '\s+([.,!?;:])', '\1', 'g'), '([.,!?;:])\s*([A-Za-z])', '\1 \2', 'g')) AS clean
    FROM joined
), listing AS (
    SELECT doc_id, file_name AS document FROM pdf_files WHERE lower(file_name) LIKE '%.pdf'
), paras AS (
    SELECT c.doc_id, l.document, c.page_number,
           CAST(row_number() OVER (PARTITION BY c.doc_id, c.page_number
                                   ORDER BY c.block_pos, c.block_number, c.group_no) - 1 AS INTEGER)
               AS paragraph_id,
           c.clean AS text, c.x0, c.y0, c.x1, c.y1
    FROM cleaned AS c JOIN listing AS l USING (doc_id)
    WHERE length(c.clean) >= 30
), pages AS (
    SELECT doc_id, page_number, string_agg(text, chr(10) ORDER BY block_pos, order_in_block) AS page_text
    FROM pl GROUP BY doc_id, page_number
), g AS (
    SELECT page_text, count(*) AS group_size, min((doc_id, page_number)) AS first
    FROM pages WHERE length(page_text) > 0 GROUP BY page_text HAVING count(*) > 1
)
SELECT p.doc_id, p.page_number, g.group_size, g.first[1] AS first_doc_id, g.first[2] AS first_page
FROM pages AS p JOIN g USING (page_text)
