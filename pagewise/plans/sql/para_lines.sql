-- Lines for paragraph rebuilding: stripped joined text, top y, largest font
-- (null sizes as 12), the line's own box, order within the block.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), b AS (
    SELECT doc_id, page_number, unnest(blocks) AS b FROM cur
), l AS (
    SELECT doc_id, page_number, b.number AS block_number,
           unnest(b.lines) AS l, generate_subscripts(b.lines, 1) - 1 AS line_index
    FROM b WHERE b.lines IS NOT NULL
), t AS (
    SELECT doc_id, page_number, block_number, line_index,
           regexp_replace(
               coalesce(array_to_string(list_transform(l.spans, lambda s: coalesce(s.text, '')), ''), ''),
               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g') AS text,
           coalesce(list_min(list_transform(l.spans, lambda s: s.bbox[2])), 0.0) AS y_position,
           list_max(list_transform(l.spans, lambda s: coalesce(s.size, 12.0))) AS font_size,
           l.bbox[1] AS x0, l.bbox[2] AS y0, l.bbox[3] AS x1, l.bbox[4] AS y1
    FROM l
)
SELECT doc_id, page_number, block_number, CAST(line_index AS INTEGER) AS line_index,
       CAST(row_number() OVER (PARTITION BY doc_id, page_number, block_number
                               ORDER BY y_position, line_index) - 1 AS INTEGER) AS order_in_block,
       text, y_position, font_size, x0, y0, x1, y1, y1 - y0 AS line_height
FROM t
WHERE length(text) > 0
