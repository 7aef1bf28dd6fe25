-- Lines for heading detection: span texts joined, mis-decoded bullet and
-- dash repaired, Unicode white space stripped (the characters Python's
-- str.strip removes), first-span typography, document reading order.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), b AS (
    SELECT doc_id, page_number, unnest(blocks) AS b,
           generate_subscripts(blocks, 1) - 1 AS block_pos
    FROM cur
), l AS (
    SELECT doc_id, page_number, block_pos, b.number AS block_number,
           unnest(b.lines) AS l, generate_subscripts(b.lines, 1) - 1 AS line_index
    FROM b WHERE b.lines IS NOT NULL
), t AS (
    SELECT *,
           regexp_replace(
               replace(replace(
                   coalesce(array_to_string(list_transform(l.spans, lambda s: coalesce(s.text, '')), ''), ''),
                   'â€¢', '•'), 'â€“', '-'),
               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g') AS text
    FROM l
)
SELECT doc_id, page_number, block_number, CAST(line_index AS INTEGER) AS line_index,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY page_number, block_pos, line_index) - 1
            AS INTEGER) AS line_no,
       text,
       l.spans[1].size AS font_size,
       l.spans[1].font AS font,
       CASE WHEN contains(l.spans[1].font, 'Bold') THEN 1 ELSE 0 END AS bold,
       l.spans[1].bbox[1] AS x0,
       l.spans[1].bbox[2] AS y0,
       l.spans[len(l.spans)].bbox[3] AS x1,
       l.spans[1].bbox[4] AS y1
FROM t
WHERE length(text) > 0
