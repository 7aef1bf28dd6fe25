-- One row per span of every line of every text block of the current pages.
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
), s AS (
    SELECT doc_id, page_number, block_number, line_index,
           unnest(l.spans) AS s, generate_subscripts(l.spans, 1) - 1 AS span_index
    FROM l WHERE l.spans IS NOT NULL
)
SELECT doc_id, page_number, block_number, CAST(line_index AS INTEGER) AS line_index,
       CAST(span_index AS INTEGER) AS span_index,
       s.text AS text, s.size AS size, s.font AS font,
       s.bbox[1] AS x0, s.bbox[2] AS y0, s.bbox[3] AS x1, s.bbox[4] AS y1
FROM s
