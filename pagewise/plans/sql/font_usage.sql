-- Per document and font: spans, characters, share of the document's
-- characters, bold flag and mean size, over the current pages' spans.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), b AS (
    SELECT doc_id, unnest(blocks) AS b FROM cur
), l AS (
    SELECT doc_id, unnest(b.lines) AS l FROM b WHERE b.lines IS NOT NULL
), s AS (
    SELECT doc_id, unnest(l.spans) AS s FROM l WHERE l.spans IS NOT NULL
), per_font AS (
    SELECT doc_id, s.font AS font, count(*) AS spans,
           sum(coalesce(length(s.text), 0)) AS chars, avg(s.size) AS avg_size
    FROM s GROUP BY doc_id, s.font
)
SELECT doc_id, font, spans, CAST(chars AS BIGINT) AS chars,
       CASE WHEN sum(chars) OVER (PARTITION BY doc_id) > 0
            THEN chars / sum(chars) OVER (PARTITION BY doc_id) END AS share,
       coalesce(contains(font, 'Bold'), false) AS bold, avg_size
FROM per_font
