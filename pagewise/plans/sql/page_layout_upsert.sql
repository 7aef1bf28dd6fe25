-- Current pages of catalogued, successfully parsed documents: latest
-- extraction per page (ties by larger page_id), with the distinct versions.
WITH ok AS (
    SELECT * FROM page_layouts
    WHERE doc_id IN (SELECT doc_id FROM pdf_files WHERE parse_error IS NULL)
), versions AS (
    SELECT doc_id, page_number, count(DISTINCT page_id) AS versions
    FROM ok GROUP BY doc_id, page_number
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                 ORDER BY extracted_at DESC, page_id DESC) AS rn
    FROM ok
)
SELECT r.doc_id, r.page_number, r.page_id, r.width, r.height, r.extracted_at, r.blocks,
       CAST(v.versions AS INTEGER) AS versions
FROM ranked AS r JOIN versions AS v USING (doc_id, page_number)
WHERE r.rn = 1
