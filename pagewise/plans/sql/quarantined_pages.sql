-- Page extractions kept out of the current-pages table: the document is not
-- catalogued, or it is catalogued with a parse error.  Copies count once.
SELECT DISTINCT
       p.page_id,
       p.doc_id,
       p.page_number,
       p.extracted_at,
       CASE WHEN f.doc_id IS NULL THEN 'uncatalogued' ELSE 'parse_error' END AS reason
FROM page_layouts AS p
LEFT JOIN pdf_files AS f ON f.doc_id = p.doc_id
WHERE f.doc_id IS NULL OR f.parse_error IS NOT NULL
