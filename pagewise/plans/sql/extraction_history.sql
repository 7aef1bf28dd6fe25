-- Per document page: extractions, deliveries, times and whether the content changed.
SELECT doc_id, page_number, count(DISTINCT page_id) AS extractions, count(*) AS deliveries,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       count(DISTINCT md5(CAST(to_json(blocks) AS VARCHAR))) > 1 AS content_changed
FROM page_layouts
GROUP BY doc_id, page_number
