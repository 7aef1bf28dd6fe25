-- Catalogued documents treated as PDFs: file name ends with .pdf in any case.
SELECT doc_id,
       file_name AS document,
       regexp_replace(path, '/?[^/]*$', '') AS folder,
       parse_error IS NOT NULL AS failed
FROM pdf_files
WHERE lower(file_name) LIKE '%.pdf'
