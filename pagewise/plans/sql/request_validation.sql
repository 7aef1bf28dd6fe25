-- One row per request_id: required fields present and documents listed.
WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rn
        FROM analysis_requests) AS t
    WHERE rn = 1
), names AS (
    SELECT DISTINCT request_id, d.filename AS filename
    FROM (SELECT request_id, unnest(documents) AS d FROM r) AS x
    WHERE d.filename IS NOT NULL
), counts AS (
    SELECT n.request_id,
           count(*) AS n_documents,
           count(*) FILTER (WHERE n.filename NOT IN (SELECT file_name FROM pdf_files
                                                      WHERE file_name IS NOT NULL)) AS n_unknown
    FROM names AS n GROUP BY n.request_id
), checked AS (
    SELECT request_id,
           CASE WHEN persona.role IS NULL THEN 'missing persona'
                WHEN job_to_be_done.task IS NULL THEN 'missing task'
                WHEN coalesce(len(documents), 0) = 0 THEN 'no documents'
           END AS reason
    FROM r
)
SELECT c.request_id, c.reason IS NULL AS valid, c.reason,
       CAST(coalesce(k.n_documents, 0) AS INTEGER) AS n_documents,
       CAST(coalesce(k.n_unknown, 0) AS INTEGER) AS n_unknown
FROM checked AS c LEFT JOIN counts AS k USING (request_id)
