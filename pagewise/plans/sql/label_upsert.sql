-- Current label of every labelled line that exists in the current pages:
-- latest labeled_at wins (ties by larger label_id).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), b AS (
    SELECT doc_id, page_number, unnest(blocks) AS b FROM cur
), keys AS (
    SELECT DISTINCT doc_id, page_number, b.number AS block_number,
           CAST(generate_subscripts(b.lines, 1) - 1 AS INTEGER) AS line_index
    FROM b WHERE b.lines IS NOT NULL
), lab AS (
    SELECT *,
           row_number() OVER w_latest AS rn,
           count(*) OVER w_key AS n_labels,
           min(is_heading) OVER w_key <> max(is_heading) OVER w_key AS conflicting
    FROM line_labels
    WINDOW w_key AS (PARTITION BY doc_id, page_number, block_number, line_index),
           w_latest AS (PARTITION BY doc_id, page_number, block_number, line_index
                        ORDER BY labeled_at DESC, label_id DESC)
)
SELECT lab.doc_id, lab.page_number, lab.block_number, lab.line_index, lab.is_heading,
       lab.annotator, lab.labeled_at, CAST(lab.n_labels AS INTEGER) AS n_labels, lab.conflicting
FROM lab JOIN keys USING (doc_id, page_number, block_number, line_index)
WHERE lab.rn = 1
