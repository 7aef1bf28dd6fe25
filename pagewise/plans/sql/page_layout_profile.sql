-- Per catalogued document: counts over the blocks, lines and spans of its
-- current pages.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), b AS (
    SELECT doc_id, page_number, unnest(blocks) AS b FROM cur
), per_block AS (
    SELECT doc_id, page_number, b.type AS type, b.lines IS NOT NULL AS has_lines,
           coalesce(len(b.lines), 0) AS lines,
           coalesce(list_sum(list_transform(b.lines, lambda x: coalesce(len(x.spans), 0))), 0) AS spans,
           coalesce(list_sum(list_transform(b.lines, lambda x: coalesce(list_sum(
               list_transform(x.spans, lambda s: coalesce(length(s.text), 0))), 0))), 0) AS chars
    FROM b
), per_page AS (
    SELECT c.doc_id, c.page_number,
           count(pb.doc_id) AS blocks,
           count(pb.doc_id) FILTER (WHERE pb.type = 1) AS image_blocks,
           count(pb.doc_id) FILTER (WHERE pb.has_lines) = 0 AS scanned,
           coalesce(sum(pb.lines), 0) AS lines, coalesce(sum(pb.spans), 0) AS spans,
           coalesce(sum(pb.chars), 0) AS chars
    FROM cur AS c LEFT JOIN per_block AS pb USING (doc_id, page_number)
    GROUP BY c.doc_id, c.page_number
), per_doc AS (
    SELECT doc_id, count(*) AS pages, count(*) FILTER (WHERE scanned) AS scanned_pages,
           sum(blocks) AS blocks, sum(image_blocks) AS image_blocks, sum(lines) AS lines,
           sum(spans) AS spans, sum(chars) AS chars, max(page_number) AS max_page
    FROM per_page GROUP BY doc_id
)
SELECT f.doc_id,
       CAST(coalesce(d.pages, 0) AS BIGINT) AS pages,
       CAST(coalesce(d.scanned_pages, 0) AS BIGINT) AS scanned_pages,
       CAST(coalesce(d.blocks, 0) AS BIGINT) AS blocks,
       CAST(coalesce(d.image_blocks, 0) AS BIGINT) AS image_blocks,
       CAST(coalesce(d.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(d.spans, 0) AS BIGINT) AS spans,
       CAST(coalesce(d.chars, 0) AS BIGINT) AS chars,
       CAST(d.max_page AS INTEGER) AS max_page,
       f.declared_pages IS NOT NULL AND f.declared_pages <> coalesce(d.pages, 0) AS declared_mismatch
FROM pdf_files AS f LEFT JOIN per_doc AS d USING (doc_id)
