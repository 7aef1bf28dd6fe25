-- Per collection: documents, listed, failed, pages, paragraphs, headings.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), blk AS (
    SELECT doc_id, page_number, unnest(blocks) AS b, generate_subscripts(blocks, 1) - 1 AS block_pos
    FROM cur
), lns AS (
    SELECT doc_id, page_number, block_pos, b.number AS block_number,
           unnest(b.lines) AS l, generate_subscripts(b.lines, 1) - 1 AS line_index
    FROM blk WHERE b.lines IS NOT NULL
), txt AS (
    SELECT *, regexp_replace(
               replace(replace(
                   coalesce(array_to_string(list_transform(l.spans, lambda s: coalesce(s.text, '')), ''), ''),
                   'â€¢', '•'), 'â€“', '-'),
               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text
    FROM lns
), kept AS (
    SELECT doc_id, page_number, block_number, CAST(line_index AS INTEGER) AS line_index,
           CAST(row_number() OVER (PARTITION BY doc_id ORDER BY page_number, block_pos, line_index) - 1
                AS INTEGER) AS line_no,
           text, l.spans[1].size AS font_size,
           CASE WHEN contains(l.spans[1].font, 'Bold') THEN 1 ELSE 0 END AS bold,
           l.spans[1].bbox[1] AS x0, l.spans[1].bbox[2] AS y0,
           l.spans[len(l.spans)].bbox[3] AS x1, l.spans[1].bbox[4] AS y1
    FROM txt WHERE length(text) > 0
), feats AS (
    SELECT doc_id, line_no, page_number, block_number, line_index, text, font_size, x0,
           CASE WHEN line_no = 0 THEN 0.0
                ELSE y0 - lag(y1) OVER (PARTITION BY doc_id ORDER BY line_no) END AS distance_above,
           y1 - y0 AS line_height, x1 - x0 AS line_len, bold,
           CASE WHEN regexp_matches(text, '^[\p{Lu}\x{2160}-\x{216f}\x{24b6}-\x{24cf}\x{1f130}-\x{1f149}\x{1f150}-\x{1f169}\x{1f170}-\x{1f189}]') THEN 1 ELSE 0 END AS first_caps,
           CASE WHEN regexp_matches(text, '[\p{Lu}\x{2160}-\x{216f}\x{24b6}-\x{24cf}\x{1f130}-\x{1f149}\x{1f150}-\x{1f169}\x{1f170}-\x{1f189}]')
                 AND NOT regexp_matches(text, '[\p{Ll}\x{aa}\x{ba}\x{2b0}-\x{2b8}\x{2c0}\x{2c1}\x{2e0}-\x{2e4}\x{345}\x{37a}\x{1d2c}-\x{1d6a}\x{1d78}\x{1d9b}-\x{1dbf}\x{2071}\x{207f}\x{2090}-\x{209c}\x{2170}-\x{217f}\x{24d0}-\x{24e9}\x{2c7c}\x{2c7d}\x{a69c}\x{a69d}\x{a770}\x{a7f8}\x{a7f9}\x{ab5c}-\x{ab5f}\p{Lt}]') THEN 1 ELSE 0 END AS all_caps,
           CASE WHEN suffix(text, '.') THEN 0 ELSE 1 END AS is_ending_with_fullstop,
           y0 AS distance_from_top, 0 AS label
    FROM kept WHERE page_number <= 100
), stats AS (
    SELECT doc_id, avg(font_size) AS font_size_mean, stddev_pop(font_size) AS font_size_std,
           avg(x0) AS x0_mean, stddev_pop(x0) AS x0_std,
           avg(distance_above) AS distance_above_mean, stddev_pop(distance_above) AS distance_above_std,
           avg(line_height) AS line_height_mean, stddev_pop(line_height) AS line_height_std,
           avg(line_len) AS line_len_mean, stddev_pop(line_len) AS line_len_std
    FROM feats GROUP BY doc_id
), zs AS (
    SELECT f.doc_id, f.line_no, f.page_number, f.block_number, f.line_index, f.text,
           CASE WHEN f.font_size IS NULL THEN NULL WHEN s.font_size_std > 1e-5 THEN (f.font_size - s.font_size_mean) / s.font_size_std ELSE 0.0 END AS font_size,
           CASE WHEN f.x0 IS NULL THEN NULL WHEN s.x0_std > 1e-5 THEN (f.x0 - s.x0_mean) / s.x0_std ELSE 0.0 END AS x0,
           CASE WHEN f.distance_above IS NULL THEN NULL WHEN s.distance_above_std > 1e-5 THEN (f.distance_above - s.distance_above_mean) / s.distance_above_std ELSE 0.0 END AS distance_above,
           CASE WHEN f.line_height IS NULL THEN NULL WHEN s.line_height_std > 1e-5 THEN (f.line_height - s.line_height_mean) / s.line_height_std ELSE 0.0 END AS line_height,
           CASE WHEN f.line_len IS NULL THEN NULL WHEN s.line_len_std > 1e-5 THEN (f.line_len - s.line_len_mean) / s.line_len_std ELSE 0.0 END AS line_len,
           f.bold, f.first_caps, f.all_caps, f.is_ending_with_fullstop, f.distance_from_top, f.label,
           f.font_size AS font_size_raw, f.x0 AS x0_raw
    FROM feats AS f JOIN stats AS s USING (doc_id)
), keys AS (
    SELECT DISTINCT doc_id, page_number, b.number AS block_number,
           CAST(generate_subscripts(b.lines, 1) - 1 AS INTEGER) AS line_index
    FROM (SELECT doc_id, page_number, unnest(blocks) AS b FROM cur) AS x
    WHERE b.lines IS NOT NULL
), lab AS (
    SELECT doc_id, page_number, block_number, line_index, is_heading FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number, block_number, line_index
                                     ORDER BY labeled_at DESC, label_id DESC) AS rn
        FROM line_labels) AS t
    WHERE rn = 1
), cur_labels AS (
    SELECT lab.* FROM lab JOIN keys USING (doc_id, page_number, block_number, line_index)
), labelled AS (
    SELECT zs.* EXCLUDE (label), cl.is_heading AS label
    FROM zs JOIN cur_labels AS cl USING (doc_id, page_number, block_number, line_index)
), hl AS (
    SELECT doc_id, page_number, line_no, text, bold, distance_from_top AS y,
           x0_raw, font_size_raw, x0 AS x0_z, font_size AS font_size_z
    FROM labelled WHERE label = 1
), gapped AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR y - lag(y) OVER w > 5 THEN 1 ELSE 0 END AS new_group
    FROM hl WINDOW w AS (PARTITION BY doc_id, page_number ORDER BY y, line_no)
), numbered AS (
    SELECT *, CAST(sum(new_group) OVER (PARTITION BY doc_id, page_number ORDER BY y, line_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1
                   AS INTEGER) AS group_no
    FROM gapped
), xs AS (
    SELECT doc_id, page_number, list_sort(list_distinct(list(x0_raw))) AS xs_raw,
           list_sort(list_distinct(list(x0_z))) AS xs_z
    FROM hl GROUP BY doc_id, page_number
), groups AS (
    SELECT doc_id, page_number, group_no,
           string_agg(text, ' ' ORDER BY y, line_no) AS text,
           first(x0_raw ORDER BY y, line_no) AS x0,
           first(font_size_raw ORDER BY y, line_no) AS font_size,
           first(bold ORDER BY y, line_no) AS bold,
           first(y ORDER BY y, line_no) AS y,
           CAST(count(*) AS INTEGER) AS n_lines,
           first(x0_z ORDER BY y, line_no) AS x0_z,
           first(font_size_z ORDER BY y, line_no) AS font_size_z
    FROM numbered GROUP BY doc_id, page_number, group_no
), levels AS (
    SELECT g.*, x.xs_raw, x.xs_z,
           CASE WHEN abs(g.x0 - x.xs_raw[1]) < 0.5 THEN
                    CASE WHEN g.bold = 1 AND g.font_size >= 13 THEN 'H1'
                         WHEN g.bold = 1 OR g.font_size >= 11 THEN 'H2' ELSE 'H3' END
                WHEN len(x.xs_raw) >= 2 AND abs(g.x0 - x.xs_raw[2]) < 0.5 THEN 'H2'
                ELSE 'H3' END AS level_raw,
           CASE WHEN abs(g.x0_z - x.xs_z[1]) < 0.5 THEN
                    CASE WHEN g.bold = 1 AND g.font_size_z >= 13 THEN 'H1'
                         WHEN g.bold = 1 OR g.font_size_z >= 11 THEN 'H2' ELSE 'H3' END
                WHEN len(x.xs_z) >= 2 AND abs(g.x0_z - x.xs_z[2]) < 0.5 THEN 'H2'
                ELSE 'H3' END AS level_norm
    FROM groups AS g JOIN xs AS x USING (doc_id, page_number)
), heads AS (
    SELECT l.doc_id, l.page_number, l.group_no, l.text, l.y AS position_from_top
    FROM levels AS l JOIN pdf_files AS f USING (doc_id)
    WHERE lower(f.file_name) LIKE '%.pdf'
), pblk AS (
    SELECT doc_id, page_number, unnest(blocks) AS b, generate_subscripts(blocks, 1) - 1 AS block_pos
    FROM cur
), plns AS (
    SELECT doc_id, page_number, block_pos, b.number AS block_number,
           unnest(b.lines) AS l, generate_subscripts(b.lines, 1) - 1 AS line_index
    FROM pblk WHERE b.lines IS NOT NULL
), pt AS (
    SELECT doc_id, page_number, block_pos, block_number, CAST(line_index AS INTEGER) AS line_index,
           regexp_replace(
               coalesce(array_to_string(list_transform(l.spans, lambda s: coalesce(s.text, '')), ''), ''),
               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text,
           coalesce(list_min(list_transform(l.spans, lambda s: s.bbox[2])), 0.0) AS y_position,
           list_max(list_transform(l.spans, lambda s: coalesce(s.size, 12.0))) AS font_size,
           l.bbox[1] AS x0, l.bbox[2] AS y0, l.bbox[3] AS x1, l.bbox[4] AS y1
    FROM plns
), pl AS (
    SELECT *, y1 - y0 AS line_height,
           CAST(row_number() OVER (PARTITION BY doc_id, page_number, block_number
                                   ORDER BY y_position, line_index) - 1 AS INTEGER) AS order_in_block
    FROM pt WHERE length(text) > 0
), prev AS (
    SELECT *,
           lag(y_position) OVER w AS p_y, lag(line_height) OVER w AS p_h, lag(font_size) OVER w AS p_size,
           lag(x0) OVER w AS p_x0, lag(text) OVER w AS p_text, row_number() OVER w AS rn_in_block
    FROM pl WINDOW w AS (PARTITION BY doc_id, page_number, block_number ORDER BY order_in_block)
), flags AS (
    SELECT *,
           y_position - (p_y + p_h) AS gap,
           (length(p_text) < 25 OR NOT regexp_matches(p_text, '[.!?]$')) AS incomplete,
           (regexp_matches(text, '^[\p{Ll}\x{aa}\x{ba}\x{2b0}-\x{2b8}\x{2c0}\x{2c1}\x{2e0}-\x{2e4}\x{345}\x{37a}\x{1d2c}-\x{1d6a}\x{1d78}\x{1d9b}-\x{1dbf}\x{2071}\x{207f}\x{2090}-\x{209c}\x{2170}-\x{217f}\x{24d0}-\x{24e9}\x{2c7c}\x{2c7d}\x{a69c}\x{a69d}\x{a770}\x{a7f8}\x{a7f9}\x{ab5c}-\x{ab5f}]') OR starts_with(text, 'and') OR starts_with(text, 'or')
            OR starts_with(text, 'but') OR starts_with(text, 'when') OR starts_with(text, 'where')
            OR starts_with(text, 'that') OR starts_with(text, 'which') OR starts_with(text, 'who'))
            AS continuation
    FROM prev
), breaks AS (
    SELECT *,
           CASE WHEN rn_in_block = 1 THEN false ELSE
               coalesce(gap > 1.5 * (p_h + line_height) / 2 AND gap > 5, false)
               OR coalesce(abs(font_size - p_size) > 2 AND NOT incomplete AND NOT continuation, false)
               OR coalesce(abs(x0 - p_x0) > 15 AND NOT incomplete, false) END AS is_break
    FROM flags
), grouped AS (
    SELECT *, CAST(sum(CAST(is_break AS INTEGER)) OVER (
                   PARTITION BY doc_id, page_number, block_number ORDER BY order_in_block
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS group_no
    FROM breaks
), pgroups AS (
    SELECT doc_id, page_number, block_number, group_no, min(block_pos) AS block_pos,
           list(text ORDER BY order_in_block) AS texts,
           min(x0) AS x0, min(y0) AS y0, max(x1) AS x1, max(y1) AS y1
    FROM grouped GROUP BY doc_id, page_number, block_number, group_no
), joined AS (
    SELECT *, list_reduce(texts, lambda acc, x:
               CASE WHEN suffix(acc, '-') AND regexp_matches(x, '^[\p{Ll}\x{aa}\x{ba}\x{2b0}-\x{2b8}\x{2c0}\x{2c1}\x{2e0}-\x{2e4}\x{345}\x{37a}\x{1d2c}-\x{1d6a}\x{1d78}\x{1d9b}-\x{1dbf}\x{2071}\x{207f}\x{2090}-\x{209c}\x{2170}-\x{217f}\x{24d0}-\x{24e9}\x{2c7c}\x{2c7d}\x{a69c}\x{a69d}\x{a770}\x{a7f8}\x{a7f9}\x{ab5c}-\x{ab5f}]')
                    THEN left(acc, length(acc) - 1) || x ELSE acc || ' ' || x END) AS raw
    FROM pgroups
), cleaned AS (
    SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw,
               '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '[^\x{00}-\x{7f}]+', ' ', 'g'),
               '\s+([.,!?;:])', '\1', 'g'), '([.,!?;:])\s*([A-Za-z])', '\1 \2', 'g')) AS clean
    FROM joined
), listing AS (
    SELECT doc_id, file_name AS document FROM pdf_files WHERE lower(file_name) LIKE '%.pdf'
), paras AS (
    SELECT c.doc_id, l.document, c.page_number,
           CAST(row_number() OVER (PARTITION BY c.doc_id, c.page_number
                                   ORDER BY c.block_pos, c.block_number, c.group_no) - 1 AS INTEGER)
               AS paragraph_id,
           c.clean AS text, c.x0, c.y0, c.x1, c.y1
    FROM cleaned AS c JOIN listing AS l USING (doc_id)
    WHERE length(c.clean) >= 30
), pages AS (SELECT doc_id, count(*) AS n FROM cur GROUP BY doc_id),
lines AS (SELECT doc_id, count(*) AS n FROM kept GROUP BY doc_id),
pc AS (SELECT doc_id, count(*) AS n FROM paras GROUP BY doc_id),
hc AS (SELECT doc_id, count(*) AS n FROM heads GROUP BY doc_id), st AS (
    SELECT f.doc_id, f.file_name AS document,
           coalesce(pc.n, 0) AS paragraphs, coalesce(hc.n, 0) AS headings,
           CASE WHEN f.parse_error IS NOT NULL THEN f.parse_error
                WHEN pages.n IS NULL THEN 'no pages'
                WHEN lines.n IS NULL THEN 'no text lines' END AS error
    FROM pdf_files AS f
    LEFT JOIN pages USING (doc_id) LEFT JOIN lines USING (doc_id)
    LEFT JOIN pc USING (doc_id) LEFT JOIN hc USING (doc_id)
    WHERE lower(f.file_name) LIKE '%.pdf'
)
SELECT f.collection, count(*) AS documents, count(st.doc_id) AS listed,
       count(*) FILTER (WHERE st.error IS NOT NULL) AS failed,
       CAST(coalesce(sum(pages.n), 0) AS BIGINT) AS pages,
       CAST(coalesce(sum(st.paragraphs), 0) AS BIGINT) AS paragraphs,
       CAST(coalesce(sum(st.headings), 0) AS BIGINT) AS headings
FROM pdf_files AS f LEFT JOIN st USING (doc_id) LEFT JOIN pages USING (doc_id)
GROUP BY f.collection
