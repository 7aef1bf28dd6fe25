-- Standardised feature rows of lines with a current human label.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_number
                                     ORDER BY extracted_at DESC, page_id DESC) AS rn
        FROM page_layouts) AS t
    WHERE rn = 1
), blk AS (
    SELECT doc_id, page_number, unnest(blocks) AS b, generate_subscripts(blocks, 1) - 1 AS block_pos
    FROM cur WHERE page_number <= 100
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
    FROM kept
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
)
SELECT doc_id, line_no, page_number, text, font_size, x0, distance_above, line_height, line_len, bold, first_caps, all_caps, is_ending_with_fullstop, distance_from_top, label FROM labelled
