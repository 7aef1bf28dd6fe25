-- Distinct document sets: requests, catalogued documents, paragraphs, vocabulary.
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
), pt AS (
    SELECT doc_id, page_number, block_pos, block_number, CAST(line_index AS INTEGER) AS line_index,
           regexp_replace(
               coalesce(array_to_string(list_transform(l.spans, lambda s: coalesce(s.text, '')), ''), ''),
               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text,
           coalesce(list_min(list_transform(l.spans, lambda s: s.bbox[2])), 0.0) AS y_position,
           list_max(list_transform(l.spans, lambda s: coalesce(s.size, 12.0))) AS font_size,
           l.bbox[1] AS x0, l.bbox[2] AS y0, l.bbox[3] AS x1, l.bbox[4] AS y1
    FROM lns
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
), req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rrn
                   FROM analysis_requests) AS t
    WHERE rrn = 1 AND persona.role IS NOT NULL AND job_to_be_done.task IS NOT NULL
          AND coalesce(len(documents), 0) > 0
), req_docs AS (
    SELECT DISTINCT r.request_id, d.filename AS filename
    FROM (SELECT request_id, unnest(documents) AS d FROM req) AS r
    WHERE d.filename IS NOT NULL
), req_sets AS (
    SELECT request_id, list_sort(list(filename)) AS doc_set FROM req_docs GROUP BY request_id
), filtered AS (
    SELECT rd.request_id, p.doc_id, p.document, p.page_number, p.paragraph_id, p.text
    FROM req_docs AS rd JOIN pdf_files AS f ON f.file_name = rd.filename
    JOIN paras AS p ON p.doc_id = f.doc_id
), nreq AS (
    SELECT request_id, count(*) AS n FROM filtered GROUP BY request_id
), words AS (
    SELECT request_id, doc_id, page_number, paragraph_id,
           list_filter(regexp_extract_all(lower(text), '[a-z0-9_]{2,}'),
                       lambda w: NOT list_contains(['a', 'about', 'above', 'across', 'after', 'afterwards', 'again', 'against', 'all', 'almost', 'alone', 'along', 'already', 'also', 'although', 'always', 'am', 'among', 'amongst', 'amoungst', 'amount', 'an', 'and', 'another', 'any', 'anyhow', 'anyone', 'anything', 'anyway', 'anywhere', 'are', 'around', 'as', 'at', 'back', 'be', 'became', 'because', 'become', 'becomes', 'becoming', 'been', 'before', 'beforehand', 'behind', 'being', 'below', 'beside', 'besides', 'between', 'beyond', 'bill', 'both', 'bottom', 'but', 'by', 'call', 'can', 'cannot', 'cant', 'co', 'con', 'could', 'couldnt', 'cry', 'de', 'describe', 'detail', 'do', 'done', 'down', 'due', 'during', 'each', 'eg', 'eight', 'either', 'eleven', 'else', 'elsewhere', 'empty', 'enough', 'etc', 'even', 'ever', 'every', 'everyone', 'everything', 'everywhere', 'except', 'few', 'fifteen', 'fifty', 'fill', 'find', 'fire', 'first', 'five', 'for', 'former', 'formerly', 'forty', 'found', 'four', 'from', 'front', 'full', 'further', 'get', 'give', 'go', 'had', 'has', 'hasnt', 'have', 'he', 'hence', 'her', 'here', 'hereafter', 'hereby', 'herein', 'hereupon', 'hers', 'herself', 'him', 'himself', 'his', 'how', 'however', 'hundred', 'i', 'ie', 'if', 'in', 'inc', 'indeed', 'interest', 'into', 'is', 'it', 'its', 'itself', 'keep', 'last', 'latter', 'latterly', 'least', 'less', 'ltd', 'made', 'many', 'may', 'me', 'meanwhile', 'might', 'mill', 'mine', 'more', 'moreover', 'most', 'mostly', 'move', 'much', 'must', 'my', 'myself', 'name', 'namely', 'neither', 'never', 'nevertheless', 'next', 'nine', 'no', 'nobody', 'none', 'noone', 'nor', 'not', 'nothing', 'now', 'nowhere', 'of', 'off', 'often', 'on', 'once', 'one', 'only', 'onto', 'or', 'other', 'others', 'otherwise', 'our', 'ours', 'ourselves', 'out', 'over', 'own', 'part', 'per', 'perhaps', 'please', 'put', 'rather', 're', 'same', 'see', 'seem', 'seemed', 'seeming', 'seems', 'serious', 'several', 'she', 'should', 'show', 'side', 'since', 'sincere', 'six', 'sixty', 'so', 'some', 'somehow', 'someone', 'something', 'sometime', 'sometimes', 'somewhere', 'still', 'such', 'system', 'take', 'ten', 'than', 'that', 'the', 'their', 'them', 'themselves', 'then', 'thence', 'there', 'thereafter', 'thereby', 'therefore', 'therein', 'thereupon', 'these', 'they', 'thick', 'thin', 'third', 'this', 'those', 'though', 'three', 'through', 'throughout', 'thru', 'thus', 'to', 'together', 'too', 'top', 'toward', 'towards', 'twelve', 'twenty', 'two', 'un', 'under', 'until', 'up', 'upon', 'us', 'very', 'via', 'was', 'we', 'well', 'were', 'what', 'whatever', 'when', 'whence', 'whenever', 'where', 'whereafter', 'whereas', 'whereby', 'wherein', 'whereupon', 'wherever', 'whether', 'which', 'while', 'whither', 'who', 'whoever', 'whole', 'whom', 'whose', 'why', 'will', 'with', 'within', 'without', 'would', 'yet', 'you', 'your', 'yours', 'yourself', 'yourselves'], w)) AS w
    FROM filtered
), grams AS (
    SELECT request_id, doc_id, page_number, paragraph_id,
           unnest(list_concat(w,
               list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]),
               list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])))
               AS term
    FROM words
), tf AS (
    SELECT request_id, doc_id, page_number, paragraph_id, term, count(*) AS tf
    FROM grams GROUP BY ALL
), dfs AS (
    SELECT t.request_id, t.term, count(*) AS df, sum(t.tf) AS total_tf, any_value(n.n) AS n
    FROM tf AS t JOIN nreq AS n USING (request_id) GROUP BY t.request_id, t.term
), vocab AS (
    SELECT request_id, term, df, total_tf, ln((1.0 + n) / (1.0 + df)) + 1.0 AS idf FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_tf DESC, term) AS r
        FROM dfs WHERE df <= 0.85 * n) AS x
    WHERE r <= 10000
), praw AS (
    SELECT t.request_id, t.doc_id, t.page_number, t.paragraph_id, t.term,
           (1.0 + ln(t.tf)) * v.idf AS raw
    FROM tf AS t JOIN vocab AS v USING (request_id, term)
), pw AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id, doc_id, page_number, paragraph_id))
              AS weight
    FROM praw
), qwords AS (
    SELECT request_id,
           list_filter(regexp_extract_all(regexp_replace(strip_accents(lower(
               concat_ws(' ', job_to_be_done.task, job_to_be_done.task, persona.role, persona.role,
                         job_to_be_done.task))), '[^\x{00}-\x{7f}]', '', 'g'), '[a-z0-9_]{2,}'),
                       lambda w: NOT list_contains(['a', 'about', 'above', 'across', 'after', 'afterwards', 'again', 'against', 'all', 'almost', 'alone', 'along', 'already', 'also', 'although', 'always', 'am', 'among', 'amongst', 'amoungst', 'amount', 'an', 'and', 'another', 'any', 'anyhow', 'anyone', 'anything', 'anyway', 'anywhere', 'are', 'around', 'as', 'at', 'back', 'be', 'became', 'because', 'become', 'becomes', 'becoming', 'been', 'before', 'beforehand', 'behind', 'being', 'below', 'beside', 'besides', 'between', 'beyond', 'bill', 'both', 'bottom', 'but', 'by', 'call', 'can', 'cannot', 'cant', 'co', 'con', 'could', 'couldnt', 'cry', 'de', 'describe', 'detail', 'do', 'done', 'down', 'due', 'during', 'each', 'eg', 'eight', 'either', 'eleven', 'else', 'elsewhere', 'empty', 'enough', 'etc', 'even', 'ever', 'every', 'everyone', 'everything', 'everywhere', 'except', 'few', 'fifteen', 'fifty', 'fill', 'find', 'fire', 'first', 'five', 'for', 'former', 'formerly', 'forty', 'found', 'four', 'from', 'front', 'full', 'further', 'get', 'give', 'go', 'had', 'has', 'hasnt', 'have', 'he', 'hence', 'her', 'here', 'hereafter', 'hereby', 'herein', 'hereupon', 'hers', 'herself', 'him', 'himself', 'his', 'how', 'however', 'hundred', 'i', 'ie', 'if', 'in', 'inc', 'indeed', 'interest', 'into', 'is', 'it', 'its', 'itself', 'keep', 'last', 'latter', 'latterly', 'least', 'less', 'ltd', 'made', 'many', 'may', 'me', 'meanwhile', 'might', 'mill', 'mine', 'more', 'moreover', 'most', 'mostly', 'move', 'much', 'must', 'my', 'myself', 'name', 'namely', 'neither', 'never', 'nevertheless', 'next', 'nine', 'no', 'nobody', 'none', 'noone', 'nor', 'not', 'nothing', 'now', 'nowhere', 'of', 'off', 'often', 'on', 'once', 'one', 'only', 'onto', 'or', 'other', 'others', 'otherwise', 'our', 'ours', 'ourselves', 'out', 'over', 'own', 'part', 'per', 'perhaps', 'please', 'put', 'rather', 're', 'same', 'see', 'seem', 'seemed', 'seeming', 'seems', 'serious', 'several', 'she', 'should', 'show', 'side', 'since', 'sincere', 'six', 'sixty', 'so', 'some', 'somehow', 'someone', 'something', 'sometime', 'sometimes', 'somewhere', 'still', 'such', 'system', 'take', 'ten', 'than', 'that', 'the', 'their', 'them', 'themselves', 'then', 'thence', 'there', 'thereafter', 'thereby', 'therefore', 'therein', 'thereupon', 'these', 'they', 'thick', 'thin', 'third', 'this', 'those', 'though', 'three', 'through', 'throughout', 'thru', 'thus', 'to', 'together', 'too', 'top', 'toward', 'towards', 'twelve', 'twenty', 'two', 'un', 'under', 'until', 'up', 'upon', 'us', 'very', 'via', 'was', 'we', 'well', 'were', 'what', 'whatever', 'when', 'whence', 'whenever', 'where', 'whereafter', 'whereas', 'whereby', 'wherein', 'whereupon', 'wherever', 'whether', 'which', 'while', 'whither', 'who', 'whoever', 'whole', 'whom', 'whose', 'why', 'will', 'with', 'within', 'without', 'would', 'yet', 'you', 'your', 'yours', 'yourself', 'yourselves'], w)) AS w
    FROM req
), qgrams AS (
    SELECT request_id,
           unnest(list_concat(w,
               list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]),
               list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])))
               AS term
    FROM qwords
), qraw AS (
    SELECT q.request_id, q.term, (1.0 + ln(count(*))) * any_value(v.idf) AS raw
    FROM qgrams AS q JOIN vocab AS v USING (request_id, term) GROUP BY q.request_id, q.term
), qw AS (
    SELECT request_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY request_id)) AS weight
    FROM qraw
), scores AS (
    SELECT f.request_id, f.doc_id, f.document, f.page_number, f.paragraph_id, f.text,
           least(1.0, coalesce(d.score, 0.0)) AS score
    FROM filtered AS f LEFT JOIN (
        SELECT p.request_id, p.doc_id, p.page_number, p.paragraph_id, sum(p.weight * q.weight) AS score
        FROM pw AS p JOIN qw AS q USING (request_id, term) GROUP BY ALL) AS d
    USING (request_id, doc_id, page_number, paragraph_id)
), topk AS (
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY request_id
                   ORDER BY score DESC, document DESC, page_number DESC, paragraph_id DESC) AS INTEGER) AS rank
        FROM scores) AS x
    WHERE rank <= 15
), sets AS (
    SELECT doc_set, count(*) AS requests, any_value(request_id) AS rid FROM req_sets GROUP BY doc_set
)
SELECT s.doc_set, s.requests,
       (SELECT count(*) FROM pdf_files AS f WHERE list_contains(s.doc_set, f.file_name)) AS documents,
       coalesce((SELECT n FROM nreq WHERE request_id = s.rid), 0) AS paragraphs,
       (SELECT count(*) FROM vocab AS v WHERE v.request_id = s.rid) AS vocabulary
FROM sets AS s
