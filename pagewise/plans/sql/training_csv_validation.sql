-- Labelled feature rows without nulls.
SELECT text, font_size, x0, distance_above, line_height, line_len, bold, first_caps, all_caps,
       is_ending_with_fullstop, page_number, label
FROM feature_rows
WHERE text IS NOT NULL AND font_size IS NOT NULL AND x0 IS NOT NULL AND distance_above IS NOT NULL
  AND line_height IS NOT NULL AND line_len IS NOT NULL AND bold IS NOT NULL
  AND first_caps IS NOT NULL AND all_caps IS NOT NULL AND is_ending_with_fullstop IS NOT NULL
  AND page_number IS NOT NULL AND label IS NOT NULL
