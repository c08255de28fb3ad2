SELECT "table", state_folder, count(*) AS row_count
FROM (
    SELECT 'ads' AS "table",
           CASE WHEN regexp_full_match(state, '[A-Z]{2}') THEN state ELSE 'other' END AS state_folder
    FROM clean_ads
    UNION ALL SELECT 'people', NULL FROM people
    UNION ALL SELECT 'listings', NULL FROM listings
    UNION ALL SELECT 'ad_links', NULL FROM ad_links
    UNION ALL SELECT 'name_fixes', NULL FROM name_fixes
    UNION ALL SELECT 'towns', NULL FROM towns
    UNION ALL SELECT 'gazetteer', NULL FROM gazetteer
    UNION ALL SELECT 'geocoder_replies', NULL FROM geocoder_replies
    UNION ALL SELECT 'ad_lines', NULL FROM ad_lines
    UNION ALL SELECT 'boundary_lines', NULL FROM boundary_lines
    UNION ALL SELECT 'gazetteer_index', NULL FROM known_positions
)
GROUP BY ALL
