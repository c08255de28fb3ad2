-- One record per label, with each fact from the surest row that has it.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               ORDER BY CASE confidence WHEN 'high' THEN 1 WHEN 'medium' THEN 2 WHEN 'low' THEN 3
                                        ELSE 4 END, row_id) AS place
    FROM clean_people
),
persons AS (
    SELECT min(row_id) AS row_id, count(*) AS merged_rows, name_id,
           arg_min(COLUMNS('^(name|birth_date|father|mother|death_.*|relatives|notes|confidence)$'),
                   place),
           min(place) FILTER (coalesce(birth_city, birth_state) IS NOT NULL) AS born,
           min(place) FILTER (coalesce(address, city, state) IS NOT NULL) AS home,
           min(place) FILTER (coalesce(spouse, marriage_date) IS NOT NULL) AS wed,
           min(place) FILTER (coalesce(ad_date, ad_link, ad_id) IS NOT NULL) AS ad
    FROM ranked
    GROUP BY name_id, CASE WHEN name_id IS NULL THEN row_id END
)
SELECT p.row_id, merged_rows, p.name, p.birth_date, b.birth_city, b.birth_state, p.father, p.mother,
       h.address, h.city, h.state, w.spouse, w.marriage_date, a.ad_date, p.death_date,
       p.death_place, p.relatives, p.notes, p.confidence, a.ad_link, a.ad_id, p.name_id
FROM persons p
LEFT JOIN ranked b ON b.place = born
LEFT JOIN ranked h ON h.place = home
LEFT JOIN ranked w ON w.place = wed
LEFT JOIN ranked a ON a.place = ad
