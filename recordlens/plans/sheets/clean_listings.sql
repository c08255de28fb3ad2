-- The directory entries, with text cells trimmed and empty or NA cells null.
SELECT year, nullif(nullif(trim(COLUMNS(* EXCLUDE (year)), ' ' || chr(9)), ''), 'NA')
FROM listings
