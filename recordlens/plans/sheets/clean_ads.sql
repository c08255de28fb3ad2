-- The ads, with text cells trimmed and empty or NA cells null.
SELECT row_id, year,
       nullif(nullif(trim(COLUMNS(* EXCLUDE (row_id, year)), ' ' || chr(9)), ''), 'NA')
FROM ads
