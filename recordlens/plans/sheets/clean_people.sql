-- The people, with text cells trimmed and empty or NA cells null.
SELECT row_id, nullif(nullif(trim(COLUMNS(* EXCLUDE (row_id)), ' ' || chr(9)), ''), 'NA')
FROM people
