-- The identity corrections, with text cells trimmed and empty or NA cells null.
SELECT fix_id, nullif(nullif(trim(COLUMNS(* EXCLUDE (fix_id)), ' ' || chr(9)), ''), 'NA')
FROM name_fixes
