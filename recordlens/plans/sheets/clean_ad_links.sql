-- The links to scanned ads, with cells trimmed and empty or NA cells null.
SELECT nullif(nullif(trim(COLUMNS(*), ' ' || chr(9)), ''), 'NA')
FROM ad_links
