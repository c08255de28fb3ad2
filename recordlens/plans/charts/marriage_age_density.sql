-- The density of the age at first marriage.
SELECT i, x, bandwidth, density FROM exact_curves WHERE chart = 'marriage ages'
