-- The density of the ads' years.
SELECT i, x, bandwidth, density FROM exact_curves WHERE chart = 'years'
