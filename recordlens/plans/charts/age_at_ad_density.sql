-- The density of the age at first ad.
SELECT i, x, bandwidth, density FROM exact_curves WHERE chart = 'ad ages'
