-- The density of the ads' years for each main title.
SELECT curve AS job_title, i, x, bandwidth, density FROM exact_curves WHERE chart = 'titles'
