-- The ads of the state that name a town.
SELECT * FROM keyed_ads WHERE state = 'MA' AND city IS NOT NULL
