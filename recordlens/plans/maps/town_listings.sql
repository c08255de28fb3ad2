-- One town's addressed ads and its directory in a single list.
SELECT * EXCLUDE (is_ad) FROM sourced_listings
