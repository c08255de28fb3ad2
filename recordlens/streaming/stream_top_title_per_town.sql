-- Once all ads have arrived, the leaders are those of the batch job.
SELECT * FROM top_title_per_town
