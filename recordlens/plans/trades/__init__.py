"""Analysis of the job titles that advertisers listed."""
