-- Exporting and loading loses nothing.
SELECT * FROM clean_people
