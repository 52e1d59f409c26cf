-- Catalog records of release year 1999.
SELECT * FROM song_records WHERE year = 1999
