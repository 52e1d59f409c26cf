-- Song ids with disagreeing records.
SELECT song_id, COUNT(*) AS n_versions, COUNT(DISTINCT title) AS n_titles,
       list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)) AS years,
       MIN(duration) AS min_duration, MAX(duration) AS max_duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL)
GROUP BY song_id
HAVING COUNT(*) >= 2
