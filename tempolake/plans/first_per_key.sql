-- Per artist id, the record with the shortest duration.
SELECT artist_id, song_id, artist_name, artist_location, artist_latitude, artist_longitude, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY duration ASC NULLS FIRST, song_id ASC NULLS FIRST,
           artist_name ASC NULLS FIRST, artist_location ASC NULLS FIRST, artist_latitude ASC NULLS FIRST,
           artist_longitude ASC NULLS FIRST) AS rn
    FROM song_records)
WHERE rn = 1
