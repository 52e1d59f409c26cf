-- Song dimension: distinct song tuples of the catalog.
WITH dim_song AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
)
SELECT * FROM dim_song
