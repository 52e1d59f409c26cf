-- Artist dimension: each artist's shortest song record.
WITH dim_artist AS (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY artist_id
            ORDER BY duration ASC NULLS FIRST, song_id ASC NULLS FIRST, artist_name ASC NULLS FIRST,
                     artist_location ASC NULLS FIRST, artist_latitude ASC NULLS FIRST,
                     artist_longitude ASC NULLS FIRST) AS rn
        FROM song_records)
    WHERE rn = 1
)
SELECT * FROM dim_artist
