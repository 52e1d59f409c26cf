-- Artists credited under several names.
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
SELECT v.artist_id, CAST(len(v.names) AS INTEGER) AS n_names, v.names, d.artist_name AS kept_name
FROM (SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names FROM song_records
      WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL GROUP BY artist_id) v
LEFT JOIN dim_artist d ON d.artist_id = v.artist_id
WHERE len(v.names) >= 2
