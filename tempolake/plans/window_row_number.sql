-- Catalog records numbered within artist by duration.
SELECT *, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY duration ASC NULLS FIRST, song_id ASC NULLS FIRST,
       artist_name ASC NULLS FIRST, artist_location ASC NULLS FIRST, artist_latitude ASC NULLS FIRST,
       artist_longitude ASC NULLS FIRST, title ASC NULLS FIRST, year ASC NULLS FIRST, src_path ASC NULLS FIRST) AS INTEGER) AS rank
FROM song_records
