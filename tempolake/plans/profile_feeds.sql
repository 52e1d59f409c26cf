-- Row counts beside distinct key counts of the feeds.
WITH dim_song AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
)
SELECT *, n_keys < n_rows AS repeated FROM (
    SELECT 'song_records' AS feed, 'song_id' AS key_cols, COUNT(*) AS n_rows, COUNT(DISTINCT {'k': song_id}) AS n_keys FROM song_records
    UNION ALL
    SELECT 'song_records', 'artist_id', COUNT(*), COUNT(DISTINCT {'k': artist_id}) FROM song_records
    UNION ALL
    SELECT 'dim_song', 'song_id', COUNT(*), COUNT(DISTINCT {'k': song_id}) FROM dim_song
    UNION ALL
    SELECT 'listen_events', 'userId', COUNT(*), COUNT(DISTINCT {'k': userId}) FROM listen_events
    UNION ALL
    SELECT 'listen_events', 'userId,sessionId', COUNT(*), COUNT(DISTINCT {'k': userId, 's': sessionId}) FROM listen_events)
