-- Every event at one instant (2018-11-13 01:12:29.796 UTC).
SELECT * FROM listen_events WHERE ts = 1542071549796
