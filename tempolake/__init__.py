"""tempolake: a Spark-native star-schema lake for a music streaming service.

Two raw feeds, a song catalog and a listening log, become four dimensions
(song, artist, user, time) and a song-play fact stored as partitioned
Parquet, plus reports over them.  Every table builder is a pure
``DataFrame -> DataFrame`` function built from native Spark expressions, so
Catalyst can prune, push down and plan the whole job; I/O happens only in
``tempolake.sources``.

Layout:

* ``functions``  column expressions (epoch/calendar parts, JSON value typing,
  text normalisation)
* ``sources``    readers and writers: feeds, raw deliveries, lake tables
* ``operators``  generic building blocks (top-1 per key, top-k, sessions,
  sketches, graph iterations, similarity)
* ``plans``      the star schema, reports and delivery merges as DataFrames
* ``streaming``  Structured Streaming loads of landing deliveries
* ``jobs``       runnable jobs taking ``(spark, data_dir)``
"""

__all__ = ["schemas"]
