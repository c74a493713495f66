"""trendlens: hashtag trends and topic sentiment over tables and streams of short posts.

The library is organised the way the data flows:

* ``sources``   – reading posts, the raw feed, configuration tables and stored result snapshots;
* ``functions`` – column expressions shared by every job (line cutting, tokens, term matching,
  the lexicon-and-rules sentiment scorer);
* ``operators`` – DataFrame-to-DataFrame building blocks (filters, hashtag hits, topic tagging,
  polarity counts, reports, archive maintenance, approximate summaries);
* ``plans``     – complete batch jobs that take ``(spark, tables_dir)`` and return a DataFrame;
* ``streaming`` – Structured Streaming jobs with checkpointed running totals and per-batch
  snapshot publishing.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
