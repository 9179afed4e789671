"""Tables maintained incrementally from streaming exports, tolerating late and duplicate records.

A correction can arrive at any time and move a ticket to another store or day, so a watermark could never safely
evict state. The current version of each ticket and line is kept in Parquet tables instead. Merging a batch
returns the old and new versions of the affected rows. Running sums retract the old version and add the new one,
and only the report rows affected by either are recomputed. State and report are updated in the same commit.

The ``update_*`` functions take a transaction and a batch, as passed by
:func:`tillhouse.streaming.runner.start_stream_load`.
"""
