"""pitwall: a layered motor-racing data lake built on stock Apache Spark.

Dated deliveries of eight raw feeds are loaded into typed, partitioned Parquet tables
(full replacement, partition replacement or keyed upsert), refreshed into denormalised
results and ranked season standings, and summarised into dominance reports. Row-level
changes, version history and time travel are offered as DataFrame operations over plain
Parquet tables.

Packages:
    sources     feed specifications, readers and raw SQL tables over delivered files
    functions   column-level helpers (lineage, renames, lenient parsing, store casts)
    operators   table-level operations (merges, updates, deletes, ranks, history)
    plans       the lake and its jobs: ingestion, presentation refresh, reports, checks
    streaming   continuous ingestion of the results feed
"""

__version__ = "0.1.0"
