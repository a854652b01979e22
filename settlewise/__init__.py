"""settlewise: trade-settlement data preparation and DK risk scoring on Apache Spark.

The library turns legal-entity register, block-trade and allocation extracts into typed
tables, repairs and deliberately degrades them, grows them into a repeatable set of future
trades, and scores every allocation for settlement ("don't know", DK) risk.

Layout:

* ``sources``   - readers and writers: raw extracts, parquet tables, tab-separated exports,
                  atomically published stage tables.
* ``functions`` - Column expressions: keyed random draws, time arithmetic, text parsing, ids.
* ``operators`` - DataFrame -> DataFrame building blocks (conform, lookups, sampling, risk...).
* ``plans``     - the multi-step table builds (entity master, blocks, allocations, future set).
* ``streaming`` - Structured Streaming versions of the risk score and its statistics.
* ``jobs``      - runnable jobs of ``(spark, tables_dir)`` over a folder of parquet tables.
"""

__all__ = ["DEFAULT_SEED", "DEFAULT_AS_OF"]

# Seed of every keyed random draw unless a caller passes another one.
DEFAULT_SEED = 42

# As-of instant of the served snapshot (the tables served for scoring start on 2017-03-08).
DEFAULT_AS_OF = "2017-03-12 12:00:00"
