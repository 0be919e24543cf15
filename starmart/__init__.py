"""starmart: a retail star-schema sales mart on Spark.

The package loads staged sales incrementally into customer and product
dimensions and a fact table, keeps an audit table of load runs, reports on
the loaded facts, checks tables for nulls and duplicates and profiles any
DataFrame. Everything is expressed with the DataFrame API so that Catalyst
plans the work and it scales with the cluster.

Layout:

* ``functions``  -- Column expressions (date parsing, number parsing, CSV fields).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- readers for the mart's tables, the landing feed and CSV exports.
* ``plans``      -- jobs over a mart folder: loads, reports, checks, profiles.
* ``streaming``  -- Structured Streaming jobs over the landing feed.
"""

__version__ = "0.1.0"
