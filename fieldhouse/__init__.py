"""fieldhouse: Spark jobs that turn raw football results and betting sources into checked tables.

The package reads landed CSV files, archived HTML season pages and odds workbooks as distributed
Spark jobs, infers column types from all values, aligns batches whose columns drift, loads tables
only when absent, publishes dimension and fact views, tests key columns, and derives betting and
team statistics from the game table.

Layout:
    sources    readers for parquet tables, CSV documents, HTML tables and workbooks
    functions  column expressions: name normalisation, number parsing, type inference
    operators  reusable DataFrame operators: joins, checks, dedup, latest-per-key, loading
    plans      the named jobs, each a function of (spark, tables_dir) returning a DataFrame
    streaming  Structured Streaming versions of the jobs that must follow arriving data
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
