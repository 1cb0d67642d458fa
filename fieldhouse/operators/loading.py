"""Sinks: load a table only when absent, publish views, and export CSV folders.

Tables are external parquet tables. Each load writes into a fresh run folder beside any earlier
attempt, so nothing is ever deleted: a stopped load leaves an incomplete folder (no _SUCCESS
marker) that later runs ignore, and a completed one is the table from then on, also for a new
session whose catalog has never seen it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators.ordering import in_order
from fieldhouse.session import file_system

_SUCCESS = "_SUCCESS"
#: Seconds after which the file system gives a new file a later time.
CLOCK_TICK = 0.01
#: Rows of each exported CSV file.
ROWS_PER_FILE = 1_000_000


def completed_runs(spark: SparkSession, table_dir: str, prefix: str = "run-") -> list[str]:
    """The completed run folders under a folder, oldest first."""
    fs, root = file_system(spark, table_dir)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(prefix):
            marker = child.suffix(f"/{_SUCCESS}")
            if fs.exists(marker):
                done.append((fs.getFileStatus(marker).getModificationTime(), child.getName(), child.toString()))
    return [path for _, _, path in sorted(done)]


def completed_load(spark: SparkSession, table_dir: str) -> str | None:
    """The folder that holds a table: its latest refresh, else the first load that finished, else None."""
    return next(iter(completed_runs(spark, table_dir, "refresh-")[::-1] + completed_runs(spark, table_dir)), None)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent; with a location, its folder lies there rather than in the
    session's default warehouse."""
    where = f" LOCATION '{location.rstrip('/')}/{namespace}.db'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def _write(df: DataFrame, target: str, order: list[str] | None) -> None:
    by = [c for c in order or [] if c in df.columns]
    if by:
        df = df.repartitionByRange(*by).sortWithinPartitions(*by)
    df.write.mode("errorifexists").parquet(target)


def load_if_absent(spark: SparkSession, df, namespace: str, table: str, base_dir: str, order: list[str] | None = None) -> bool:
    """Create `namespace.table` from df unless it exists; return True when this call created it.

    With `order`, rows are dealt to files by ranges of these columns and sorted, so that a query for a few of their
    values skips most files by their statistics. Columns that df lacks are left out.

    Of several loads at the same time the first to finish makes the table, and only that one returns True.

    df may be a DataFrame or a function returning one, called only when the table is absent, so an
    existing table costs no work. An existing table is left untouched: no append, no refresh, no
    deduplication. A table whose data folder completed in an earlier session is re-registered
    instead of loaded again.
    """
    ensure_namespace(spark, namespace, f"{base_dir.rstrip('/')}/_namespaces")
    qualified = f"`{namespace}`.`{table}`"
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        return False
    table_dir = f"{base_dir.rstrip('/')}/{table}"
    previous = completed_load(spark, table_dir)
    if previous is None:
        target = f"{table_dir}/run-{uuid.uuid4().hex[:12]}"
        if callable(df):
            df = df()
        _write(df, target, order)
        time.sleep(CLOCK_TICK)  # by now every load that finished no later than this one can be seen
        previous = completed_load(spark, table_dir)
        created = previous.endswith(target.rsplit("/", 1)[-1])
    else:
        created = False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{previous}'")
    return created


def replace_rows(spark: SparkSession, df: DataFrame, namespace: str, table: str, base_dir: str, order: list[str] | None = None) -> tuple[int, int, int, int]:
    """Bring a table that load_if_absent made to the rows and columns of df, and tell (rows before, added, removed, rows after).

    added and removed are the fewest rows that turn the old table into the new one; rows are equal if all columns are, in
    the new types. The rows are written to a folder of their own, and then the table's location changes, so a refresh
    that was stopped changes nothing and queries that are running keep their files. A table that is missing is loaded.
    """
    if load_if_absent(spark, df, namespace, table, base_dir, order):
        loaded = spark.table(f"`{namespace}`.`{table}`").count()
        return 0, loaded, 0, loaded
    if spark.catalog.getTable(f"{namespace}.{table}").tableType != "EXTERNAL":
        raise ValueError(f"{namespace}.{table} isn't an external table, so its rows can't be replaced without deleting them")
    qualified, target = f"`{namespace}`.`{table}`", f"{base_dir.rstrip('/')}/{table}/refresh-{uuid.uuid4().hex[:12]}"
    _write(df, target, order)
    old, new = spark.table(qualified), spark.read.schema(df.schema).parquet(target)
    types = {f.name.lower(): f.dataType for f in [*old.schema, *new.schema]}

    def rows(side: DataFrame, sign: int) -> DataFrame:
        present = {c.lower() for c in side.columns}
        values = [(F.col(f"`{c}`").try_cast(t) if c in present else F.lit(None).cast(t)).alias(f"c{i}") for i, (c, t) in enumerate(types.items())]
        return side.select(F.struct(*values).alias("row"), F.lit(sign).alias("copies"))

    copies = rows(new, 1).unionAll(rows(old, -1)).groupBy("row").agg(F.sum("copies").alias("copies"))
    added, removed = copies.agg(*[F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("copies"), -F.col("copies"))]).first()
    counts = old.count(), added, removed, new.count()
    if old.dtypes != new.dtypes:  # the data stays where it is when an external table is dropped
        spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{target}'")
    elif added or removed:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{target}'")
    spark.catalog.refreshTable(qualified)
    return counts


def table_row_count(spark: SparkSession, namespace: str, table: str) -> int | None:
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        return None
    return spark.table(f"`{namespace}`.`{table}`").count()


def publish_view(spark: SparkSession, name: str, select_sql: str, namespace: str | None = None) -> DataFrame:
    """Store a query under a name. The view keeps the query text, so readers see current source rows."""
    if namespace:
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {select_sql}")
        return spark.table(f"`{namespace}`.`{name}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {select_sql}")
    return spark.table(name)


# Options that make Spark's CSV writer and reader keep text as written: doubled quotes inside quoted
# fields, no trimming, quoted line breaks read back as part of the field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
}


def export_csv(df: DataFrame, folder: str, order: list[str] | None = None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write rows to a CSV folder with a header and no index, replacing what was exported there before.

    Rows are sorted by the `order` columns, then by all others, and every file but the last holds rows_per_file of
    them. So two exports of the same rows are equal file by file, and what changed shows in a plain comparison.

    Each export is a run folder of its own under the given one, and the latest complete run is the export; a
    stopped one changes nothing. Part files are written in parallel. Earlier runs are left for their owner to remove.
    """
    target = f"{folder.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    in_order(df, order or [], rows_per_file).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(target)


def read_csv_export(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The latest complete export in a folder, with the column names and types it was written with."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(max(completed_runs(spark, folder), key=lambda p: p.rsplit("/", 1)[-1]))
