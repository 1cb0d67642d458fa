"""Column names taken from document headers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.session import materialize

_NON_ALNUM = re.compile(r"[^a-z0-9]+")

# Columns that say which file a record comes from, when that landed, and the record's number in it. No column
# of a source file gets such a name, so files may have columns called file_name or landed_at.
FILE, LANDED, RECORD = PROVENANCE = ["@file", "@landed", "@record"]


def header_names(cells: list[str | None], taken: list[str] | tuple = (), ignore_case: bool = False) -> list[str]:
    """Header texts as column names: blank gives 'Unnamed: N' (N the 0-based position), and a
    repeated name, or one already taken, gets '.1', '.2', ... in order of repetition."""
    seen: dict[str, int] = {}
    fold = str.lower if ignore_case else str
    taken = set(map(fold, taken))
    out = []
    for pos, cell in enumerate(cells):
        name = cell if cell not in (None, "") else f"Unnamed: {pos}"
        if fold(name) in taken:
            n = seen.get(fold(name), 0)
            candidate = name
            while fold(candidate) in taken:
                n += 1
                candidate = f"{name}.{n}"
            seen[fold(name)] = n
            name = candidate
        taken.add(fold(name))
        out.append(name)
    return out


def file_first(rows: DataFrame, name: str) -> DataFrame:
    """Records with their file under the given name, then all columns of the files; one of the same name gets '.1'."""
    columns = [c for c in rows.columns if c not in PROVENANCE]
    names = header_names([name, *columns], ignore_case=True)
    return rows.select(F.col(FILE).alias(name), *[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names[1:])])


def snake_name(name: str) -> str:
    """Lower-case, each run of characters other than a-z and 0-9 made one underscore, none at the ends."""
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def distinct_names(names: list[str]) -> list[str]:
    """Names made distinct again after renaming: an empty one gives 'unnamed_N' (N the 0-based position), a
    repeated one gets '_1', '_2', ... so that no column hides another."""
    out: list[str] = []
    for pos, name in enumerate(names):
        base = candidate = name or f"unnamed_{pos}"
        n = 0
        while candidate in out or (n and candidate in names):
            n += 1
            candidate = f"{base}_{n}"
        out.append(candidate)
    return out


def named_cell(name: str) -> Column:
    """From a row carrying its document's header `names` and its `cells`, the cell under `name`,
    or null when the document has no such column. Lets documents with different layouts align by
    name inside one projection."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(name)


def with_cells_by_layout(rows: DataFrame, layouts: DataFrame, columns: list[str], *kept: Column, ignore_case: bool = False) -> DataFrame:
    """The kept columns, then for each name the cell under it, as named_cell picks it. layouts holds the `names` of all rows.

    Documents share few layouts, so each column's place is looked up once for every distinct one. A row then takes its
    cells from known places, which costs far less than comparing all names for every row.
    """
    fold = F.lower if ignore_case else (lambda name: name)
    wanted = F.array(*[F.lit(c.lower() if ignore_case else c) for c in columns]).cast("array<string>")
    folded = F.transform("names", fold)
    place = F.transform(wanted, lambda name: (F.nullif(F.array_position(folded, name), F.lit(0)) - 1).cast("int"))
    places = materialize(layouts.select("names").distinct().select(F.col("names").alias("@names"), place.alias("@places")), "layouts")
    return rows.join(places, F.col("names") == F.col("@names")).select(
        *kept, *[F.get("cells", F.get("@places", F.lit(i))).alias(c) for i, c in enumerate(columns)])


def with_named_cells(named_rows: DataFrame, columns: list[str], *kept: Column) -> DataFrame:
    """The kept columns and the cells under the given names, for all data rows of documents whose row_number 0 rows are there too."""
    return with_cells_by_layout(named_rows.where("row_number > 0"), named_rows.where("row_number = 0"), columns, *kept)


def first_appearance(named_rows: DataFrame, order_cols: list[str]) -> list[str]:
    """Distinct header names of the documents' marker rows (row_number 0), ordered by their first
    appearance: documents ordered by order_cols, then position. Only distinct names reach the driver."""
    firsts = named_rows.where(F.col("row_number") == 0).select(
        *order_cols, F.posexplode("names").alias("pos", "name")).groupBy("name").agg(
        F.min(F.struct(*order_cols, "pos")).alias("first"))
    rows = firsts.collect()
    return [r.name for r in sorted(rows, key=lambda r: tuple(r.first))]
