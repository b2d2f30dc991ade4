"""Raw yearly season sheets, delivered as rows of cells, as one typed table.

A sheet names its columns in one row, or in two: a section above each field.
Names, their order and some of their spellings differ by year, so every
sheet's header is mapped to the table's columns by name.  That happens once for
each sheet, on its header only; the rows then look their cells up by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions import to_number, year_from_text
from draftlens.sources.writers import write_parquet

#: Spellings of the text columns and of the reception-scoring total, by preference.
TEXT_NAMES = {"player": ["Player"], "team": ["Tm", "Team"], "pos": ["FantPos", "Pos"]}
PPR_NAMES = ["PPR", "Fantasy_PPR", "Fantasy PPR"]
#: Number columns; in the sheets they have the same names in some other case.
NUMBER_COLUMNS = ["age", "games_g", "games_gs", "passing_att", "passing_yds", "passing_td", "rushing_att", "rushing_yds", "rushing_td",
                  "receiving_tgt", "receiving_rec", "receiving_yds", "receiving_td", "fantasy_fantpt", "ppr"]


def _place(names: Column, wanted: list[str]) -> Column:
    """The place (from 1) of the first wanted name: by exact case, then in any case; of equal names the leftmost."""
    lower = F.transform(names, F.lower)
    places = [F.array_position(names, F.lit(w)) for w in wanted] + [F.array_position(lower, F.lit(w.lower())) for w in wanted]
    return F.coalesce(*[F.nullif(p, F.lit(0).cast("long")) for p in places]).cast("int")


def _headers(sheets: DataFrame) -> DataFrame:
    """(file_name, header_rows, last_header_row, place of each column) for each sheet."""
    top = Window.partitionBy("file_name").orderBy("row_no")
    rows = sheets.withColumn("nth", F.row_number().over(top)).where("nth <= 2")
    row = lambda n: F.max(F.when(F.col("nth") == n, F.struct("row_no", "cells")))
    tops = rows.groupBy("file_name").agg(row(1).alias("one"), row(2).alias("two"))
    two_rows = F.coalesce(F.exists("two.cells", lambda c: F.coalesce(F.lower(F.trim(c)) == "player", F.lit(False))), F.lit(False))
    part = lambda c: F.when(F.trim(c).startswith("Unnamed"), F.lit(None)).otherwise(F.nullif(F.trim(c), F.lit("")))
    second = F.when(two_rows, F.col("two.cells")).otherwise(F.array().cast("array<string>"))
    names = F.transform(F.arrays_zip(F.col("one.cells").alias("a"), second.alias("b")), lambda c: F.concat_ws("_", part(c["a"]), part(c["b"])))
    tops = tops.select("file_name", F.when(two_rows, 2).otherwise(1).alias("header_rows"),
                       F.when(two_rows, F.col("two.row_no")).otherwise(F.col("one.row_no")).alias("last_header_row"), names.alias("names"))
    named = F.array_position(F.transform("names", lambda n: n != ""), F.lit(True))
    places = {c: _place(F.col("names"), wanted) for c, wanted in TEXT_NAMES.items()}
    places["player"] = F.coalesce(places["player"], F.nullif(named, F.lit(0).cast("long")).cast("int"))
    places |= {c: _place(F.col("names"), PPR_NAMES if c == "ppr" else [c]) for c in NUMBER_COLUMNS}
    return tops.select("file_name", "header_rows", "last_header_row", F.struct(*[p.alias(c) for c, p in places.items()]).alias("place"))


def parse_season_sheets(sheets: DataFrame, first_year: int = 2014, last_year: int = 2024) -> tuple[DataFrame, DataFrame]:
    """Return (table, skipped sheets).

    ``sheets`` has file_name, row_no and cells.  A sheet's year is in its file
    name; sheets of other years than the given ones, or of none, are skipped
    and reported with their year and number of rows.  Text stays as it is,
    numbers that can't be read are null, and so are columns that a sheet lacks.
    """
    dated = sheets.select("file_name", "row_no", "cells", year_from_text("file_name").alias("year"))
    wanted = F.coalesce(F.col("year").between(first_year, last_year), F.lit(False))
    rows = dated.where(wanted)
    rows = rows.join(_headers(rows), "file_name").where("row_no > last_header_row")
    cell = lambda c: F.when(F.col("place")[c].isNotNull(), F.try_element_at("cells", F.col("place")[c]))
    table = rows.select("file_name", "row_no", "year", "header_rows", *[cell(c).alias(c) for c in TEXT_NAMES],
                        *[to_number(cell(c)).alias(c) for c in NUMBER_COLUMNS])
    return table, dated.where(~wanted).groupBy("file_name", "year").agg(F.count("*").alias("n_rows"))


def ingest_season_sheets(sheets: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the table in a folder for each year, and the report of skipped sheets; returns their paths."""
    table, skipped = parse_season_sheets(sheets)
    return {"sheets": write_parquet(table, f"{out_dir}/sheets", partition_by=["year"]), "skipped": write_parquet(skipped, f"{out_dir}/skipped")}
