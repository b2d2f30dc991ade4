"""Raw draft-board CSV files, delivered as (file_name, line_no, line) rows.

Each file has its own header (line 1) naming its layout: a wide one with
ESPN, NFL and FFC columns or a narrow one with CBS.  Lines are split into
fields with a quote-aware pattern (a comma inside double quotes belongs to
the field), mapped to columns through their file's header by name, and
typed with a declared schema.  Lines with more fields than their header
go to a quarantine with their raw text; short lines are padded with nulls;
lines whose fields are all empty are dropped.  All of it runs as one
join of lines to headers, so any number of files and years is one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions import year_from_text
from draftlens.functions.numeric import to_number
from draftlens.session import discard, materialize
from draftlens.sources.writers import write_parquet

# A field is a comma and a quoted run (commas allowed inside) or a run without commas.
# The line gets a comma in front, so that an empty first field is matched too.
FIELD_PATTERN = r',("[^"]*"|[^,]*)'

TEXT_COLUMNS = ["player", "team", "bye", "pos"]
SITE_COLUMNS = ["espn", "sleeper", "nfl", "rtsports", "ffc", "fantrax", "cbs"]
BOARD_COLUMNS = (["file_name", "line_no", "year", "rank"] + TEXT_COLUMNS + SITE_COLUMNS + ["avg"])


def _fields(line):
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.nullif(F.regexp_replace(f, '"', ""), F.lit("")))


def parse_board_lines(lines: DataFrame, made: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return (board, quarantine, per-file counts).

    With a list ``made``, the split lines are written to the scratch folder, so that
    the three results don't each read and split the files again.  The table's
    path is added to the list: discard it once the results are written.

    Further columns of ``lines``, such as the encoding of its file, stay in the board.
    ``file_path``, if there is one, tells files of one name in different folders apart.
    """
    file = [c for c in ("file_name", "file_path") if c in lines.columns]
    more = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    headers = (lines.where(F.col("line_no") == 1)
               .select(*file,
                       F.transform(_fields(F.col("line")), lambda f: F.lower(F.trim(f))).alias("_hdr")))
    data = lines.where(F.col("line_no") > 1).withColumn("_f", _fields(F.col("line")))
    data = data.join(headers, file, "left")
    n_fields = F.size("_f")
    n_header = F.size("_hdr")
    all_empty = F.forall("_f", lambda f: f.isNull())
    data = data.withColumn("_status",
                           F.when(n_fields > n_header, F.lit("over_long"))
                           .when(all_empty, F.lit("empty"))
                           .otherwise(F.lit("kept")))
    if made is not None:
        data = materialize(data, "split-lines", made)

    def field(name):
        idx = F.array_position(F.col("_hdr"), F.lit(name)).cast("int")
        return F.when(idx > 0, F.try_element_at(F.col("_f"), idx))

    kept = data.where(F.col("_status") == "kept")
    board = kept.select(
        "file_name", "line_no", year_from_text("file_name").alias("year"),
        field("rank").try_cast("int").alias("rank"),
        *[field(c).alias(c) for c in TEXT_COLUMNS],
        *[to_number(field(c)).alias(c) for c in SITE_COLUMNS],
        to_number(field("avg")).alias("avg"), *more)
    quarantine = (data.where(F.col("_status") == "over_long")
                  .select(*file, "line_no", "line", n_fields.alias("n_fields"),
                          n_header.alias("n_header")))
    counts = (data.groupBy(*file)
              .agg(F.count_if(F.col("_status") == "kept").alias("kept"),
                   F.count_if(F.col("_status") == "over_long").alias("dropped_over_long"),
                   F.count_if(F.col("_status") == "empty").alias("dropped_empty")))
    return board, quarantine, counts


def ingest_board_files(lines: DataFrame, out_dir: str) -> dict:
    """Write the typed board partitioned by year, the quarantine and the per-file counts."""
    made: list[str] = []
    board, quarantine, counts = parse_board_lines(lines, made)
    paths = {"board": write_parquet(board, f"{out_dir}/board", partition_by=["year"]),
             "quarantine": write_parquet(quarantine, f"{out_dir}/quarantine"),
             "counts": write_parquet(counts, f"{out_dir}/file_counts")}
    for path in made:
        discard(lines.sparkSession, path)
    return paths
