"""College season records delivered as JSON objects whose fields change from season to season.

The fields of each file are discovered from its records.  Every column of the
stacked table then takes the first field that the file has of several names,
so files of all seasons are read in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions import to_number, year_from_text
from draftlens.functions.names import FANTASY_GROUPS
from draftlens.sources.writers import write_parquet

#: Fields that hold each column, by preference.
FIELDS = {
    "season": ["season", "year"],
    "player_id": ["player_id", "athlete_id", "id", "cfbd_id"],
    "player": ["player", "player_name", "athlete", "name"],
    "team": ["team"],
    "conference": ["conference"],
    "position": ["position"],
    "category": ["category"],
    "stat_type": ["statType", "stat_type"],
    "stat": ["stat"],
}


def _whole(text: Column, kind: str) -> Column:
    """An integer from text such as ``7`` or ``7.0``, else null."""
    return F.coalesce(text.try_cast(kind), F.when(to_number(text) % 1 == 0, to_number(text)).try_cast(kind))


def parse_college_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (table, broken records).

    ``records`` has file_name, line_no and record.  The table has a row per
    JSON object, with the columns of ``FIELDS`` and ``fields``, a map of all
    that the record holds.  Where a file has a position field, only fantasy
    positions are kept.  A season that a file has no field for comes from its
    name.  Records that are no JSON object are returned with their raw text.
    """
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("record")).startswith("OBJECT"), F.lit(False))
    read = records.select("file_name", "line_no", "record", F.when(is_object, F.from_json("record", "map<string,string>")).alias("fields"))
    objects = read.where("fields is not null")
    known = [name for names in FIELDS.values() for name in names]
    files = (objects.select("file_name", F.explode(F.filter(F.map_keys("fields"), lambda k: k.isin(known))).alias("field"))
             .groupBy("file_name").agg(F.collect_set("field").alias("has")))
    source = {column: F.coalesce(*[F.when(F.array_contains("has", name), F.lit(name)) for name in names]) for column, names in FIELDS.items()}
    files = files.select("file_name", F.struct(*[s.alias(c) for c, s in source.items()]).alias("source"))
    rows = objects.join(files, "file_name", "left")
    value = lambda c: F.when(F.col("source")[c].isNotNull(), F.try_element_at("fields", F.col("source")[c]))
    season = F.when(F.col("source.season").isNull(), year_from_text("file_name")).otherwise(_whole(value("season"), "int"))
    kept = F.col("source.position").isNull() | F.coalesce(value("position").isin(*FANTASY_GROUPS), F.lit(False))
    table = rows.where(kept).select(
        "file_name", "line_no", season.alias("season"), _whole(value("player_id"), "long").alias("player_id"),
        *[value(c).alias(c) for c in ("player", "team", "conference", "position", "category", "stat_type")],
        to_number(value("stat")).alias("stat"), "fields")
    return table, read.where("fields is null").select("file_name", "line_no", "record")


def ingest_college_records(records: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the stacked table by season, with every field found, and the broken records; returns their paths.

    Fields that are no source of a column are added as text columns under
    their own names, null for records without them.
    """
    table, broken = parse_college_records(records)
    known = {name.lower() for names in FIELDS.values() for name in names} | {"file_name", "line_no"}
    found = table.select(F.explode(F.map_keys("fields")).alias("field")).distinct().orderBy("field").collect()  # as many as a table has columns
    others = {r["field"].lower(): r["field"] for r in reversed(found) if r["field"] and r["field"].lower() not in known}
    wide = table.select(*[c for c in table.columns if c != "fields"], *[F.try_element_at("fields", F.lit(name)).alias(name) for name in others.values()])
    return {"records": write_parquet(wide, f"{out_dir}/records", partition_by=["season"]), "broken": write_parquet(broken, f"{out_dir}/broken")}
