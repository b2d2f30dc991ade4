"""Table writers: columnar, partitioned where readers prune by the column.

Writers never replace what is already at a path: a job writes to a new
folder (``errorifexists``), so an earlier result is never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet, optionally partitioned (e.g. by year or season)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """CSV at the edges only (hand-off files); header row, new folder."""
    writer = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path
