"""Writers for side outputs: reject tables, reports and text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to ``path``; an existing path is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_lines(df: DataFrame, path: str, column: str = "line") -> str:
    """Write one text line per row from the string column ``column``."""
    df.select(column).write.mode("errorifexists").text(path)
    return path
