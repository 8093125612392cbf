"""Parquet table access for the job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def code_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """One closed dictionary of ``code_lists`` as ``(code, code_id)``.

    Rows equal in (list_name, code) are copies, so ``dropDuplicates`` keeps
    the dictionary a function of the code. The result has at most a few dozen
    rows, so joins against it broadcast.
    """
    from pyspark.sql import functions as F

    return (
        read_table(spark, data_dir, "code_lists")
        .filter(F.col("list_name") == list_name)
        .select("code", "code_id")
        .dropDuplicates(["code"])
    )


def with_row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a stable identity of each scanned row: its file and row position.

    Unlike a generated id it does not depend on how tasks are split, so two
    branches of one plan (or a recomputation after a lost executor) agree on
    it. Must be applied to a DataFrame read straight from Parquet files.
    """
    from pyspark.sql import functions as F

    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )
