"""LibSVM text: ``label index:value ...`` with 1-based ascending indices.

Parsing is done with column expressions, so malformed lines are found in the
same pass as the valid ones are decoded and can be set aside instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_PAIR = rf"^\d+:{NUMBER}\z"
_LABEL = rf"^{NUMBER}\z"


def width_expr(dataset: Column, widths: Mapping[str, int]) -> Column:
    """Feature count of each dataset name, null for an unknown name."""
    pairs = []
    for name, d in widths.items():
        pairs += [F.lit(name), F.lit(d)]
    return F.element_at(F.create_map(*pairs), dataset)


def parse_lines(df: DataFrame, line: str, width: Column) -> DataFrame:
    """Decode LibSVM lines into ``label`` and a dense ``features`` array.

    A line is valid when, after trimming spaces at both ends and splitting on
    runs of spaces, its first token is a number and every other token is
    ``i:v`` with i an integer in 1..width, indices strictly ascending, and v a
    number. Adds ``valid``, ``label`` (double) and ``features`` (width
    doubles, absent positions 0.0); both are null on invalid lines.
    """
    toks = F.split(F.trim(F.col(line)), " +")
    pairs = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    idx = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    vals = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    staged = df.withColumn("_w", width).withColumn("_idx", idx).withColumn("_vals", vals)
    valid = (
        F.col("_w").isNotNull()
        & F.element_at(toks, 1).rlike(_LABEL)
        & F.forall(pairs, lambda p: p.rlike(_PAIR))
        & F.forall(F.col("_idx"), lambda i: i.isNotNull() & (i >= 1) & (i <= F.col("_w")))
        & (F.col("_idx") == F.array_sort(F.array_distinct(F.col("_idx"))))
    )
    staged = staged.withColumn("valid", F.coalesce(valid, F.lit(False)))
    # Each value after the zeros that precede it, then the zeros at the end.
    zeros = F.lit(0.0)
    stored = F.transform(
        F.arrays_zip(F.col("_idx"), F.col("_vals"), F.concat(F.array(F.lit(0)), F.col("_idx"))),
        lambda e: F.when(
            e["_idx"].isNotNull(), F.concat(F.array_repeat(zeros, e["_idx"] - e["2"] - 1), F.array(e["_vals"]))
        ).otherwise(F.array_repeat(zeros, F.col("_w") - e["2"])),
    )
    dense = F.flatten(stored)
    return (
        staged.withColumn(
            "label", F.when(F.col("valid"), F.element_at(toks, 1).try_cast("double"))
        )
        .withColumn(
            "features",
            F.when(F.col("valid") & (F.col("_w") > 0), dense).when(
                F.col("valid"), F.array().cast("array<double>")
            ),
        )
        .drop("_w", "_idx", "_vals")
    )


def number_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double (``1.0``, ``0.25``)."""
    return c.cast("double").cast("string")


def libsvm_dense_line(label: Column, features: Column) -> Column:
    """LibSVM line with every position written, zeros included."""
    items = F.transform(
        features, lambda v, i: F.concat((i + 1).cast("string"), F.lit(":"), number_text(v))
    )
    return F.concat_ws(" ", number_text(label), F.array_join(items, " "))


def libsvm_sparse_line(label: Column, indices: Column, value: float = 1.0) -> Column:
    """LibSVM line from 0-based active ``indices`` all holding ``value``."""
    items = F.transform(
        indices, lambda i: F.concat((i + 1).cast("string"), F.lit(f":{value!r}"))
    )
    return F.concat_ws(" ", number_text(label), F.array_join(items, " "))


def dense_text_line(label: Column, features: Column) -> Column:
    """Label, three spaces, then every feature value separated by one space."""
    return F.concat(
        number_text(label), F.lit("   "), F.array_join(F.transform(features, number_text), " ")
    )
