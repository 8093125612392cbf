"""CSV forms of the posts export.

The raw export is a UTF-8 CSV with a header whose quoted fields hold commas,
doubled quotes and line breaks. Converting it blanks the title and replaces
the body by its raw length, which gives a headerless, one-line-per-record
CSV that later jobs read with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.functions.dates import parse_post_date
from labelscope.functions.text import raw_csv_length
from labelscope.operators.prefix import running_totals
from labelscope.sources.keyed_table import write_text_file

RAW_COLUMNS = [
    "post_id", "created_at", "owner_id", "owner_created_at", "reputation", "answer_count",
    "title", "body", "tag1", "tag2", "tag3", "tag4", "tag5", "closed_at", "status",
]
CONVERTED_COLUMNS = [c if c != "body" else "body_length" for c in RAW_COLUMNS]
TEXT_COLUMNS = ["created_at", "owner_created_at", "tag1", "tag2", "tag3", "tag4", "tag5", "closed_at", "status"]
CORRUPT = "_corrupt_record"


def _string_schema(columns: list[str], corrupt: bool) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns]
    if corrupt:
        fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with a header, as text (``record``), quoted line breaks included.

    Files are read in blocks, so a large one is shared between tasks, and later
    steps have as many tasks as there are blocks. A line
    with an odd number of quotes begins or ends a record of several lines, and
    how many such lines come before a line tells whether it is inside one.
    Records end with ``\\n`` or ``\\r\\n``; blank lines between them are passed over.
    """
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.md5(F.col("_metadata.file_path").cast("binary")).alias("file"),  # a path can be longer than a line
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    blocks = max(1, lines.rdd.getNumPartitions())
    counted = lines.withColumns({"one": F.lit(1), "turns": quotes % 2})
    totals = {"line_number": "one", "turns_before": "turns"}
    placed = running_totals(counted, "row", totals, by=["file"], range_col="block").filter("line_number > 0")
    inside = (F.col("turns_before") % 2 == 1) | (F.col("turns") == 1)
    # Two turns make a record of several lines; a line outside of them is a record by itself.
    key = {"number": F.floor(F.col("turns_before") / 2), "single": F.when(~inside, F.col("line_number"))}
    pieces = placed.withColumns(key).select("file", *key, "line_number", "line")
    parts = pieces.repartition(blocks, "file", *key).groupBy("file", *key).agg(
        F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("parts")
    )
    records = parts.select(F.array_join(F.col("parts.line"), "\n").alias("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).filter("record <> ''")


def read_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export with its header and quoted multi-line fields.

    Every column is read as text with a fixed schema (no inference). A record
    whose field count is not 15 keeps its raw text in ``_corrupt_record``.
    """
    fields = F.from_csv(
        "record",
        _string_schema(RAW_COLUMNS, corrupt=True).simpleString(),
        {
            "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        },
    )
    return csv_records(spark, path).select(fields.alias("fields")).select("fields.*")


def _as_int(c: str, kind: str) -> F.Column:
    return F.col(c).try_cast(kind)


def with_body_length(raw: DataFrame) -> DataFrame:
    """Raw records with ``body_length``, the body's length as it stands in the export."""
    return raw.withColumn("body_length", F.coalesce(raw_csv_length("body"), F.lit(0)))


def converted_rows(measured: DataFrame) -> DataFrame:
    """Accepted records of :func:`with_body_length` in converted form: title blank, body as its raw length."""
    return measured.filter(F.col(CORRUPT).isNull()).select(
        _as_int("post_id", "bigint").alias("post_id"),
        "created_at",
        _as_int("owner_id", "bigint").alias("owner_id"),
        "owner_created_at",
        _as_int("reputation", "int").alias("reputation"),
        _as_int("answer_count", "int").alias("answer_count"),
        F.lit("").alias("title"),
        "body_length",
        "tag1", "tag2", "tag3", "tag4", "tag5", "closed_at", "status",
    )


def one_line(text: str) -> F.Column:
    """Text with line breaks written as ``\\n`` and ``\\r``, and a backslash as ``\\s``."""
    escaped = F.replace(F.col(text), F.lit("\\"), F.lit("\\s"))
    return F.replace(F.replace(escaped, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def with_line_breaks(text: str) -> F.Column:
    """The text that :func:`one_line` was given."""
    broken = F.replace(F.replace(F.col(text), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.replace(broken, F.lit("\\s"), F.lit("\\"))


def write_converted_csv(df: DataFrame, path: str) -> str:
    """Headerless CSV, quoting only where needed; line breaks are escaped, so each record is one line."""
    (
        df.withColumns({c: one_line(c) for c in TEXT_COLUMNS}).write.mode("errorifexists")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def convert_raw_posts(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Convert the raw export at ``path``; outputs go under ``out_dir``.

    Writes ``parsed`` (the records as read, which happens once, with the length of their body), ``converted``
    (headerless CSV), ``rejects`` (records with a wrong field count, with their raw text) and
    ``reject_count.json``. Returns the accepted converted rows. Bodies and titles are not read again from ``parsed``.
    """
    with_body_length(read_raw_posts(spark, path)).write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    rejects = parsed.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("record"))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    n_rejects = spark.read.parquet(f"{out_dir}/rejects").count()
    write_text_file(spark, f"{out_dir}/reject_count.json", f'{{"rejects": {n_rejects}}}')
    converted = converted_rows(parsed)
    write_converted_csv(converted, f"{out_dir}/converted")
    return converted


def read_converted_posts(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Read the headerless converted CSV as typed rows; rejects go to ``out_dir``.

    Writes ``decoded`` (every line as typed columns, which happens once, with the text of rejected lines)
    and ``rejects`` (the text of rejected lines).

    Lines are read as text and decoded with a fixed 15-column schema, so each
    rejected record keeps its line text. A record is rejected when post_id or
    owner_id is empty or not an integer, when created_at or owner_created_at
    does not parse, or when a non-empty closed_at does not parse. Empty
    counts become 0, empty tags and status null, an empty close date null.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    fields = F.from_csv(
        F.col("line"),
        _string_schema(CONVERTED_COLUMNS, corrupt=False).simpleString(),
        {"quote": '"', "escape": '"', "mode": "PERMISSIVE"},
    )
    rec = lines.select("line", fields.alias("r")).select("line", "r.*")
    rec = rec.withColumns({c: with_line_breaks(c) for c in TEXT_COLUMNS})
    typed = rec.select(
        "line",
        _as_int("post_id", "bigint").alias("post_id"),
        parse_post_date("created_at").alias("created_at"),
        _as_int("owner_id", "bigint").alias("owner_id"),
        parse_post_date("owner_created_at").alias("owner_created_at"),
        F.coalesce(_as_int("reputation", "int"), F.lit(0)).alias("reputation"),
        F.coalesce(_as_int("answer_count", "int"), F.lit(0)).alias("answer_count"),
        F.lit("").alias("title"),
        _as_int("body_length", "int").alias("body_length"),
        *[F.when(F.col(t) != "", F.col(t)).alias(t) for t in ("tag1", "tag2", "tag3", "tag4", "tag5")],
        parse_post_date("closed_at").alias("closed_at"),
        F.when(F.col("status") != "", F.col("status")).alias("status"),
        (F.col("closed_at").isNotNull() & (F.col("closed_at") != "")).alias("_has_close"),
    )
    ok = (
        F.col("post_id").isNotNull()
        & F.col("owner_id").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("owner_created_at").isNotNull()
        & (~F.col("_has_close") | F.col("closed_at").isNotNull())
    )
    rejected = F.when(~F.coalesce(ok, F.lit(False)), F.col("line")).alias("rejected")
    typed.select(*CONVERTED_COLUMNS, rejected).write.mode("errorifexists").parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    rejects = decoded.filter(F.col("rejected").isNotNull()).select(F.col("rejected").alias("line"))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return decoded.filter(F.col("rejected").isNull()).select(*CONVERTED_COLUMNS)
