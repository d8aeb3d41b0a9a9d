"""Load quarterly text files that contain broken lines.

A line is broken when its number of fields differs from its file's header.  Fields are
counted before anything is typed, so a broken line gives no row, not even in part, and good
lines around it load as usual.  Broken lines are kept as they are, with their file and reason.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from .quarterly import FILE_STEMS, PERIOD_COLUMNS, _period_columns, _typed, header_line, list_quarter_files, stack
from .tables import US_SCHEMAS

BROKEN = "table_name STRING, year INT, quarter INT, file_name STRING, line STRING, reason STRING"


def read_lines(spark: SparkSession, paths: list[str], columns: list[str], sep: str = "$") -> DataFrame:
    """Lines below the header as ``file_name, year, quarter, line, reason`` and the named columns as text.

    ``reason`` is NULL for a good line, else ``too_long`` or ``too_short``.  Files are scanned
    together by header; one that lacks a column fails the read.
    """
    layouts: dict[str, list[str]] = {}
    for path in paths:
        layouts.setdefault(header_line(spark, path), []).append(path)
    frames = []
    for header, files in layouts.items():
        names = [name.strip() for name in header.split(sep)]
        # counted without splitting, which only the fields of rows that are wanted need
        count = (F.length("line") - F.length(F.replace("line", F.lit(sep), F.lit("")))) / len(sep) + 1
        if missing := [name for name in columns if name not in names]:
            raise ValueError(f"{files[0]}: header lacks declared column(s) {missing}")
        lines = spark.read.text(files).select(F.col("_metadata.file_name").alias("file_name"), *_period_columns(F.col("_metadata.file_name")),
                                              F.col("value").alias("line"), F.split("value", re.escape(sep)).alias("fields"))
        below = lines.where(~F.col("line").isin(header, f"\ufeff{header}"))
        frames.append(below.select("file_name", "year", "quarter", "line",
                                   F.when(count > len(names), "too_long").when(count < len(names), "too_short").alias("reason"),
                                   *(F.get("fields", F.lit(names.index(name))).alias(name) for name in columns)))
    return stack(frames)


def load_good_lines(spark: SparkSession, folder: str, out_root: str, tables=tuple(FILE_STEMS), sep: str = "$") -> DataFrame:
    """Write each table's good lines as a typed table and its broken ones to ``out_root/broken_lines``.

    Both are partitioned, and replaced, by quarter.  Returns ``table_name, year, quarter,
    rows_loaded, too_long, too_short``, counted in what was written.  A declared column that a
    header lacks fails the load.
    """
    counts = []
    for table in tables:
        schema = StructType.fromDDL(US_SCHEMAS[table])
        columns = [name for name in schema.fieldNames() if name not in PERIOD_COLUMNS]
        lines = read_lines(spark, list_quarter_files(spark, folder, FILE_STEMS[table]), columns, sep)
        good = _typed(lines.where("reason is null"), schema)
        broken = lines.where("reason is not null").select(F.lit(table).alias("table_name"), "year", "quarter", "file_name", "line", "reason")
        for rows, path, parts in ((good, f"{out_root}/{table}", ["year", "quarter"]), (broken, f"{out_root}/broken_lines", ["table_name", "year", "quarter"])):
            rows.write.mode("overwrite").partitionBy(*parts).option("partitionOverwriteMode", "dynamic").parquet(path)
        written = spark.read.schema(US_SCHEMAS[table]).parquet(f"{out_root}/{table}").select("year", "quarter", F.lit("rows_loaded").alias("kind"))
        kept = spark.read.schema(BROKEN).parquet(f"{out_root}/broken_lines").where(F.col("table_name") == table)
        counts.append(written.unionByName(kept.select("year", "quarter", F.col("reason").alias("kind"))).groupBy("year", "quarter").agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("rows_loaded", "too_long", "too_short")))
            .select(F.lit(table).alias("table_name"), "year", "quarter", "rows_loaded", "too_long", "too_short"))
    return reduce(DataFrame.unionByName, counts)
