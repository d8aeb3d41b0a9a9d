"""Quarterly extracts: dollar-delimited text files and stacking extracts by column name.

The US system publishes each table as one text file per quarter, named
``<TABLE><year>Q<quarter>.txt`` (for instance ``DEMO2014Q3.txt`` or ``DEMO14Q3.txt``),
fields separated by ``$``, a header line first and no quoting.  Column order changes
between quarters, so one scan over all files would bind the later files' values to the
first file's header by position.  The reader therefore groups the files by header line,
scans each group with its own header (one parallel scan per layout, not per file), binds
columns by name and stacks the groups by name.

Year and quarter come from each row's file name (the ``_metadata`` column), so a quarter
needs no column of its own in the file.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.text import blank_to_null
from .tables import US_SCHEMAS

# File stem of each US table in the published extracts.
FILE_STEMS = {"us_demo": "DEMO", "us_drug": "DRUG", "us_reac": "REAC", "us_outc": "OUTC",
              "us_rpsr": "RPSR"}

# Columns the quarter files do not carry: they come from the file name.
PERIOD_COLUMNS = ("year", "quarter")

_PERIOD = r"(\d{2}|\d{4})Q([1-4])\.txt$"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_quarter_files(spark: SparkSession, folder: str, stem: str,
                       first_year: int | None = None, last_year: int | None = None) -> list:
    """Paths of ``<stem><year>Q<q>.txt`` under ``folder``, in (year, quarter) order,
    optionally only for years in ``[first_year, last_year]``."""
    _, p, fs = _fs(spark, folder)
    pattern = re.compile(re.escape(stem) + _PERIOD, re.IGNORECASE)
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = pattern.fullmatch(name)
        if not m or not status.isFile():
            continue
        year = int(m.group(1))
        year = year + 2000 if year < 100 else year
        if (first_year is not None and year < first_year) or \
                (last_year is not None and year > last_year):
            continue
        found.append((year, int(m.group(2)), status.getPath().toString()))
    return [path for _, _, path in sorted(found)]


def header_line(spark: SparkSession, path: str) -> str:
    """First line of a text file (the header), read through the file system."""
    jvm, p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("﻿").rstrip("\r")


def _scan(spark: SparkSession, paths: list, sep: str) -> DataFrame:
    """One CSV scan of files sharing a header: every column as text, no quoting, no
    whitespace trimming, empty fields as empty text.

    A line with more or fewer fields than the header fails the read.  That needs all
    columns to be parsed, since a pruned line can't be counted."""
    return (spark.read.option("header", "true").option("sep", sep).option("quote", "")
            .option("escape", "").option("inferSchema", "false").option("mode", "FAILFAST")
            .option("columnPruning", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", None).option("emptyValue", "")
            .csv(paths))


def _period_columns(file_name) -> list:
    """Year, of four or two digits, and quarter by their place before ``.txt``; a pattern would cost more than the rest of a row's reading."""
    year = F.coalesce(F.substring(file_name, -10, 4).try_cast("int"), F.substring(file_name, -8, 2).cast("int"))
    year = F.when(year < 100, year + 2000).otherwise(year)
    quarter = F.substring(file_name, -5, 1).cast("int")
    return [year.alias("year"), quarter.alias("quarter")]


def _typed(df: DataFrame, schema: StructType, keep_text: tuple = ()) -> DataFrame:
    """Cast declared columns by name: text trimmed of trailing blanks and empty as NULL,
    numbers parsed from that trimmed text.  Numbers that have their type already stay."""
    cols, kinds = [], dict(df.dtypes)
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if not isinstance(field.dataType, StringType) and kinds[field.name] == field.dataType.simpleString():
            cols.append(F.col(field.name))
            continue
        text = blank_to_null(F.col(field.name))
        if isinstance(field.dataType, StringType):
            c = F.col(field.name) if field.name in keep_text else text
        else:
            c = F.trim(text).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_delimited(spark: SparkSession, paths, schema: str | StructType, sep: str = "$",
                   optional: tuple = (), keep_text: tuple = ()) -> DataFrame:
    """Read delimited files with a header into the declared ``schema``.

    Files are grouped by header; each group is one scan bound by its own header names.
    A declared column missing from a file's header fails the read unless it is listed in
    ``optional`` (then it is NULL for that file).  ``year`` and ``quarter``, when
    declared, are taken from the file name.  Undeclared columns are ignored.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no files to read")
    from_name = [c for c in PERIOD_COLUMNS if c in schema.fieldNames()]
    wanted = [f.name for f in schema.fields if f.name not in from_name]
    groups: dict[tuple, list] = {}
    for path in paths:
        names = tuple(n.strip() for n in header_line(spark, path).split(sep))
        missing = [c for c in wanted if c not in names and c not in optional]
        if missing:
            raise ValueError(f"{path}: header lacks declared column(s) {missing}")
        groups.setdefault(names, []).append(path)
    frames = []
    for names, files in groups.items():
        df = _scan(spark, files, sep)
        present = [c for c in wanted if c in names]
        frames.append(df.select(*[F.col(f"`{c}`") for c in present],
                                *(_period_columns(F.col("_metadata.file_name"))
                                  if from_name else [])))
    stacked = stack(frames)
    return _typed(stacked, schema, keep_text)


def read_quarters(spark: SparkSession, folder: str, table: str,
                  first_year: int | None = None, last_year: int | None = None,
                  sep: str = "$", optional: tuple = ()) -> DataFrame:
    """All quarter files of one US table (``us_demo``, ``us_drug``, ...) in ``folder``,
    typed by the table's declared schema; the weight stays text."""
    paths = list_quarter_files(spark, folder, FILE_STEMS[table], first_year, last_year)
    if not paths:
        raise ValueError(f"no {FILE_STEMS[table]} quarter files in {folder}")
    return read_delimited(spark, paths, US_SCHEMAS[table], sep, optional, keep_text=())


def stack(frames) -> DataFrame:
    """Concatenate frames by column name, keeping repeats; a column absent from a frame
    is NULL for its rows."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)


def stack_extracts(frames, schema: str | StructType) -> DataFrame:
    """Stack extracts by name and conform the result to ``schema`` (columns cast by name,
    absent columns NULL)."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stacked = stack(frames)
    cols = [(F.col(f.name) if f.name in stacked.columns else F.lit(None))
            .cast(f.dataType).alias(f.name) for f in schema.fields]
    return stacked.select(*cols)


def ingest_quarter_files(spark: SparkSession, folder: str, out_root: str,
                         tables=tuple(FILE_STEMS), sep: str = "$") -> DataFrame:
    """Read every table's quarter files and write one typed Parquet table per source
    table under ``out_root`` (partitioned by year and quarter).

    Returns ``table_name, year, quarter, rows`` read back from the written tables.
    """
    counts = []
    for table in tables:
        df = read_quarters(spark, folder, table, sep=sep)
        path = f"{out_root.rstrip('/')}/{table}"
        (df.write.mode("overwrite").partitionBy("year", "quarter")
         .option("partitionOverwriteMode", "dynamic").parquet(path))
        written = spark.read.parquet(path)
        counts.append(written.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"),
                              F.col("year").cast("int"), F.col("quarter").cast("int"),
                              F.col("rows").cast("bigint")))
    return stack(counts)
