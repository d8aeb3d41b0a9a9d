"""Readers for the report tables and the event lookups.

Every table is read by name from a folder (``<root>/<name>.parquet`` by default) and
conformed to a declared schema: columns are selected and cast by name, so extra columns
and column order in the files do not matter, and text columns are normalised (trailing
blanks removed, empty text as NULL) unless the system keeps its text as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.text import blank_to_null

# Declared schemas of the Korean report tables (key kd_no).
KR_SCHEMAS = {
    "kr_group": "kd_no BIGINT, grp BIGINT, seq INT, trc_rpt_rsn_cd INT",
    "kr_basic": ("kd_no BIGINT, year INT, crtcl_case_yn STRING, rpt_csf INT, ptnt_sex INT, "
                 "ptnt_occr_thtm_age DOUBLE, age_unit INT, ptnt_agegp INT"),
    "kr_reporter": "kd_no BIGINT, qualy_csf INT, qualy_csf_1 INT",
    "kr_drug": "kd_no BIGINT, doubt_cmbt_csf INT, drug_chem STRING, dose_str_dt DATE",
    "kr_adr": "kd_no BIGINT, whoart_arrn INT, whoart_seq INT, rvln_dt DATE",
}

# Declared schemas of the US quarterly tables (key primaryid, caseid; file period year, quarter).
US_SCHEMAS = {
    "us_demo": ("primaryid BIGINT, caseid BIGINT, caseversion INT, age DOUBLE, age_cod STRING, "
                "sex STRING, occp_cod STRING, wt STRING, year INT, quarter INT"),
    "us_drug": ("primaryid BIGINT, caseid BIGINT, role_cod STRING, prod_ai STRING, "
                "year INT, quarter INT"),
    "us_reac": "primaryid BIGINT, caseid BIGINT, pt STRING, year INT, quarter INT",
    "us_outc": "primaryid BIGINT, caseid BIGINT, outc_cod STRING, year INT, quarter INT",
    "us_rpsr": "primaryid BIGINT, caseid BIGINT, rpsr_cod STRING, year INT, quarter INT",
}

# Declared schemas of the two event lookups.
LOOKUP_SCHEMAS = {
    "event_labels": "event STRING, system STRING, drug STRING, label INT",
    "organ_classes": "event STRING, system STRING, soc1 INT",
}

SCHEMAS = {**KR_SCHEMAS, **US_SCHEMAS, **LOOKUP_SCHEMAS}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, ddl: str | StructType, trim_text: bool = True,
            keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast the declared columns by name; normalise text columns.

    ``keep_text`` names text columns kept exactly as stored.
    """
    schema = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if trim_text and isinstance(field.dataType, StringType) and field.name not in keep_text:
            c = blank_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               trim_text: bool = True, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Read one named table from ``root`` and conform it to its declared schema."""
    df = spark.read.format(fmt).load(table_path(root, name, fmt))
    ddl = SCHEMAS.get(name)
    return conform(df, ddl, trim_text, keep_text) if ddl else df


def read_tables(spark: SparkSession, root: str, names, fmt: str = "parquet") -> dict:
    """Read several named tables at once; returns ``{name: DataFrame}``."""
    return {n: read_table(spark, root, n, fmt) for n in names}


def read_kr_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict:
    """The five Korean tables.  Drug names stay exactly as stored (prefix matching is
    case- and blank-sensitive); the seriousness flag is normalised by its recode."""
    return {
        "group": read_table(spark, root, "kr_group", fmt),
        "basic": read_table(spark, root, "kr_basic", fmt, trim_text=False),
        "reporter": read_table(spark, root, "kr_reporter", fmt),
        "drug": read_table(spark, root, "kr_drug", fmt, trim_text=False),
        "adr": read_table(spark, root, "kr_adr", fmt),
    }


def read_us_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict:
    """The five US tables with text normalised (trailing blanks removed, empty as NULL)."""
    return {
        "demo": read_table(spark, root, "us_demo", fmt),
        "drug": read_table(spark, root, "us_drug", fmt),
        "reac": read_table(spark, root, "us_reac", fmt),
        "outc": read_table(spark, root, "us_outc", fmt),
        "rpsr": read_table(spark, root, "us_rpsr", fmt),
    }
