"""Jobs over the lookups and the drug dictionaries of both systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import assign_arm, cohort_condition, suspect_drugs
from ..sources import lookups
from ..sources.tables import read_table

SYSTEMS = ("KR", "US")


def event_label_lookup(spark: SparkSession, root: str, systems=SYSTEMS,
                       drug: str = "zelmab") -> DataFrame:
    """Distinct labelled events of one drug per system, flagging conflicting labels."""
    parts = [lookups.event_label_lookup(spark, root, s, drug) for s in systems]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def organ_class_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct organ classes of every event, with the number of classes per event."""
    return lookups.organ_class_lookup(spark, root)


def cohort_drug_names(spark: SparkSession, root: str) -> DataFrame:
    """Stored drug names that each system's prefix rule puts in the study arm (1) or the
    comparator arm (0), with row counts.  Names are counted exactly as stored."""
    kr = suspect_drugs(read_table(spark, root, "kr_drug", trim_text=False), "doubt_cmbt_csf", [1])
    kr = (kr.where(cohort_condition("drug_chem", "zelmab", "corvatrex"))
          .groupBy(F.col("drug_chem").alias("drug_name")).agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit("KR").alias("system"), "drug_name",
                  assign_arm("drug_name", "zelmab").alias("arm"), "rows"))
    us = suspect_drugs(read_table(spark, root, "us_drug", keep_text=("prod_ai",)),
                       "role_cod", ["PS", "SS"])
    us = (us.where(cohort_condition("prod_ai", "ZELMAB", "CORVATREX"))
          .groupBy(F.col("prod_ai").alias("drug_name")).agg(F.count(F.lit(1)).alias("rows"))
          .select(F.lit("US").alias("system"), "drug_name",
                  assign_arm("drug_name", "ZELMAB").alias("arm"), "rows"))
    return kr.unionByName(us)
