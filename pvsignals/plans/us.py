"""US quarterly reporting system: from the five quarterly tables to the training and
prediction datasets.

Flow::

    us_demo -> latest version of every case (ties kept) -> age, sex, occupation levels
    us_drug -> primary / secondary suspects naming the study drug or the comparator
    latest x cohort drugs (inner) x reactions x outcomes x report sources (left), all on
    (primaryid, caseid), distinct on the raw values -> recoded analysis rows
    analysis rows -> per reaction term: 2x2 counts and 28 covariate counts
    + labels + organ classes -> training (labels 0/1) and prediction (label 2) datasets

Every join is on the report key, so each table is shuffled once by it.  Counts are of
rows, so outcome and report-source rows multiply them, as in the original analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import us_codes
from ..functions.text import parse_plain_number
from ..operators.assemble import CELLS, assemble_dataset, split_by_label
from ..operators.cohort import (assign_arm, broadcast_keys, cohort_condition,
                                restrict_to_keys, suspect_drugs)
from ..operators.contingency import arm_totals, contingency, event_arm_counts
from ..operators.covariates import US_COVARIATES, count_columns, covariate_names
from ..operators.versions import latest_rows
from ..sources.lookups import read_labels, read_organ_classes
from ..sources.sinks import dataset_dir, read_dataset, write_dataset
from ..sources.tables import read_table, read_us_tables

STUDY = "ZELMAB"
COMPARATOR = "CORVATREX"
SUSPECT_ROLES = ("PS", "SS")
KEY = ["primaryid", "caseid"]
DEMO_GRAIN = ["primaryid", "caseid", "age", "age_cod", "sex", "occp_cod"]
RAW_GRAIN = [*DEMO_GRAIN, "role_cod", "prod_ai", "pt", "outc_cod", "rpsr_cod"]
COVARIATES = covariate_names(US_COVARIATES)
DATASET_COLUMNS = ["event", "label", *CELLS, "soc1", *COVARIATES]


# ---------------------------------------------------------------- building blocks

def latest_version_table(demo: DataFrame, resolve: bool = True) -> DataFrame:
    """Distinct patient rows of every case's latest version (all versions when
    ``resolve`` is false, as the original scripts did)."""
    rows = latest_rows(demo, "caseid", "caseversion") if resolve else demo
    return rows.select(*DEMO_GRAIN).distinct()


def demo_levels(latest: DataFrame) -> DataFrame:
    return latest.select(
        "primaryid", "caseid",
        us_codes.age_band("age", "age_cod").alias("age_band"),
        us_codes.sex_level("sex").alias("sex"),
        us_codes.occupation_level("occp_cod").alias("occupation"))


def cohort_drug_table(drug: DataFrame, study: str = STUDY,
                      comparator: str = COMPARATOR) -> DataFrame:
    rows = suspect_drugs(drug, "role_cod", SUSPECT_ROLES).where(
        cohort_condition("prod_ai", study, comparator))
    return (rows.select(*KEY, "role_cod", "prod_ai").distinct()
            .withColumn("study_drug", assign_arm("prod_ai", study)))


def report_level_table(latest: DataFrame, outc: DataFrame, rpsr: DataFrame,
                       as_written: bool = False) -> DataFrame:
    versions = latest.select(*KEY).distinct()
    rows = (versions.join(outc.select(*KEY, "outc_cod"), KEY, "left")
            .join(rpsr.select(*KEY, "rpsr_cod"), KEY, "left")
            .select(*KEY, "outc_cod", "rpsr_cod").distinct())
    return rows.select("*", us_codes.serious_level("outc_cod").alias("serious"),
                       us_codes.source_level("rpsr_cod", as_written).alias("source"))


def analysis_table(t: dict, as_written: bool = False, study: str = STUDY,
                   comparator: str = COMPARATOR, prefilter: bool = True) -> DataFrame:
    """Recoded analysis rows: one per distinct combination of raw values.

    With ``prefilter``, every other table is first cut to the cohort's reports (all
    versions of its cases for the patient table, so that version resolution still sees
    whole cases) when that key set passes the broadcast size check.  Callers whose
    tables are already cut to a few cases can skip it.
    """
    drugs = cohort_drug_table(t["drug"], study, comparator).drop("study_drug")
    reports = broadcast_keys(drugs, KEY) if prefilter else None
    cases = None if reports is None else reports.select("caseid").distinct()
    latest = latest_version_table(restrict_to_keys(t["demo"], cases), resolve=not as_written)
    # A version filed several times has its rows as often; they would multiply in the joins.
    reac, outc, rpsr = (restrict_to_keys(t[name].select(*KEY, code), reports).distinct()
                        for name, code in (("reac", "pt"), ("outc", "outc_cod"), ("rpsr", "rpsr_cod")))
    raw = (drugs.join(latest, KEY).join(reac, KEY, "left").join(outc, KEY, "left").join(rpsr, KEY, "left")
           .select(*RAW_GRAIN).distinct())
    return raw.select(
        "primaryid", "caseid", "prod_ai", "role_cod", "pt",
        assign_arm("prod_ai", study).alias("study_drug"),
        us_codes.age_band("age", "age_cod").alias("age_band"),
        us_codes.sex_level("sex").alias("sex"),
        us_codes.occupation_level("occp_cod").alias("occupation"),
        us_codes.serious_level("outc_cod").alias("serious"),
        us_codes.source_level("rpsr_cod", as_written).alias("source"))


def term_features(rows: DataFrame, as_written: bool = False) -> DataFrame:
    """``pt, a, b, c, d`` and the 28 covariate counts of the study arm, per term with
    ``a > 0``, from one aggregate over the analysis rows."""
    study = F.col("study_drug") == 1
    counts = event_arm_counts(rows, "pt", extra=count_columns(US_COVARIATES, where=study))
    return contingency(counts, "pt", as_written=as_written, keep=tuple(COVARIATES))


def labelled_dataset(spark: SparkSession, root: str, features: DataFrame) -> DataFrame:
    labels = read_labels(spark, root, "US", "zelmab")
    organ = read_organ_classes(spark, root, "US")
    return assemble_dataset(features, labels, organ, "pt", COVARIATES, event_out="event")


def assembled(spark: SparkSession, root: str, as_written: bool = False) -> DataFrame:
    """Every reported term with its counts, organ class and label."""
    rows = analysis_table(read_us_tables(spark, root), as_written)
    return labelled_dataset(spark, root, term_features(rows, as_written)).select(*DATASET_COLUMNS)


def datasets(spark: SparkSession, root: str, as_written: bool = False):
    """``(training, prediction)`` datasets."""
    return split_by_label(assembled(spark, root, as_written), as_written)


def write_datasets(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Write the training and prediction datasets as tables, replacing earlier ones."""
    from pyspark import StorageLevel
    rows = analysis_table(read_us_tables(spark, root))
    labelled = labelled_dataset(spark, root, term_features(rows))
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    training, prediction = split_by_label(labelled)
    paths = {"training": f"{out_dir}/training", "prediction": f"{out_dir}/prediction"}
    try:
        write_dataset(training.select(*DATASET_COLUMNS), paths["training"], replace="all")
        write_dataset(prediction.select(*DATASET_COLUMNS), paths["prediction"], replace="all")
    finally:
        labelled.unpersist()
    return paths


def read_us_dataset(spark: SparkSession, path: str) -> DataFrame:
    return read_dataset(spark, path).select(*DATASET_COLUMNS)


# ---------------------------------------------------------------- jobs

def us_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Patient and reporter fields of the latest filed version of every case."""
    return latest_version_table(read_us_tables(spark, root)["demo"])


def us_weight_parse(spark: SparkSession, root: str) -> DataFrame:
    """Filed weight text of every case version read as a number (NULL when unparsable)."""
    demo = read_table(spark, root, "us_demo", keep_text=("wt",))
    wt_kg = parse_plain_number("wt")
    return demo.select("primaryid", "caseid", "year", "quarter", "wt", wt_kg.alias("wt_kg"),
                       wt_kg.isNotNull().alias("wt_valid"))


def us_demo_recode(spark: SparkSession, root: str) -> DataFrame:
    """Age band, sex and occupation levels of each latest case version."""
    return demo_levels(latest_version_table(read_us_tables(spark, root)["demo"]))


def us_report_levels(spark: SparkSession, root: str) -> DataFrame:
    """Seriousness and report-source level of each latest case version."""
    t = read_us_tables(spark, root)
    return report_level_table(latest_version_table(t["demo"]), t["outc"], t["rpsr"])


def us_cohort_drugs(spark: SparkSession, root: str) -> DataFrame:
    """Suspect drug entries naming the study drug or the comparator, with the arm."""
    return cohort_drug_table(read_us_tables(spark, root)["drug"])


def us_analysis_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest versions joined with cohort drugs, reactions, outcomes and report sources,
    recoded into covariate levels."""
    return analysis_table(read_us_tables(spark, root))


def us_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Two-by-two counts of every reaction term reported with the study drug."""
    rows = analysis_table(read_us_tables(spark, root))
    return contingency(event_arm_counts(rows, "pt"), "pt")


def us_covariate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per term, study-arm rows at each seriousness, sex, age, occupation and source level."""
    rows = analysis_table(read_us_tables(spark, root))
    return term_features(rows).select("pt", *COVARIATES)


def us_arm_totals(spark: SparkSession, root: str) -> DataFrame:
    """Analysis rows and distinct terms (NULL counted as one) of each arm."""
    rows = analysis_table(read_us_tables(spark, root))
    t = arm_totals(event_arm_counts(rows, "pt"))
    per_arm = t.select(F.explode(F.array(
        F.struct(F.lit(1).alias("study_drug"), F.col("n1").alias("rows"),
                 F.col("events1").alias("terms")),
        F.struct(F.lit(0).alias("study_drug"), F.col("n0").alias("rows"),
                 F.col("events0").alias("terms")))).alias("t")).select("t.*")
    return per_arm.select(F.col("study_drug").cast("int"), F.col("rows").cast("bigint"),
                          F.col("terms").cast("bigint"))


def us_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The training dataset (labels 0 and 1), written as a table and read back."""
    paths = write_datasets(spark, root, dataset_dir(spark, "us_datasets", root))
    return read_us_dataset(spark, paths["training"])


def us_prediction_set(spark: SparkSession, root: str) -> DataFrame:
    """The prediction dataset (label 2), written with the training dataset."""
    paths = write_datasets(spark, root, dataset_dir(spark, "us_datasets", root))
    return read_us_dataset(spark, paths["prediction"])


def us_training_set_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Training dataset with the original scripts' defects, for parity checks: versions
    are not resolved, ``SDY`` is not a study source, ``d`` is lost when no study term meets
    the comparator, and a missing label trains."""
    training, _ = datasets(spark, root, as_written=True)
    return training


def us_refiled_versions(spark: SparkSession, root: str) -> DataFrame:
    """Case versions filed more than once, with the first and last filing period."""
    demo = read_us_tables(spark, root)["demo"]
    period = F.col("year") * 10 + F.col("quarter")
    return (demo.groupBy(*KEY).agg(F.count(F.lit(1)).alias("filings"),
                                   F.min(period).cast("int").alias("first_period"),
                                   F.max(period).cast("int").alias("last_period"))
            .where(F.col("filings") > 1))
