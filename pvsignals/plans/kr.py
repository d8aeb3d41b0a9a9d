"""Korean reporting system: from raw report tables to yearly training and prediction sets.

Flow::

    kr_group  -> version keys -> latest reports (nullified cases removed)
    kr_drug   -> suspected study / comparator drugs --+
    kr_adr    -> events ------------------------------+-> drug-event pairs (start <= onset)
    kr_basic  -> patient levels (sex, age band, seriousness, report type)
    kr_reporter -> reporter levels (occupation, affiliation)
    pairs (latest only) x patient x reporter -> cohort rows, one per distinct recoded grain
    cohort rows -> per (year, event) counts -> cumulative snapshots -> 2x2 + covariates
    + labels + organ classes -> training (labels 0/1) and prediction (label 2) datasets

Every job function takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a DataFrame.  Jobs that write datasets write them under a fresh
folder of the shared work folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import kr_codes
from ..operators.assemble import (CELLS, assemble_dataset, frequency_rank, split_by_label)
from ..operators.cohort import (assign_arm, broadcast_keys, cohort_condition,
                                drug_event_pairs, rejected_pairs, restrict_to_keys,
                                suspect_drugs)
from ..operators.contingency import arm_totals, contingency, event_arm_counts
from ..operators.covariates import (KR_COVARIATES, KR_COVARIATES_AS_WRITTEN, count_columns,
                                    covariate_names, indicator_columns)
from ..operators.snapshots import cumulative, single_snapshot
from ..operators.versions import flag_latest, latest_rows, ties_at_latest, version_keys
from ..sources.lookups import read_labels, read_organ_classes
from ..sources.sinks import dataset_dir, path_exists, read_dataset, write_dataset, write_partition
from ..sources.tables import read_kr_tables

STUDY = "zelmab"
COMPARATOR = "corvatrex"
FIRST_YEAR = 2009
LAST_YEAR = 2018
SUSPECTED = 1
NULLIFIED = 4

EVENT = "whoart_arrn"
PAIR_GRAIN = ["kd_no", "drug_chem", "dose_str_dt", "whoart_arrn", "whoart_seq", "rvln_dt"]
COHORT_GRAIN = ["kd_no", "drug_chem", "whoart_arrn", "whoart_seq", "year", "serious",
                "report_type", "sex", "age_band", "occupation", "affiliation"]
COVARIATES = covariate_names(KR_COVARIATES)
DATASET_COLUMNS = ["as_of_year", EVENT, "label", *CELLS, "soc1", *COVARIATES]


# ---------------------------------------------------------------- building blocks

def report_version_keys(group: DataFrame) -> DataFrame:
    """``kd_no, case_id, version, reason`` with the blanks of initial reports filled."""
    return version_keys(group.dropDuplicates(), "kd_no", "grp", "seq", "trc_rpt_rsn_cd")


def version_key_table(group: DataFrame) -> DataFrame:
    keys = flag_latest(report_version_keys(group), "case_id", "version")
    return keys.select("kd_no", "case_id", "version", "reason", "is_latest",
                       (F.col("reason") == NULLIFIED).alias("nullified"))


def latest_report_table(group: DataFrame) -> DataFrame:
    """Latest reports of every case, nullified ones removed (no older version revives)."""
    latest = latest_rows(report_version_keys(group), "case_id", "version")
    return latest.where(F.col("reason") != NULLIFIED).select("kd_no", "case_id", "version")


def nullified_table(group: DataFrame) -> DataFrame:
    latest = latest_rows(report_version_keys(group), "case_id", "version")
    return latest.where(F.col("reason") == NULLIFIED).select("kd_no", "case_id", "version")


def suspected(drug: DataFrame, study: str | None = None,
              comparator: str | None = None) -> DataFrame:
    """Suspected drug rows, optionally only the study drug and the comparator."""
    rows = suspect_drugs(drug, "doubt_cmbt_csf", [SUSPECTED])
    if study is not None:
        rows = rows.where(cohort_condition("drug_chem", study, comparator))
    return rows.select("kd_no", "drug_chem", "dose_str_dt")


def pair_table(drug: DataFrame, adr: DataFrame, study: str | None = None,
               comparator: str | None = None, reports: DataFrame | None = None) -> DataFrame:
    """Drug-event pairs; ``reports`` (see :func:`restrict_to_keys`) cuts the events to
    the reports of the chosen drugs before the join."""
    events = restrict_to_keys(adr.select("kd_no", "whoart_arrn", "whoart_seq", "rvln_dt"),
                              reports)
    return drug_event_pairs(suspected(drug, study, comparator), events, "kd_no",
                            "dose_str_dt", "rvln_dt", PAIR_GRAIN)


def patient_levels(basic: DataFrame) -> DataFrame:
    return basic.select(
        "kd_no", "year",
        kr_codes.serious_flag("crtcl_case_yn").alias("serious"),
        kr_codes.report_type_level("rpt_csf").alias("report_type"),
        kr_codes.sex_level("ptnt_sex").alias("sex"),
        kr_codes.age_band("ptnt_occr_thtm_age", "age_unit", "ptnt_agegp").alias("age_band"))


def reporter_levels(reporter: DataFrame, as_written: bool = False) -> DataFrame:
    return reporter.select(
        "kd_no", kr_codes.occupation_level("qualy_csf").alias("occupation"),
        kr_codes.affiliation_level("qualy_csf_1", as_written).alias("affiliation")).distinct()


def cohort_table(t: dict, as_written: bool = False, study: str = STUDY,
                 comparator: str = COMPARATOR) -> DataFrame:
    """Cohort rows: latest reports' pairs of the study drug or the comparator, joined to
    patient and reporter levels on ``kd_no`` and made distinct on the recoded grain.

    The prefix filter is applied to the drug scan before any join, and the event,
    patient and reporter tables are cut to the cohort's reports by a broadcast semi-join
    when that key set passes the size check.  Every join is on ``kd_no``, so the inputs
    are each shuffled once and the distinct reuses that partitioning.
    """
    reports = broadcast_keys(suspected(t["drug"], study, comparator), ["kd_no"])
    pairs = pair_table(t["drug"], t["adr"], study, comparator, reports)
    latest = latest_report_table(t["group"]).select("kd_no")
    rows = (pairs.join(latest, "kd_no", "left_semi")
            .join(patient_levels(restrict_to_keys(t["basic"], reports)), "kd_no")
            .join(reporter_levels(restrict_to_keys(t["reporter"], reports), as_written),
                  "kd_no"))
    return (rows.select(*COHORT_GRAIN).distinct()
            .withColumn("study_drug", assign_arm("drug_chem", study)))


def yearly_event_stats(cohort: DataFrame, spec=KR_COVARIATES) -> DataFrame:
    """One aggregate per ``(year, event)``: ``a``, ``c`` and the covariate counts of the
    study arm."""
    study = F.col("study_drug") == 1
    return event_arm_counts(cohort, EVENT, by=("year",),
                            extra=count_columns(spec, where=study))


def snapshot_counts(cohort: DataFrame, first: int, last: int, spec=KR_COVARIATES) -> DataFrame:
    stats = yearly_event_stats(cohort, spec)
    return cumulative(stats, "year", [EVENT], ["a", "c", *covariate_names(spec)], first, last)


def snapshot_features(cohort: DataFrame, first: int, last: int, as_written: bool = False,
                      only_year: int | None = None) -> DataFrame:
    """``as_of_year, whoart_arrn, a, b, c, d, covariates`` for each snapshot."""
    spec = KR_COVARIATES_AS_WRITTEN if as_written else KR_COVARIATES
    names = covariate_names(spec)
    stats = yearly_event_stats(cohort, spec)
    if only_year is None:
        counts = cumulative(stats, "year", [EVENT], ["a", "c", *names], first, last)
    else:
        counts = single_snapshot(stats, "year", [EVENT], ["a", "c", *names], first, only_year)
    return contingency(counts, EVENT, by=("as_of_year",), as_written=as_written, keep=tuple(names))


def labelled_dataset(spark: SparkSession, root: str, features: DataFrame) -> DataFrame:
    labels = read_labels(spark, root, "KR", STUDY, integer_codes=True)
    organ = read_organ_classes(spark, root, "KR", integer_codes=True)
    return assemble_dataset(features, labels, organ, EVENT, COVARIATES, by=("as_of_year",))


def assembled_snapshots(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                        last: int = LAST_YEAR, as_written: bool = False,
                        only_year: int | None = None) -> DataFrame:
    """Every event of the snapshots ``first..last`` with its counts, organ class and label."""
    cohort = cohort_table(read_kr_tables(spark, root), as_written)
    features = snapshot_features(cohort, first, last, as_written, only_year)
    return labelled_dataset(spark, root, features)


def snapshot_datasets(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                      last: int = LAST_YEAR, as_written: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(training, prediction)`` datasets for the snapshots ``first..last``."""
    return split_by_label(assembled_snapshots(spark, root, first, last, as_written), as_written)


def write_snapshot_datasets(spark: SparkSession, root: str, out_dir: str,
                            first: int = FIRST_YEAR, last: int = LAST_YEAR,
                            only_year: int | None = None) -> dict:
    """Write the training and prediction datasets partitioned by ``as_of_year``.

    A run over all snapshots replaces the whole datasets, so that a snapshot without rows
    leaves nothing behind; a run for one year replaces that partition.  Returns the paths.
    """
    t = read_kr_tables(spark, root)
    features = snapshot_features(cohort_table(t), first, last, only_year=only_year)
    # Both datasets come from one assembled table, computed once.
    labelled = labelled_dataset(spark, root, features).persist(StorageLevel.MEMORY_AND_DISK)
    training, prediction = split_by_label(labelled)
    paths = {"training": f"{out_dir}/training", "prediction": f"{out_dir}/prediction"}
    try:
        for name, rows in (("training", training), ("prediction", prediction)):
            if only_year is None:
                write_dataset(rows, paths[name], ("as_of_year",), replace="all")
            else:
                write_partition(rows, paths[name], "as_of_year", only_year)
    finally:
        labelled.unpersist()
    return paths


def read_snapshot_dataset(spark: SparkSession, path: str) -> DataFrame:
    df = read_dataset(spark, path)
    return df.select(F.col("as_of_year").cast("int").alias("as_of_year"),
                     *[c for c in DATASET_COLUMNS if c != "as_of_year"])


def _year_grid(spark: SparkSession, first: int, last: int, name: str, values) -> DataFrame:
    """The small ``(as_of_year, name)`` grid used to report zeros for empty cells."""
    return (spark.range(first, last + 1)
            .select(F.col("id").cast("int").alias("as_of_year"),
                    F.explode(F.array(*[F.lit(v) for v in values])).alias(name)))


# ---------------------------------------------------------------- jobs

def kr_version_keys(spark: SparkSession, root: str) -> DataFrame:
    """Case, version and follow-up reason of every report, with latest and nullified flags."""
    return version_key_table(read_kr_tables(spark, root)["group"])


def kr_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every case; cases whose latest version was nullified are removed."""
    return latest_report_table(read_kr_tables(spark, root)["group"])


def kr_nullified_cases(spark: SparkSession, root: str) -> DataFrame:
    """Latest reports that were nullified, i.e. the cases removed from the analysis."""
    return nullified_table(read_kr_tables(spark, root)["group"])


def kr_version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose highest version is shared by two or more reports."""
    keys = report_version_keys(read_kr_tables(spark, root)["group"])
    return ties_at_latest(keys).select("case_id", "version", "reports")


def kr_drug_event_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each suspected drug of a report with each of its events that did not start before it."""
    t = read_kr_tables(spark, root)
    return pair_table(t["drug"], t["adr"])


def kr_dropped_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Suspected drug-event combinations rejected by the date rule, with the reason."""
    t = read_kr_tables(spark, root)
    events = t["adr"].select("kd_no", "whoart_arrn", "whoart_seq", "rvln_dt")
    return rejected_pairs(suspected(t["drug"]), events, "kd_no", "dose_str_dt", "rvln_dt",
                          PAIR_GRAIN)


def kr_patient_recode(spark: SparkSession, root: str) -> DataFrame:
    """Sex, age band, seriousness and report type of every report."""
    p = patient_levels(read_kr_tables(spark, root)["basic"])
    return p.select("kd_no", "year", "serious", "report_type", "sex", "age_band")


def kr_reporter_recode(spark: SparkSession, root: str) -> DataFrame:
    """Occupation and affiliation levels of each distinct reporter row."""
    return reporter_levels(read_kr_tables(spark, root)["reporter"])


def kr_cohort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Study and comparator rows of the latest reports, with recoded levels and the arm."""
    return cohort_table(read_kr_tables(spark, root))


def kr_unmatched_reports(spark: SparkSession, root: str) -> DataFrame:
    """Latest reports with a drug-event pair but no patient or no reporter row."""
    t = read_kr_tables(spark, root)
    with_pairs = (latest_report_table(t["group"]).select("kd_no")
                  .join(pair_table(t["drug"], t["adr"]).select("kd_no"), "kd_no", "left_semi"))
    basic = t["basic"].select("kd_no", F.lit(True).alias("_basic")).distinct()
    reporter = t["reporter"].select("kd_no", F.lit(True).alias("_reporter")).distinct()
    flagged = (with_pairs.join(basic, "kd_no", "left").join(reporter, "kd_no", "left")
               .select("kd_no", F.col("_basic").isNull().alias("missing_basic"),
                       F.col("_reporter").isNull().alias("missing_reporter")))
    return flagged.where(F.col("missing_basic") | F.col("missing_reporter"))


def kr_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per event in each arm over all years."""
    counts = event_arm_counts(cohort_table(read_kr_tables(spark, root)), EVENT)
    return counts.select(EVENT, F.col("a").alias("study_rows"), F.col("c").alias("comparator_rows"))


def kr_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Two-by-two counts of every study-drug event against the comparator, all years.

    This is the default entry point of the library.
    """
    counts = event_arm_counts(cohort_table(read_kr_tables(spark, root)), EVENT)
    return contingency(counts, EVENT)


def kr_events_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Study-drug events ranked by how often they are reported with the drug (ties share)."""
    table = kr_contingency(spark, root).select(EVENT, "a")
    return frequency_rank(table, "a").select(EVENT, "a", "rank")


def kr_cumulative_contingency(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                              last: int = LAST_YEAR) -> DataFrame:
    """Two-by-two counts per event for each cumulative snapshot ``first..Y``."""
    counts = cumulative(event_arm_counts(cohort_table(read_kr_tables(spark, root)), EVENT,
                                         by=("year",)),
                        "year", [EVENT], ["a", "c"], first, last)
    return contingency(counts, EVENT, by=("as_of_year",))


def kr_arm_totals(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                  last: int = LAST_YEAR) -> DataFrame:
    """Cohort rows and distinct (non-NULL) events of each arm in each snapshot; an empty
    arm has zeros."""
    counts = cumulative(event_arm_counts(cohort_table(read_kr_tables(spark, root)), EVENT,
                                         by=("year",)),
                        "year", [EVENT], ["a", "c"], first, last)
    totals = arm_totals(counts, by=("as_of_year",), event=EVENT)
    per_arm = totals.select("as_of_year", F.explode(F.array(
        F.struct(F.lit(1).alias("study_drug"), F.col("n1").alias("rows"),
                 F.col("events1").alias("events")),
        F.struct(F.lit(0).alias("study_drug"), F.col("n0").alias("rows"),
                 F.col("events0").alias("events")))).alias("t")).select("as_of_year", "t.*")
    grid = _year_grid(spark, first, last, "study_drug", [1, 0])
    return (grid.join(per_arm, ["as_of_year", "study_drug"], "left")
            .select("as_of_year", F.col("study_drug").cast("int"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def kr_covariate_counts(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                        last: int = LAST_YEAR) -> DataFrame:
    """Per snapshot and study event, rows at each patient, seriousness, report-type and
    reporter level."""
    counts = snapshot_counts(cohort_table(read_kr_tables(spark, root)), first, last)
    return counts.where(F.col("a") > 0).select("as_of_year", EVENT, *COVARIATES)


def kr_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One row per study-arm cohort row with a 0/1 column for each covariate level."""
    cohort = cohort_table(read_kr_tables(spark, root))
    return (cohort.where(F.col("study_drug") == 1)
            .select("kd_no", EVENT, "whoart_seq", "drug_chem", "year",
                    *indicator_columns(KR_COVARIATES)))


def kr_training_snapshots(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                          last: int = LAST_YEAR) -> DataFrame:
    """Yearly training datasets (labels 0 and 1), written partitioned by ``as_of_year``
    together with the matching prediction datasets in place of earlier ones, and read back."""
    paths = write_snapshot_datasets(spark, root, dataset_dir(spark, "kr_snapshots", root), first, last)
    return read_snapshot_dataset(spark, paths["training"])


def kr_prediction_snapshots(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                            last: int = LAST_YEAR) -> DataFrame:
    """Yearly prediction datasets (label 2), written with the training datasets."""
    paths = write_snapshot_datasets(spark, root, dataset_dir(spark, "kr_snapshots", root), first, last)
    return read_snapshot_dataset(spark, paths["prediction"])


def kr_training_snapshots_as_written(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                                     last: int = LAST_YEAR) -> DataFrame:
    """Training datasets with the original scripts' defects, for parity checks: the two
    oldest age bands count the 50-59 band, a missing affiliation is never unknown, ``d``
    is lost when no study event meets the comparator, and a missing label trains."""
    training, _ = snapshot_datasets(spark, root, first, last, as_written=True)
    return training.select(*DATASET_COLUMNS)


def kr_snapshot_label_counts(spark: SparkSession, root: str, first: int = FIRST_YEAR,
                             last: int = LAST_YEAR) -> DataFrame:
    """Per snapshot, events going to training with each label and to prediction."""
    training, prediction = snapshot_datasets(spark, root, first, last)
    counts = (training.unionByName(prediction).groupBy("as_of_year", "label")
              .agg(F.count(F.lit(1)).alias("rows")))
    grid = _year_grid(spark, first, last, "label", [0, 1, 2])
    return (grid.join(counts, ["as_of_year", "label"], "left")
            .select("as_of_year", F.col("label").cast("int"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def append_snapshot(spark: SparkSession, root: str, out_dir: str, year: int,
                    first: int = FIRST_YEAR) -> dict:
    """Add (or redo) snapshot ``year`` in the datasets under ``out_dir``.

    Only partition ``as_of_year = year`` of each dataset is replaced, so earlier years are
    not rewritten and running it twice gives the same table.
    """
    return write_snapshot_datasets(spark, root, out_dir, first, year, only_year=year)


def kr_snapshot_append(spark: SparkSession, root: str, year: int = LAST_YEAR,
                       first: int = FIRST_YEAR) -> DataFrame:
    """Add snapshot ``year`` to the written datasets and return its rows from both of them.

    The datasets are those of :func:`kr_training_snapshots`.  If there are none yet, the
    earlier years are written first; otherwise their files stay as they are.
    """
    out = dataset_dir(spark, "kr_snapshots", root)
    if year > first and not path_exists(spark, f"{out}/prediction"):
        write_snapshot_datasets(spark, root, out, first, year - 1)
    paths = append_snapshot(spark, root, out, year, first)
    parts = [read_snapshot_dataset(spark, paths[name]).where(F.col("as_of_year") == year)
             .select(F.lit(name).alias("dataset"), "*") for name in ("training", "prediction")]
    return parts[0].unionByName(parts[1])
