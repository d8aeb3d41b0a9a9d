"""Tables that readers of a safety study ask for: who was reported, when events began, and the cases behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import evaluation
from ..operators.cohort import assign_arm, broadcast_keys, restrict_to_keys
from ..operators.explanations import explained_scores
from ..operators.screening import information_component
from ..session import shared_dir
from ..sources.tables import read_kr_tables, read_us_tables
from . import kr, signals, us

KR_LEVELS = ["sex", "age_band", "serious", "report_type", "occupation", "affiliation"]
US_LEVELS = ["sex", "age_band", "serious", "occupation", "source"]


def level_shares(rows: DataFrame, report: str, variables: list[str], arm: str = "study_drug") -> DataFrame:
    """Distinct reports of each arm at each level of each variable, and their share of the arm.

    ``rows`` may have several rows per report and is read once: each report's levels are
    gathered first, so that counting distinct reports is counting rows.  A missing level is a
    level of its own, NULL.
    """
    sets = [F.collect_set(F.struct(F.lit(name).alias("variable"), F.col(name).cast("string").alias("level"))).alias(name) for name in variables]
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("variable"), F.lit(None).cast("string").alias("level")))
    reports = rows.groupBy(arm, report).agg(*sets)
    counts = (reports.select(arm, F.explode(F.concat(everyone, *variables)).alias("at"))
              .groupBy(arm, "at").agg(F.count("*").alias("reports")).select(arm, "at.*", "reports"))
    whole = F.max(F.when(F.col("variable").isNull(), F.col("reports"))).over(Window.partitionBy(arm))
    return counts.withColumn("share", F.col("reports") / whole).where("variable is not null")


def cohort_characteristics(spark: SparkSession, root: str) -> DataFrame:
    """Study and comparator reports of both systems by patient, seriousness and reporter level."""
    systems = {"KR": level_shares(kr.cohort_table(read_kr_tables(spark, root)), "kd_no", KR_LEVELS),
               "US": level_shares(us.analysis_table(read_us_tables(spark, root)), "caseid", US_LEVELS)}
    return reduce(DataFrame.unionByName, [
        found.select(F.lit(system).alias("system"), "study_drug", "variable", "level", "reports", "share") for system, found in systems.items()])


def quartiles(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact quartiles of whole numbers per group, interpolated between neighbouring values.

    Equal values are counted first, so a group costs its distinct values, not its rows.
    Returns ``by, rows, q1, median, q3``.
    """
    counts = values.groupBy(*by, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    placed = counts.withColumns({"_to": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})

    def at(share: float) -> F.Column:
        place = (F.col("_all") - 1) * share
        ends = [F.max(F.when((F.col("_to") - F.col("_n") <= end) & (end < F.col("_to")), F.col(value))) for end in (F.floor(place), F.ceil(place))]
        return ends[0] + (ends[1] - ends[0]) * F.max(place - F.floor(place))

    return placed.groupBy(*by).agg(F.max("_all").alias("rows"), at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))


def kr_time_to_onset(spark: SparkSession, root: str) -> DataFrame:
    """Days from the first dose to each Korean event, for the study drug and the comparator.

    Repeated doses and entries of a report count once, by their earliest dates.
    """
    tables = read_kr_tables(spark, root)
    reports = broadcast_keys(kr.suspected(tables["drug"], kr.STUDY, kr.COMPARATOR), ["kd_no"])
    pairs = (kr.pair_table(tables["drug"], tables["adr"], kr.STUDY, kr.COMPARATOR, reports)
             .where("dose_str_dt is not null and rvln_dt is not null")
             .join(kr.latest_report_table(tables["group"]), "kd_no", "left_semi"))
    days = (pairs.groupBy("kd_no", assign_arm("drug_chem", kr.STUDY).alias("study_drug"), kr.EVENT)
            .agg(F.date_diff(F.min("rvln_dt"), F.min("dose_str_dt")).alias("days")))
    return quartiles(days, [kr.EVENT, "study_drug"], "days").select(
        kr.EVENT, "study_drug", F.col("rows").alias("reports"), F.col("q1").alias("q1_days"), F.col("median").alias("median_days"), F.col("q3").alias("q3_days"))


def us_case_series(spark: SparkSession, root: str) -> DataFrame:
    """The cases behind each reaction term reported with the study drug in the US."""
    tables = read_us_tables(spark, root)
    study = us.cohort_drug_table(tables["drug"]).where("study_drug = 1")
    reports = broadcast_keys(study, us.KEY)
    cases = None if reports is None else reports.select("caseid").distinct()
    latest = us.latest_version_table(restrict_to_keys(tables["demo"], cases)).join(study, us.KEY, "left_semi")
    filed = restrict_to_keys(tables["demo"], reports).groupBy(*us.KEY).agg(F.min(F.struct("year", "quarter")).alias("filed"))

    def listed(name: str, **columns) -> DataFrame:
        """Distinct values of each version in order, NULL and empty text left out."""
        lists = [F.array_sort(F.collect_set(value)).alias(column) for column, value in columns.items()]
        return restrict_to_keys(tables[name], reports).groupBy(*us.KEY).agg(*lists)

    suspect = F.coalesce(F.col("role_cod").isin(*us.SUSPECT_ROLES), F.lit(False))
    drugs = listed("drug", suspects=F.when(suspect, F.col("prod_ai")), other_drugs=F.when(~suspect, F.col("prod_ai")))
    rows = (latest.join(listed("reac", terms=F.col("pt")), us.KEY).join(drugs, us.KEY).join(filed, us.KEY)
            .join(listed("outc", outcomes=F.col("outc_cod")), us.KEY, "left"))
    return rows.withColumn("pt", F.explode("terms")).select(
        "pt", *us.DEMO_GRAIN, "filed.year", "filed.quarter", "suspects", "other_drugs", F.array_remove("terms", F.col("pt")).alias("other_terms"),
        F.coalesce("outcomes", F.array().cast("array<string>")).alias("outcomes"))


def review_list(prediction: DataFrame, found: DataFrame) -> DataFrame:
    """Every prediction row with each model's probability and the number of models that flag it.

    Rows belong together by event and organ class, where a missing class is one too.
    """
    by_row = found.groupBy(F.col("event").alias("_event"), F.col("soc1").alias("_soc1")).agg(
        *(F.max(F.when(F.col("model") == model, F.col("probability"))).alias(f"{model}_probability") for model in signals.MODELS),
        F.sum("signal").cast("int").alias("votes"))
    same = (F.col("event") == F.col("_event")) & F.col("soc1").eqNullSafe(F.col("_soc1"))
    return prediction.join(by_row, same, "left").select("event", "soc1", *"abcd", *(f"{model}_probability" for model in signals.MODELS), "votes")


def us_signal_review_list(spark: SparkSession, root: str) -> DataFrame:
    """Every unknown US reaction term with its counts and both models' verdicts, from the shared signals table."""
    run, prediction = signals.us_run(spark, root)
    run.fit_all()
    for model in signals.MODELS:
        signals.publish_us_signals(run, prediction, model)
    return review_list(prediction, spark.read.parquet(f"{shared_dir(spark)}/pvsignals/us_signals/signals"))


def us_signal_explanations(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature pushed the boosted trees' log-odds of every unknown US reaction term up or down."""
    run, prediction = signals.us_run(spark, root)
    return explained_scores(run.fit("gbt")[0], prediction, ["event", "soc1"], signals.US_FEATURES)


def method_shares(scored: DataFrame) -> DataFrame:
    """AUC, sensitivity, specificity and share of true signals per method, from rows
    ``method, label, score, signal``.  A share of no rows is NULL."""
    def share(part: str, whole: str) -> F.Column:
        return F.try_divide(F.count_if(F.expr(f"{part} and {whole}")), F.count_if(F.expr(whole)))

    shares = scored.groupBy("method").agg(share("signal = 1", "label = 1").alias("sensitivity"), share("signal = 0", "label = 0").alias("specificity"),
                                          share("label = 1", "signal = 1").alias("ppv"))
    return evaluation.roc_auc(scored, score="score", by=("method",)).join(shares, "method").select("method", "auc", "sensitivity", "specificity", "ppv", "rows")


def us_method_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Both classifiers beside a classical disproportionality measure on the held-out reaction terms."""
    run, _ = signals.us_run(spark, root)
    run.fit_all()
    _, lower = information_component(*(F.col("features")[place] for place in range(4)))
    scored = [run.test.select(F.lit("ic").alias("method"), "label", lower.alias("score")).withColumn("signal", (F.col("score") > 0).cast("int"))]
    for model in signals.MODELS:
        scored.append(run.test_scores(model).select(F.lit(model).alias("method"), "label", F.col("probability").alias("score"),
                                                    evaluation.flag("probability", run.threshold(model)).alias("signal")))
    return method_shares(reduce(DataFrame.unionByName, scored))
