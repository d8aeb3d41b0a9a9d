"""Keep the US two-by-two counts current as quarterly files arrive.

All five tables are file streams, and the demographic file of a quarter announces it.
Each micro-batch says which quarters have new files in any table.  The job finds the
cases with a row in those quarters and recomputes only them, from their rows up to the
latest quarter announced so far.  So a file that arrives late, be it a whole quarter or
one table of it, is counted without taking back anything newer.  A case's contribution is its
analysis rows per (term, arm); replacing a case's contribution retracts whatever its
superseded versions contributed.  The counts are then the sums of all contributions,
and the cells follow as in the batch job.

Contributions and published counts are versioned Parquet tables: micro-batch ``n`` writes
version ``v=n``, and the current table is the highest version whose write finished.  So a
replayed batch after a stop is skipped when its versions are complete and rewritten otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import broadcast_keys
from ..operators.contingency import contingency
from ..plans.us import analysis_table
from ..sources.sinks import path_exists
from ..sources.tables import US_SCHEMAS, conform

TABLES = ("us_demo", "us_drug", "us_reac", "us_outc", "us_rpsr")
CONTRIBUTION_SCHEMA = "caseid BIGINT, pt STRING, study_drug INT, n BIGINT"
QUARTER_SCHEMA = "year INT, quarter INT"
COUNTS_SCHEMA = "pt STRING, a BIGINT, b BIGINT, c BIGINT, d BIGINT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the finished versions of a versioned table, ascending."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/v={batch_id:010d}"


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The current version of a versioned table (empty with ``schema`` if none yet)."""
    done = committed_versions(spark, table_dir)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_dir, done[-1]))


def _period(year: str = "year", quarter: str = "quarter"):
    return F.col(year) * 10 + F.col(quarter)


def case_contributions(tables: dict) -> DataFrame:
    """Analysis rows per ``(caseid, pt, study_drug)`` of the given report rows, which
    are already cut to the cases a quarter touched."""
    rows = analysis_table({k.removeprefix("us_"): v for k, v in tables.items()},
                          prefilter=False)
    return rows.groupBy("caseid", "pt", "study_drug").agg(F.count(F.lit(1)).alias("n"))


def counts_from_contributions(contrib: DataFrame) -> DataFrame:
    """Cells ``a, b, c, d`` per term with ``a > 0`` from per-case contributions."""
    per_term = contrib.groupBy("pt").agg(
        F.sum(F.when(F.col("study_drug") == 1, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("study_drug") == 0, F.col("n")).otherwise(0)).alias("c"))
    return contingency(per_term, "pt")


def _latest_announced(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """The latest period that batches before ``batch_id`` counted; 0 if there is none."""
    if not path_exists(spark, f"{out_dir}/_quarters"):
        return 0
    before = published_quarters(spark, out_dir).where(F.col("batch") < batch_id)
    return before.agg(F.max(_period())).first()[0] or 0


def _batch(landing: dict, state_dir: str, out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts_at = version_path(out_dir, batch_id)
        if path_exists(spark, f"{counts_at}/_SUCCESS"):
            return
        # a few quarters a batch, however many rows their files have
        arrived = batch.distinct().collect()
        announced = {(r["year"], r["quarter"]) for r in arrived if r["announces"]}
        quarters = spark.createDataFrame(sorted({(r["year"], r["quarter"]) for r in arrived}), QUARTER_SCHEMA)
        upto = max([y * 10 + q for y, q in announced] + [_latest_announced(spark, out_dir, batch_id)])
        history = {t: conform(spark.read.schema(US_SCHEMAS[t]).parquet(landing[t]), US_SCHEMAS[t])
                   .where(_period() <= upto) for t in TABLES}
        touched = None
        for t in TABLES:
            ids = history[t].join(F.broadcast(quarters), ["year", "quarter"], "left_semi") \
                .select("caseid")
            touched = ids if touched is None else touched.unionByName(ids)
        touched = touched.distinct()
        # A quarter touches a bounded share of the cases: when their ids pass the size
        # check, history and state are filtered map-side instead of shuffled in full.
        small = broadcast_keys(touched, ["caseid"])
        ids = touched if small is None else F.broadcast(small)
        recomputed = case_contributions(
            {t: df.join(ids, "caseid", "left_semi") for t, df in history.items()})
        contrib_at = version_path(state_dir, batch_id)
        if not path_exists(spark, f"{contrib_at}/_SUCCESS"):
            current = read_current(spark, state_dir, CONTRIBUTION_SCHEMA)
            (current.join(ids, "caseid", "left_anti").unionByName(recomputed)
             .write.mode("overwrite").parquet(contrib_at))
        contrib = spark.read.schema(CONTRIBUTION_SCHEMA).parquet(contrib_at)
        counts_from_contributions(contrib).write.mode("overwrite").parquet(counts_at)
        (spark.createDataFrame(sorted(announced), QUARTER_SCHEMA)
         .write.mode("overwrite").parquet(f"{out_dir}/_quarters/batch={batch_id}"))
    return run


def arrivals(spark: SparkSession, landing: dict, files_per_batch: int) -> DataFrame:
    """A stream of ``year, quarter, announces`` for every row that lands in any table;
    ``announces`` is true for the demographic table."""
    return reduce(DataFrame.unionByName, [
        spark.readStream.schema(US_SCHEMAS[t]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing[t]).where("year is not null and quarter is not null")
        .select("year", "quarter", F.lit(t == "us_demo").alias("announces"))
        for t in TABLES])


def follow_contingency(spark: SparkSession, landing: dict, state_dir: str, out_dir: str,
                       checkpoint_dir: str | None = None,
                       files_per_batch: int = 1) -> DataFrame:
    """Process every quarter now landed and return the current counts.

    ``landing`` maps each of the five table names to its landing folder of Parquet
    quarter files.  Run again when new files land; the stream resumes after the last
    completed quarter.
    """
    query = (arrivals(spark, landing, files_per_batch).writeStream.foreachBatch(_batch(landing, state_dir, out_dir))
             .option("checkpointLocation", checkpoint_dir or f"{out_dir}/_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, out_dir, COUNTS_SCHEMA)


def published_quarters(spark: SparkSession, out_dir: str) -> DataFrame:
    """``batch, year, quarter``: the micro-batch that first counted each announced quarter."""
    return spark.read.schema(f"{QUARTER_SCHEMA}, batch BIGINT").parquet(f"{out_dir}/_quarters")
