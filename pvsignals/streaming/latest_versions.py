"""Follow quarterly demographic files and keep the latest version of every case.

Quarter files land in one folder (one or more Parquet files a quarter, in arrival order).  A
file stream reads them ``files_per_batch`` at a time.  Each micro-batch adds its own rows to
a table of changes (:mod:`.change_log`), so a quarter that touches a hundredth of the cases
writes about a hundredth of the table.  Reading the table gives, for every case, the rows of
its highest version so far: a later version replaces an earlier one, a version filed again
changes nothing, and the order in which files arrive doesn't matter.  Versions that are
replaced go when change files are merged.

The quarters of each batch are logged beside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.versions import latest_rows
from ..sources.sinks import path_exists
from ..sources.tables import US_SCHEMAS, conform
from .change_log import append_changes, read_changes

CASE = "caseid"
VERSION = "caseversion"
DEMO_GRAIN = ["primaryid", "caseid", "age", "age_cod", "sex", "occp_cod"]
QUARTERS = "year INT, quarter INT, batch BIGINT"


def latest(rows: DataFrame) -> DataFrame:
    """Distinct rows of every case's highest version."""
    return latest_rows(rows, CASE, VERSION).distinct()


def _state_schema(schema: str) -> str:
    kinds = dict(part.split() for part in schema.split(","))
    return ", ".join(f"{column} {kinds[column]}" for column in (*DEMO_GRAIN, VERSION))


def _append(spark: SparkSession, table_dir: str, schema: str):
    """``spark`` is the caller's session: the stream's own can't adapt its shuffles to their size."""
    def run(batch: DataFrame, batch_id: int) -> None:
        def rows() -> DataFrame:
            # text is normalised as in the batch readers: trailing blanks off, empty as NULL
            return conform(batch, schema).select(*DEMO_GRAIN, VERSION)

        append_changes(spark, f"{table_dir}/changes", _state_schema(schema), batch_id, rows, latest)
        # written last: it tells that the batch is whole
        batch.select("year", "quarter").distinct().write.mode("overwrite").parquet(f"{table_dir}/_quarters/batch={batch_id}")
    return run


def follow_latest_versions(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint_dir: str | None = None, files_per_batch: int = 1,
                           schema: str = US_SCHEMAS["us_demo"]) -> DataFrame:
    """Process every quarter file now in ``landing_dir`` and return the current table
    (``primaryid, caseid, age, age_cod, sex, occp_cod``).

    Run again when new files land: the stream's checkpoint (``checkpoint_dir``, by
    default beside the table) makes it resume with the files not yet processed.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(_append(spark, table_dir, schema))
             .option("checkpointLocation", checkpoint_dir or f"{table_dir}/_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_versions(spark, table_dir, schema)


def current_versions(spark: SparkSession, table_dir: str, schema: str = US_SCHEMAS["us_demo"]) -> DataFrame:
    """The table as of the last whole batch."""
    done = processed_quarters(spark, table_dir).agg(F.max("batch")).first()[0]
    changes = read_changes(spark, f"{table_dir}/changes", _state_schema(schema), 0 if done is None else done + 1)
    return latest(changes).select(*DEMO_GRAIN)


def processed_quarters(spark: SparkSession, table_dir: str) -> DataFrame:
    """``batch, year, quarter`` of every whole micro-batch."""
    if not path_exists(spark, f"{table_dir}/_quarters"):
        return spark.createDataFrame([], QUARTERS)
    return spark.read.schema(QUARTERS).parquet(f"{table_dir}/_quarters")
