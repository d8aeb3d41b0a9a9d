"""Partitions that a run replaces."""

from __future__ import annotations

import os

from pvsignals.sources.sinks import dataset_dir, write_dataset, write_partition


def test_a_partition_is_replaced_whole_and_others_keep_their_files(spark, tmp_path):
    path, schema = f"{tmp_path}/data", "event INT, as_of_year INT"

    def rows():
        return sorted(map(tuple, spark.read.parquet(path).select("event", "as_of_year").collect()))

    write_dataset(spark.createDataFrame([(1, 2017), (2, 2018), (3, 2018)], schema), path, ("as_of_year",), replace="all")
    files = os.listdir(f"{path}/as_of_year=2017")
    write_partition(spark.createDataFrame([(4, 2018), (5, 2017)], schema), path, "as_of_year", 2018)
    assert rows() == [(1, 2017), (4, 2018)]
    # a rerun without rows leaves none behind
    write_partition(spark.createDataFrame([], schema), path, "as_of_year", 2018)
    assert rows() == [(1, 2017)] and os.listdir(f"{path}/as_of_year=2017") == files


def test_a_dataset_has_one_place_for_its_tables(spark):
    assert dataset_dir(spark, "x", "/a/b/") == dataset_dir(spark, "x", "/a/b") != dataset_dir(spark, "x", "/a/c")
