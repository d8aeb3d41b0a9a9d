"""Quarterly text files and stacking of extracts, on small files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pvsignals.sources.quarantine import load_good_lines
from pvsignals.sources.quarterly import (list_quarter_files, read_delimited, read_quarters,
                                         stack, stack_extracts)
from pvsignals.sources.tables import US_SCHEMAS


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture()
def reac_files():
    folder = tempfile.mkdtemp(prefix="quarters-")
    # Made-up reaction rows: reordered headers, trailing blanks, an empty term, a
    # leading blank that must survive, and a two-digit year in one file name.
    _write(folder, "REAC2013Q1.txt", ["primaryid$caseid$pt",
                                      "101$1$Headache  ", "102$1$", "103$2$ Rash"])
    _write(folder, "REAC2013Q2.txt", ["pt$primaryid$caseid",
                                      "Nausea$201$3", "Nausea$201$3"])
    _write(folder, "REAC14Q3.txt", ["caseid$pt$extra$primaryid",
                                    "4$Fever$x$301"])
    _write(folder, "notes.txt", ["not a quarter file"])
    return folder


def test_reads_by_header_name(spark, reac_files):
    df = read_quarters(spark, reac_files, "us_reac")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        (101, 1, "Headache", 2013, 1), (102, 1, None, 2013, 1), (103, 2, " Rash", 2013, 1),
        (201, 3, "Nausea", 2013, 2), (201, 3, "Nausea", 2013, 2), (301, 4, "Fever", 2014, 3)]
    assert df.columns == ["primaryid", "caseid", "pt", "year", "quarter"]
    assert dict(df.dtypes)["primaryid"] == "bigint"


def test_lists_files_in_period_order(spark, reac_files):
    names = [os.path.basename(p) for p in list_quarter_files(spark, reac_files, "REAC")]
    assert names == ["REAC2013Q1.txt", "REAC2013Q2.txt", "REAC14Q3.txt"]
    names = [os.path.basename(p) for p in list_quarter_files(spark, reac_files, "REAC", 2014)]
    assert names == ["REAC14Q3.txt"]


def test_missing_declared_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="quarters-")
    _write(folder, "OUTC2015Q1.txt", ["primaryid$outc_cod", "1$HO"])
    with pytest.raises(ValueError, match="caseid"):
        read_quarters(spark, folder, "us_outc")


def test_optional_column_is_null(spark):
    folder = tempfile.mkdtemp(prefix="quarters-")
    _write(folder, "OUTC2015Q1.txt", ["primaryid$caseid", "1$7"])
    df = read_delimited(spark, [os.path.join(folder, "OUTC2015Q1.txt")],
                        US_SCHEMAS["us_outc"], optional=("outc_cod",))
    assert [tuple(r) for r in df.collect()] == [(1, 7, None, 2015, 1)]


def test_stack_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x", 2.5)], "primaryid BIGINT, sex STRING, age DOUBLE")
    b = spark.createDataFrame([("F", 2)], "sex STRING, primaryid BIGINT")
    rows = sorted(tuple(r) for r in stack([a, b, b]).collect())
    assert rows == [(1, "x", 2.5), (2, "F", None), (2, "F", None)]
    typed = stack_extracts([b], "primaryid BIGINT, sex STRING, wt STRING")
    assert [tuple(r) for r in typed.collect()] == [(2, "F", None)]
    assert typed.where(F.col("wt").isNull()).count() == 1


@pytest.mark.parametrize("line", ["2$2$A$B", "2$2"])
def test_lines_that_do_not_fit_the_header_fail(spark, tmp_path, line):
    """The broken line is made up: a separator too many or too few."""
    path = tmp_path / "REAC14Q1.txt"
    path.write_text(f"primaryid$caseid$pt\n1$1$A\n{line}\n")
    rows = read_delimited(spark, str(path), "primaryid BIGINT, pt STRING")
    with pytest.raises(Exception, match="(?i)malformed"):
        rows.collect()


@pytest.mark.parametrize("name, year", [("REAC2013Q1.txt", 2013), ("REAC13Q1.txt", 2013), ("reac13q1.txt", 2013)])
def test_period_comes_from_any_listed_file_name(spark, tmp_path, name, year):
    _write(tmp_path, name, ["primaryid$caseid$pt", "101$1$Headache", "102$1"])
    found = load_good_lines(spark, str(tmp_path), f"{tmp_path}/out", ["us_reac"]).collect()
    assert [tuple(row) for row in found] == [("us_reac", year, 1, 1, 0, 1)]


def test_broken_lines_are_kept_apart(spark, tmp_path):
    """Made-up files of one table with lines that have a separator too many or too few."""
    _write(tmp_path, "REAC2013Q1.txt", ["primaryid$caseid$pt", "101$1$Headache  ", "102$$1$Rash", "103$2", "", "104$2$"])
    _write(tmp_path, "REAC2013Q2.txt", ["pt$primaryid$caseid", "Nausea$201$3", "Nausea$201$3"])
    _write(tmp_path, "REAC2013Q3.txt", ["pt$primaryid$caseid", "301$4"])
    out = f"{tmp_path}/out"
    found = sorted(tuple(row) for row in load_good_lines(spark, str(tmp_path), out, ["us_reac"]).collect())
    assert found == [("us_reac", 2013, 1, 2, 1, 2), ("us_reac", 2013, 2, 2, 0, 0), ("us_reac", 2013, 3, 0, 0, 1)]
    loaded = spark.read.parquet(f"{out}/us_reac").select("primaryid", "caseid", "pt", "quarter").collect()
    assert sorted(map(tuple, loaded), key=repr) == [(101, 1, "Headache", 1), (104, 2, None, 1), (201, 3, "Nausea", 2), (201, 3, "Nausea", 2)]
    kept = spark.read.parquet(f"{out}/broken_lines").select("file_name", "line", "reason").collect()
    assert sorted(map(tuple, kept)) == [("REAC2013Q1.txt", "", "too_short"), ("REAC2013Q1.txt", "102$$1$Rash", "too_long"),
                                        ("REAC2013Q1.txt", "103$2", "too_short"), ("REAC2013Q3.txt", "301$4", "too_short")]
    _write(tmp_path, "OUTC2015Q1.txt", ["primaryid$outc_cod", "1$HO"])
    with pytest.raises(ValueError, match="caseid"):
        load_good_lines(spark, str(tmp_path), out, ["us_outc"])
