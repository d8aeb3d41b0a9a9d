"""Recodes of the Korean report fields into covariate levels.

Each function maps raw codes to the levels the feature tables count.  Branches are
tried in order and the first match wins; a value no branch matches gives NULL where
noted, and such a value is counted in no covariate column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import blank_to_null


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def sex_level(code) -> Column:
    """Missing sex is 0 (unknown); every other code, 9 included, is kept."""
    return F.coalesce(_c(code), F.lit(0))


def report_type_level(code) -> Column:
    """Missing report type is 0; codes 1-5 are spontaneous, surveillance, literature,
    unknown and other."""
    return F.coalesce(_c(code), F.lit(0))


def serious_flag(flag) -> Column:
    """Seriousness flag with trailing blanks removed and empty text as NULL.

    ``Y`` is serious and ``N`` is not; case is significant, so ``y`` counts as neither.
    """
    return blank_to_null(_c(flag))


def age_band(age, unit, group) -> Column:
    """Age band 0-7 from the age value, its unit and the coarse age group.

    Units: 1 hours, 2 days, 3 months, 4 years.  Groups: 1 neonate ... 4 adolescent,
    5 adult, 6 elderly.  Months always give band 1 (under 20).  With no unit, groups 1-4
    give 1 and a missing group or groups 5-6 give 0 (unknown).  Ages in years give 1 below
    20, one band per decade from 20 to 69, and 7 from 70.  Hours, days and missing or
    negative ages in years get no band (NULL).
    """
    age, unit, group = _c(age), _c(unit), _c(group)
    years = unit == 4
    return (
        F.when(unit == 3, 1)
        .when(unit.isNull() & group.isNull(), 0)
        .when(unit.isNull() & group.isin(1, 2, 3, 4), 1)
        .when(unit.isNull() & group.isin(5, 6), 0)
        .when(years & (age >= 0) & (age < 20), 1)
        .when(years & (age >= 20) & (age < 30), 2)
        .when(years & (age >= 30) & (age < 40), 3)
        .when(years & (age >= 40) & (age < 50), 4)
        .when(years & (age >= 50) & (age < 60), 5)
        .when(years & (age >= 60) & (age < 70), 6)
        .when(years & (age >= 70), 7)
        .cast("int")
    )


def occupation_level(code) -> Column:
    """Reporter occupation: missing 0; other health professional (6) becomes 5;
    other (5) and lawyer (7) become 6; physician, pharmacist, nurse, consumer (1-4) stay."""
    code = _c(code)
    return (F.when(code.isNull(), 0).when(code == 6, 5).when(code.isin(5, 7), 6)
            .otherwise(code).cast("int"))


def affiliation_level(code, as_written: bool = False) -> Column:
    """Reporter affiliation: missing 0; medical institution (3) and public health (5)
    become 3; consumer (6) becomes 5; other (7) becomes 6; 1, 2 and 4 stay.

    ``as_written`` reproduces the original recode, in which a missing affiliation stays
    missing and so never counts as unknown.
    """
    code = _c(code)
    missing = F.lit(None).cast("int") if as_written else F.lit(0)
    return (F.when(code.isNull(), missing).when(code.isin(3, 5), 3).when(code == 6, 5)
            .when(code == 7, 6).otherwise(code).cast("int"))
