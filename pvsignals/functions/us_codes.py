"""Recodes of the US report fields into covariate levels.

Codes are compared case-sensitively after trailing blanks have been removed on load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def age_band(age, age_cod) -> Column:
    """Age band 0-7: 0 when the age or its unit is missing; any unit but years (``YR``)
    gives 1 whatever the value; otherwise 1 below 20, a band per decade 20-69, else 7."""
    age, cod = _c(age), _c(age_cod)
    return (
        F.when(age.isNull() | cod.isNull(), 0)
        .when(cod != "YR", 1)
        .when(age < 20, 1)
        .when(age < 30, 2)
        .when(age < 40, 3)
        .when(age < 50, 4)
        .when(age < 60, 5)
        .when(age < 70, 6)
        .otherwise(7)
        .cast("int")
    )


def sex_level(sex) -> Column:
    """``M`` 1, ``F`` 2, anything else or missing 0."""
    sex = _c(sex)
    return F.when(sex == "M", 1).when(sex == "F", 2).otherwise(0).cast("int")


def occupation_level(occp_cod) -> Column:
    """Physician ``MD`` 1, pharmacist ``PH`` 2, consumer ``CN`` 3, other or lawyer
    (``OT``, ``LW``) 4, anything else 0."""
    occ = _c(occp_cod)
    return (F.when(occ == "MD", 1).when(occ == "PH", 2).when(occ == "CN", 3)
            .when(occ.isin("OT", "LW"), 4).otherwise(0).cast("int"))


def serious_level(outc_cod) -> Column:
    """1 when the version has an outcome code, else 0."""
    return _c(outc_cod).isNotNull().cast("int")


# Report-source codes and their levels, in level order: foreign, study, literature,
# consumer, health professional, user facility, company representative, distributor.
REPORT_SOURCE_LEVELS = [("FGN", 1), ("SDY", 2), ("SPY", 2), ("LIT", 3), ("CSM", 4),
                        ("HP", 5), ("UF", 6), ("CR", 7), ("DT", 8)]


def source_level(rpsr_cod, as_written: bool = False) -> Column:
    """Report source 0-9: missing 0, the coded sources 1-8, anything else 9.

    Study reports are filed as ``SDY``; older extracts spell it ``SPY``, so both count as
    study.  ``as_written`` keeps only ``SPY``, sending ``SDY`` to level 9 as the original
    recode did.
    """
    code = _c(rpsr_cod)
    expr = F.when(code.isNull(), 0)
    for value, level in REPORT_SOURCE_LEVELS:
        if as_written and value == "SDY":
            continue
        expr = expr.when(code == value, level)
    return expr.otherwise(9).cast("int")
