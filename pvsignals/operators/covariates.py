"""Covariate indicators and counts.

A covariate spec is a list of ``(output column, input column, level)``.  An indicator
is 1 when the row's value equals the level and 0 otherwise, NULL and unlisted values
giving 0 everywhere; a count sums the indicator per event, which is a conditional
``count_if`` in the same aggregate as the two-by-two counts (one pass, no pivot, and
empty cells are 0 rather than NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Korean covariates: (output column, level column, level).
KR_COVARIATES = [
    ("unknown_agegroup", "age_band", 0), ("agegroup_under_20", "age_band", 1),
    ("agegroup_20_29", "age_band", 2), ("agegroup_30_39", "age_band", 3),
    ("agegroup_40_49", "age_band", 4), ("agegroup_50_59", "age_band", 5),
    ("agegroup_60_69", "age_band", 6), ("agegroup_above_70", "age_band", 7),
    ("unknown_sex", "sex", 0), ("male", "sex", 1), ("female", "sex", 2),
    ("non_serious", "serious", "N"), ("serious", "serious", "Y"),
    ("spontaneous_reporting", "report_type", 1), ("post_marketing_surveillance", "report_type", 2),
    ("literature", "report_type", 3), ("unknown_report_type", "report_type", 4),
    ("other_report_type", "report_type", 5),
    ("unknown_occupation", "occupation", 0), ("physician", "occupation", 1),
    ("pharmacist", "occupation", 2), ("nurse", "occupation", 3), ("consumer", "occupation", 4),
    ("other_health_professional", "occupation", 5), ("other_occupation", "occupation", 6),
    ("unknown_affiliation", "affiliation", 0), ("rpvc", "affiliation", 1),
    ("manufacturer", "affiliation", 2), ("medical_institution", "affiliation", 3),
    ("pharmacy", "affiliation", 4), ("consumer_affiliation", "affiliation", 5),
    ("other_affiliation", "affiliation", 6),
]

# The original Korean sums counted the 50-59 band for the two oldest bands as well.
KR_COVARIATES_AS_WRITTEN = [
    (name, col, 5 if name in ("agegroup_60_69", "agegroup_above_70") else level)
    for name, col, level in KR_COVARIATES
]

# US covariates: (output column, level column, level).
US_COVARIATES = [
    ("sae_y", "serious", 1), ("sae_n", "serious", 0),
    ("sex_unknown", "sex", 0), ("male", "sex", 1), ("female1", "sex", 2),
    ("age_unknown", "age_band", 0), ("age_group1", "age_band", 1), ("age_group2", "age_band", 2),
    ("age_group3", "age_band", 3), ("age_group4", "age_band", 4), ("age_group5", "age_band", 5),
    ("age_group6", "age_band", 6), ("age_group7", "age_band", 7),
    ("occu_unknown", "occupation", 0), ("physician", "occupation", 1),
    ("pharmacist", "occupation", 2), ("consumer_occu", "occupation", 3),
    ("hcp_occu", "occupation", 4),
    ("rpsr_unknown", "source", 0), ("foreign", "source", 1), ("study", "source", 2),
    ("literature", "source", 3), ("consumer_rpsr", "source", 4), ("hcp_rpsr", "source", 5),
    ("user_facility", "source", 6), ("manufacturer", "source", 7), ("distributor", "source", 8),
    ("others_rpsr", "source", 9),
]


def covariate_names(spec) -> list[str]:
    return [name for name, _, _ in spec]


def indicator_columns(spec) -> list[Column]:
    """One 0/1 ``int`` column per spec entry."""
    return [F.col(col).eqNullSafe(F.lit(level)).cast("int").alias(name)
            for name, col, level in spec]


def count_columns(spec, where: Column | None = None) -> list[Column]:
    """One ``count_if`` aggregate per spec entry, optionally restricted by ``where``."""
    out = []
    for name, col, level in spec:
        cond = F.col(col) == F.lit(level)
        if where is not None:
            cond = where & cond
        out.append(F.count_if(cond).alias(name))
    return out


def covariate_counts(rows, event: str, spec, by=(), where: Column | None = None):
    """Counts of rows at each covariate level per ``(by..., event)``."""
    grouped = rows.where(where) if where is not None else rows
    return grouped.groupBy(*by, event).agg(*count_columns(spec))
