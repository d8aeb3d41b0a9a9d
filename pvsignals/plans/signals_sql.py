"""Reference SQL (DuckDB dialect) for the model-input job.

The feature matrix is stated over the US training dataset's reference SQL; steps that
depend on a fitted model have no SQL statement.
"""

from .us_sql import COVARIATES, US_TRAINING_SET

_FEATURES = ", ".join(f'CAST("{c}" AS DOUBLE)'
                      for c in ["a", "b", "c", "d", "soc1", *[n for n, _ in COVARIATES]])

# Label and feature list of every US training row, features in model order.
MODEL_FEATURE_MATRIX = f"""
SELECT event, CAST(NULL AS INTEGER) AS as_of_year, CAST(label AS INTEGER) AS label,
       [{_FEATURES}] AS features
FROM ({US_TRAINING_SET}) t"""
