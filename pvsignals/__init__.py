"""Drug-safety signal detection on Spark.

The package turns spontaneous adverse-event reports into per-event feature tables
(two-by-two counts against a comparator drug, covariate counts and organ class),
cumulative yearly snapshots, and finally trained classifiers that flag events whose
link to the drug is still unknown.

Layout:

* ``sources``    readers and writers for report tables, lookups, quarterly text files
* ``functions``  column-level recodes and text normalisation
* ``operators``  reusable DataFrame operators (versions, pairs, contingency, covariates,
                 snapshots, sampling, models, evaluation)
* ``plans``      the end-to-end jobs, one function per job taking ``(spark, root)``
* ``streaming``  incremental jobs that follow quarterly file arrivals
"""

__version__ = "0.1.0"
