"""leadspark: retail-lending lead scoring and analytics on Apache Spark.

Jobs live in :mod:`leadspark.plans` (all listed in :mod:`leadspark.jobs`),
operators in :mod:`leadspark.operators`, and streaming jobs in
:mod:`leadspark.streaming`.
"""

__version__ = "0.1.0"
