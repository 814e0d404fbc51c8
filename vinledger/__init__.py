"""Daily reconciliation of a vehicle delivery feed with Spark.

Dealers report delivered vehicles in a feed that drives customer surveys. A row is
exported to the survey system only once its delivery is confirmed; until then it
remains pending in a ledger. See `vinledger.plans.run` for the job's entry points.
"""
