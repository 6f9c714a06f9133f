"""tessera: a survey-data warehouse on Apache Spark.

Transport files in, raw tables, codebook translations, audits and the cohort
model out; see the README for the layout and the jobs in ``tessera.plans.jobs``.
"""
