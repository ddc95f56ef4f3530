"""Read-only reports.

Each report takes ``(spark, location)``. The location is either a lakehouse maintained by the nightly job
or a directory of bronze extracts, from which the report derives silver and gold in its query plan.
"""
