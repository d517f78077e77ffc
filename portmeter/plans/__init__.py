"""Whole jobs over a folder of input tables.

Each function takes ``(spark, base)`` where ``base`` is the folder holding
the input tables, and returns the job's result as a DataFrame.  Jobs that
write (ledgers, state versions, quarantine) put their outputs below the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back from storage.
"""
