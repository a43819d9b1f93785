"""The employee and sales jobs, built from the operators.

Every ``*_job`` function takes ``(spark, root)``, where ``root`` is the folder
holding the source tables as ``<name>.parquet``, and returns a DataFrame.
Jobs that write return what their output location reads back.
"""
