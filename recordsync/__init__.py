"""recordsync: keyed record building and synchronisation on Spark.

The library turns relational HR extracts into one clean record per person,
keeps a stored collection of those records in step from run to run (audit
times, soft deletes, upserts), and flattens and summarises nested sales
documents.  Everything is expressed with the DataFrame API so that Catalyst
prunes columns, pushes filters into the scans and picks the join strategy.

Sub-packages:

* ``sources``   - table, file, JDBC and document readers with fixed schemas.
* ``sinks``     - append, overwrite, upsert, managed-table and JSON writers.
* ``functions`` - column expressions (audit times, paths, line totals).
* ``operators`` - reusable table operators (lookups, latest row per key,
  snapshot reconciliation, reporting-line graph, sketches, validation).
* ``plans``     - the employee and sales jobs built from the operators.
* ``streaming`` - the same sales jobs over arriving documents.
"""

__all__ = ["session"]
