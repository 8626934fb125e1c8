"""fleetscope: Spark jobs over the operations data of a fleet of MySQL-compatible servers.

The package turns captured server text (binary logs, general query logs, engine status
samples, replica status polls, schema and grant dumps) and catalogs (data-directory
listings, the backup catalog, partition catalogs, binary log file lists) into tables, and
answers operational questions over them: which tables grow, which transactions run long or
block others, how far replicas lag, what can be archived or purged, what a table held at a
point in time, and how to apply bulk changes with an undo log.

Layout:

* ``sources``   - readers that turn captured text into typed tables.
* ``functions`` - shared column expressions and ordered-scan helpers.
* ``operators`` - DataFrame-to-DataFrame operators, one module per family.
* ``plans``     - end-to-end jobs that read a table folder, run operators and write results.
* ``streaming`` - Structured Streaming versions of the operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
