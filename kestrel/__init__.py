"""kestrel: batch and streaming analytics jobs written on Spark DataFrames.

The package is organised by role:

* ``sources``   - readers and writers: raw text lines, log lines, XML row
  dumps, JSON records, tab/comma separated catalogues, message topics and
  keyed (upsert) tables.
* ``functions`` - column expressions shared by many jobs (lenient number
  parsing, seeded uniform draws, null-safe ratios).
* ``operators`` - DataFrame -> DataFrame building blocks: web-log reports,
  election tallies, property-graph operators, exact set-similarity joins,
  profiling, and model preparation / evaluation.
* ``plans``     - the named end-to-end jobs.  Each takes a SparkSession and
  the folder holding the input tables and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs (running averages, live fraud
  scoring) that write keyed tables.
"""

__version__ = "0.1.0"
