"""grantlens: patent analytics on Apache Spark.

Raw patent, inventor, assignee, location and classification extracts are
cleaned into a small relational model (patents, inventors, companies, two
link tables and a classification fact) and analysed with DataFrame and
Spark SQL jobs: leading inventors, companies and countries, rankings,
yearly trends, company growth, country races and technology specialisation.

Subpackages:

* ``functions`` - column expressions (null tokens, names, dates, rounding,
  technology areas, labels).
* ``sources`` - declared raw schemas, extract readers, delimited text I/O,
  catalog tables and the JSON report sink.
* ``operators`` - reusable DataFrame operators (first row per key, top-k,
  top-n with an "Others" slice, zero-filled matrices, size-checked broadcast).
* ``plans`` - the cleaning jobs, analytical queries, report datasets and the
  end-to-end pipeline.
* ``streaming`` - incremental versions of the classification counts.
"""

__version__ = "0.1.0"
