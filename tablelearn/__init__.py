"""tablelearn: learning from tables and text on Spark DataFrames.

Sub-packages:

* ``sources``   – declared-schema readers for raw tables, delimited text, whole files and file listings.
* ``functions`` – column expressions (parsing, cleaning, vector arithmetic, hashing, tokenising).
* ``operators`` – DataFrame operators: profiling, encoding, numbering, linear models, naive Bayes,
  trees, factor models, clustering, text features and evaluation metrics.
* ``plans``     – end-to-end jobs over a folder of tables (one function per job).
* ``streaming`` – Structured Streaming ingestion with restartable, exactly-once table writes.
"""

__version__ = "0.1.0"
