"""Tidemark: Spark jobs for customer address history and incremental alert/case sync.

The package is organised by role:

* ``tidemark.sources``   - readers and writers (Parquet, CSV, JDBC range reads, message sinks,
  versioned table folders, the batch ledger).
* ``tidemark.functions`` - column expressions shared by many jobs (party-type and text
  normalisation, strict date parsing, address labels).
* ``tidemark.operators`` - DataFrame -> DataFrame building blocks (classification, change
  detection, nesting, SCN batching, merges, graph components, similarity joins).
* ``tidemark.plans``     - end-to-end jobs over the input tables, one function per job.
* ``tidemark.streaming`` - Structured Streaming versions of the jobs that run continuously.
"""

__version__ = "0.1.0"
