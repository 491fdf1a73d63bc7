"""Structured Streaming versions of the jobs that run continuously.

Every stream keeps its progress in a checkpoint folder under the shared checkpoint location, so
a stopped stream resumes where it left off.  Jobs whose per-batch update is not a built-in
stateful operator use ``foreachBatch`` with idempotent table writes: replaying a micro-batch
after a failure leaves the same result.
"""
