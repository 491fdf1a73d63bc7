"""End-to-end jobs over the input tables.

Each job has a pure form over DataFrames and, where it reads a folder of Parquet tables, a form
taking ``(spark, base_dir)`` that reads its inputs with their declared schemas.
"""
