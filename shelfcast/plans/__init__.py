"""Jobs for the listings dataset, built from the generic operators and models.

Every job takes a SparkSession and the input table directory, and returns its result as a
DataFrame. Jobs that write tables or reports also take `out_dir`; if it is omitted, they write to
a new directory under `spark.checkpoint.dir`.
"""
