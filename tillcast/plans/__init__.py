"""Batch jobs. Each takes a SparkSession and the input table directory and returns its result as a DataFrame.

Jobs that write output accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Unless a job states otherwise, order lines are not deduplicated, strings are matched exactly, null amounts are summed
as 0, and a line is assigned to a month only if its ``order_date`` is a valid date in M/d/yyyy format.
"""
