"""Structured Streaming jobs over append-only file sources.

Every job takes ``(spark, data_dir)``, processes any new files and returns its output table.
When called again with the same ``output_dir``, it resumes from its checkpoint.
"""
