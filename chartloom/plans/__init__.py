"""Batch jobs. Each job reads landing zone tables, applies operators and returns a DataFrame.

Every job takes `(spark, data_dir)`, where `data_dir` is the landing folder. Jobs that persist
output also take `out_dir` and write only to their own subfolders of it. Pass the same `out_dir`
to rerun or resume a job. If it is omitted, the job starts from scratch in the shared workspace.
"""
