"""Streaming jobs. Each processes the files that arrived since its last run, then stops.

They take the same arguments as the batch jobs and store their checkpoints in `out_dir`. None uses
a watermark, because late or redelivered rows must be processed no matter how late they arrive.
"""
