"""Preparing text corpora for language-model training: one module per job, all as Spark jobs.

The per-batch work runs on Arrow batches with numpy; Spark partitions, shuffles and joins the rows.
"""
