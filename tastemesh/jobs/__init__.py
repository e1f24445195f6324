"""Batch jobs that read CSV files and write result files.

A job writes only to named subdirectories of its ``output`` directory, and a rerun overwrites them.
Malformed input lines go to ``<output>/quarantine``; with ``strict``, the first one fails the job.
"""
