"""Incremental versions of the batch jobs, for tables that grow as new files arrive.

Each job processes the files added since its last run with the same `out_dir`, then stops and
returns the stored result. The result is independent of how rows are split across files, their
arrival order, and where a run was interrupted.
"""
