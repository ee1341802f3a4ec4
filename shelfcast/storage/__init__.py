"""Persist intermediate results and final outputs on storage shared by all executors."""
