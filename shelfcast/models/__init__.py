"""Distributed training, cross-validation, tuning and ensembling.

Rows stay on the executors. Only small results are collected to the driver: sums of products, trees,
scores and weights.
"""

from pyspark import cloudpickle

from shelfcast.models import kernels

# Pickle the kernels by value so executors need only NumPy and PyArrow, not this library.
cloudpickle.register_pickle_by_value(kernels)
