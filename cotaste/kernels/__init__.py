"""Vectorized kernels that run inside Spark tasks on blocks prepared by the operators.

These modules depend only on NumPy and Arrow. They are pickled by value with the tasks that use
them, so executors don't need this package installed.
"""

from pyspark import cloudpickle

from cotaste.kernels import bundles, least_squares, overlaps, similarity, vectors

for _module in (bundles, least_squares, overlaps, similarity, vectors):
    cloudpickle.register_pickle_by_value(_module)
