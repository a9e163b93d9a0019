"""Shipping Python-side helpers to executors.

Functions run by ``mapInPandas`` are pickled on the driver. By default cloudpickle
pickles module-level functions by reference, which needs ``rowhouse`` importable on
every executor. Registering the helper modules by value embeds their code in the task
instead, so jobs work whether or not the package is installed on the cluster.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

#: Rows that a task turns into Python objects at once, and their bytes; a longer row stands alone.
SLICE_ROWS = 200
SLICE_BYTES = 4_000_000


def ship_by_value(*module_names: str) -> None:
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def in_slices(
    batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows and ``size`` bytes: a batch can hold thousands of
    long texts, which take several times their size as Python objects."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.nbytes > size and part.num_rows > 1:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows


ship_by_value(__name__)
