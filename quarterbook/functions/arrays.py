"""Column expressions for slicing and chunking large arrays.

Inside a lambda, Spark's built-in ``slice`` copies the whole array on every call, which makes
repeated slicing quadratic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, greatest, least, lit, sequence, transform, when


def slice_array(array: str, start: Column, length: int) -> Column:
    """Return up to ``length`` elements from the 0-based ``start``; empty for a null array."""
    size = F.size(array)
    indices = sequence(start, least(start + length, size) - 1)
    elements = transform(indices, lambda index: get(array, index))
    return when(start < size, elements).otherwise(F.array())


def chunk_array(array: str, chunk_size: int) -> Column:
    """Split an array into chunks of ``chunk_size``. Empty or null input yields one empty chunk."""
    offsets = sequence(lit(0), greatest(F.size(array) - 1, lit(0)), lit(chunk_size))
    return transform(offsets, lambda offset: slice_array(array, offset, chunk_size))
