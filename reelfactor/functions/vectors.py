"""Vector arithmetic on fixed-length array columns.

Sums are unrolled so that they use whole-stage code generation, which ``aggregate`` and
``zip_with`` do not support.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, size

from reelfactor.functions.metrics import is_finite


def dot(left_col: str, right_col: str, rank: int, offset: int = 0) -> Column:
    """Return the double-precision dot product of ``rank`` elements starting at ``offset``."""
    indices = range(offset, offset + rank)
    return expr(
        " + ".join(
            f"double(get({left_col}, {i})) * get({right_col}, {i})" for i in indices
        )
    )


def squared_norm(vector_col: str, rank: int) -> Column:
    """Return the squared L2 norm of a vector."""
    return dot(vector_col, vector_col, rank)


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check whether the vector contains exactly ``rank`` elements, all finite."""
    return (size(vector_col) == rank) & is_finite(squared_norm(vector_col, rank))


def l2_normalise(vector: str) -> Column:
    """Scale a non-zero vector (column name or SQL) to unit length in double precision."""
    scale_fn = f"squares -> transform({vector}, x -> x / sqrt(squares))"
    return expr(
        f"aggregate({vector}, 0D, (squares, x) -> squares + double(x) * x, {scale_fn})"
    )


def random_unit_vector(key: str, rank: int, seed: int) -> Column:
    """Generate a random unit vector from the key and seed, independent of partitioning."""
    return l2_normalise(
        f"transform(sequence(1, {rank}), i -> double(xxhash64({seed}L, {key}, i)))"
    )
