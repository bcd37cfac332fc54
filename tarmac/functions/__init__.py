"""Column expressions built only from Spark's own SQL functions (JVM-side, code-generated)."""

from tarmac.functions.casts import lenient_int
from tarmac.functions.vectors import scalar_to_vector, to_ml_vector, vector_to_scalar

__all__ = ["lenient_int", "scalar_to_vector", "to_ml_vector", "vector_to_scalar"]
