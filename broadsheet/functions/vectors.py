"""Conversions between MLlib vectors, arrays and vector structs.

A *vector struct* is `struct<size, indices, values>`, with null `indices` if it is dense. Unlike an MLlib vector, it
can be built and hashed by SQL expressions and passed to Arrow without conversion.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions import as_column

VECTOR_TYPE = "struct<size: int, indices: array<int>, values: array<double>>"


def make_vector_struct(size: Column, indices: Column, values: Column) -> Column:
    """Build a vector struct from its fields."""
    return F.struct(
        size.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def from_array(values: Column | str) -> Column:
    """Convert a numeric array to a dense vector struct."""
    return make_vector_struct(F.size(values), F.lit(None), as_column(values))


def from_mllib(vector: Column | str) -> Column:
    """Convert a sparse or dense MLlib vector to a vector struct."""
    fields = F.unwrap_udt(vector)
    return make_vector_struct(
        F.coalesce(fields["size"], F.size(fields["values"])),
        fields["indices"],
        fields["values"],
    )


def entries(vector: Column | str) -> Column:
    """Return the stored (index, value) pairs of a vector struct, as an array suitable for `inline`."""
    fields = as_column(vector)
    indices = F.coalesce(
        fields["indices"], F.transform(fields["values"], lambda _, index: index)
    )
    return F.arrays_zip(indices.alias("index"), fields["values"].alias("value"))


def norm(vector: Column | str) -> Column:
    """Return the L2 norm of a vector struct."""
    return F.sqrt(
        F.aggregate(as_column(vector)["values"], F.lit(0.0), lambda acc, x: acc + x * x)
    )


def fingerprint(vector: Column | str) -> Column:
    """Return a 128-bit hash for identifying duplicate vectors."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), vector)) for seed in (0, 1))
    )


def is_valid_vector(values: Column | str, length: int) -> Column:
    """Check that an array has exactly `length` elements, all of them finite."""
    all_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return F.coalesce((F.size(values) == length) & all_finite, F.lit(False))


def vector_values(vector: Column | str) -> Column:
    """Return the stored values of an MLlib vector in index order, or an empty array if the vector is null."""
    return F.coalesce(F.unwrap_udt(vector)["values"], F.array().cast("array<double>"))


def dense_vector(values: Column | str) -> Column:
    """Convert a numeric array to a dense MLlib vector."""
    return array_to_vector(as_column(values))
