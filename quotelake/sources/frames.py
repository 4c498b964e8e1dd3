"""Small DataFrames built from literals on the JVM side.

``spark.createDataFrame`` on a Python list runs through Python workers when the frame is first
used; these helpers build the same frames from ``spark.range`` and literal columns instead, so the
jobs never need a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(schema) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)


def _literal(value, data_type: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, T.MapType):
        pairs = []
        for k, v in value.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.create_map(*pairs).cast(data_type)
    return F.lit(value).cast(data_type)


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame with the given schema (a StructType or a DDL string)."""
    st = _schema(schema)
    return spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])


def literal_frame(spark: SparkSession, rows, schema) -> DataFrame:
    """A DataFrame of a few literal rows (tuples or dicts), as one partition: an inlined array of
    row structs over a single-row range."""
    st = _schema(schema)
    structs = []
    for row in rows:
        values = [row.get(f.name) for f in st.fields] if isinstance(row, dict) else list(row)
        structs.append(F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(values, st.fields)]))
    if not structs:
        return empty_frame(spark, st)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
