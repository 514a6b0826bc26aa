"""Helpers for operators that are written as higher-order column expressions."""

import json
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def literal(value: object, data_type: str) -> Column:
    """Build a nested literal. It is sent to Spark as JSON in one call and constant-folded by the optimizer."""
    return F.from_json(
        F.lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )


def compact_literal(values: pa.Array) -> Column:
    """Build a large array literal from ``values`` in Spark's binary row format.

    A regular literal stores one object per element and prints them all in every query plan string,
    which takes hundreds of megabytes for a vocabulary. This literal is a single byte buffer.
    """
    spark = SparkSession.active()
    jdf = spark.createDataFrame(
        pa.table({"values": pa.ListArray.from_arrays([0, len(values)], values)})
    )._jdf
    array_data = jdf.queryExecution().executedPlan().executeCollect()[0].getArray(0)
    jvm_sql = spark._jvm.org.apache.spark.sql
    literal_expr = jvm_sql.catalyst.expressions.Literal(
        array_data, jdf.schema().head().dataType()
    )
    return Column(jvm_sql.classic.ExpressionUtils.column(literal_expr))


def indices_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the ``values`` that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(predicate(value), index))
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
