import collections
import datetime as dt

from pyspark.sql import types as T


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) > 10 else dt.datetime.strptime(text, "%Y-%m-%d")


def _key(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


def rows(df, *cols):
    """Rows as tuples in natural order, NULLs last in each column."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_key)


def bag(df, *cols):
    cols = cols or df.columns
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def strings(*names):
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def schema(spec):
    kinds = {"s": T.StringType(), "t": T.TimestampNTZType(), "d": T.DecimalType(18, 2)}
    return T.StructType([T.StructField(n, kinds[k]) for n, k in (p.split(":") for p in spec.split(","))])


def reduces_before_shuffle(df):
    """Whether the plan's first shuffle gets rows that were grouped before."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan[plan.rindex("Exchange"):]
