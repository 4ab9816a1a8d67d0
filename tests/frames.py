"""Small tables for tests, built with the declared schemas; unnamed columns are NULL."""

from tidewater.sources.tables import SCHEMAS


def frame(spark, table, rows, schema=None):
    schema = schema or SCHEMAS[table]
    names = [f.name for f in schema.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schema)
