"""A test source database using Derby embedded in the Spark driver JVM. It needs no server or open port."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Derby reports a successful drop as an exception with this SQLSTATE.
DATABASE_DROPPED = "08006"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a new in-memory database, and drop the database on exit to free its memory."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    jdbc_url = f"jdbc:derby:memory:source{uuid.uuid4().hex}"
    spark._jvm.java.sql.DriverManager.getConnection(f"{jdbc_url};create=true").close()
    try:
        yield jdbc_url
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(f"{jdbc_url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DATABASE_DROPPED:
                raise
