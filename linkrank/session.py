"""SparkSession utilities. The library never modifies the configuration of a caller's session."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI and tests. Master and memory come from ``spark-submit``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session on the same SparkContext, overriding its configuration with ``settings``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        is_custom_key = not key.startswith("spark.")
        if inherited_conf.get(key) != value and (
            is_custom_key or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, *computations: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent iterative computations concurrently to use the cores left idle between steps.

    Their jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(computations)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(computation))
            for computation in computations
        ]
    return [future.result() for future in futures]


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
