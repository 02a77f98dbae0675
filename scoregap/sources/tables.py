"""Readers for source Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoregap.codes import REGIONS
from scoregap.operators.frames import create_local_table
from scoregap.schema import text_types
from scoregap.sources.files import FileStore

_BROADCAST_THRESHOLD_BYTES = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state-to-region lookup table (one row per state), with a broadcast hint if its files are small."""
    path = f"{data_dir}/states.parquet"
    states_df = spark.read.schema("uf string, regiao string").parquet(path)
    return (
        F.broadcast(states_df)
        if FileStore(spark, path).total_bytes() <= _BROADCAST_THRESHOLD_BYTES
        else states_df
    )


def built_in_states(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table of 27 states, with the same schema as `read_states`."""
    rows = [(state, region) for region, states in REGIONS.items() for state in states]
    return F.broadcast(create_local_table(spark, rows, text_types("uf", "regiao")))
