import os
from pathlib import Path

import pandas as pd
import pytest

from scoregap.definitions import load_query
from scoregap.session import build_session
from scoregap.sources.lake import Lake
from tests import samples
from tests.comparing import run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Compilation and file creation dominate small jobs, so use only the C1 JIT compiler and skip checksums.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


class _LazyDict(dict):
    def __init__(self, factory, **known):
        super().__init__(known)
        self.make = factory

    def __missing__(self, name):
        return self.setdefault(name, self.make(name))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the input directories of the typical, edge-case and empty datasets.

    Only the typical dataset requires `TEST_DATA_DIR`.
    """
    return _LazyDict(
        lambda _: str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        awkward=samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
        ),
        empty=samples.write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def cleaned(folders) -> dict[str, pd.DataFrame]:
    """Return each dataset's Silver table, computed from its SQL definition, for brute-force checks."""
    return _LazyDict(
        lambda name: run_sql(
            load_query("cleaned_candidates"), folders[name]
        ).to_pandas()
    )
