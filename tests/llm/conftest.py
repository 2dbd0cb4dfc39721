"""One local Spark session for the corpus operators, and small made-up tables."""

from __future__ import annotations

import pytest

from scoutbook.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def docs(spark):
    """Makes documents (doc_id, text) with a column whose name operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, score string")

    return make
