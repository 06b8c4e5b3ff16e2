import os

import pytest

from countyscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="countyscope-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: NULLs, empty and long texts, ties, repeated rows and a clashing column."""
    rows = [
        (1, None, "en", "a", 1), (2, "", None, None, 2), (3, " \t\n", "fr", "b", 3), (None, "no id here at all", "en", "a", 4),
        (5, "the same text twice in two documents", "en", "a", 5), (6, "the same text twice in two documents", "en", None, 6),
        (7, "repeated row", "fr", "b", 7), (7, "repeated row", "fr", "b", 7),
        (8, "mot " * 30_000, "fr", "b", 8), (9, "éè \U0001f600 naïve café 12345", "fr", "c", 9),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tiny_tables(data_root):
    return os.path.join(data_root, "sf0.001")
