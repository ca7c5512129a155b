import os

import pytest

from lotline.llm.texts import table


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library():
    """Python workers of a local session import the library from the same place as the tests."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    """Documents with nulls and repeated rows, and a column whose name operators use themselves."""
    return table(spark, odd_dir, "documents").selectExpr("*", "source AS size", "lang AS fingerprint")


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up rows: null, empty and blank texts, a tie, and one very long text."""
    rows = [(1, "one two three four", "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, " \n\t ", None, "b"),
            (5, "one two three four", "en", "b"), (6, "wörter ñandú " * 60_000, "de", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
