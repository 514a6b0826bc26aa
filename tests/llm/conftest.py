import os

import pytest

from eigenlens.llm.queries import load_default_ranks
from tests.tables import read_rows


@pytest.fixture(scope="session")
def ranks(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the rank files", pytrace=False
        )
    return load_default_ranks(spark)


@pytest.fixture(scope="session")
def stored_rows(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    """Disable broadcast thresholds so every join uses the strategy it would use on large data."""
    monkeypatch.setattr(
        "eigenlens.operators.skew.lookup_join.__defaults__", ("inner", -1)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
