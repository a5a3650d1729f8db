import os

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENT_SCHEMA

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "score kept keep_id digest row row_key first fingerprint component component_id before one target taken scan "
    "guess tokens payload record_id original rank cell width copy identity _salt _slice _group _key"
).split()


@pytest.fixture(scope="session")
def cluttered(frame):
    """Like `frame`, but with multiple partitions and extra columns to expose name collisions."""
    extra_columns = {name: F.lit("clutter") for name in CLASHING_COLUMNS} | {
        "a.map": F.expr("map(1, 2)")
    }
    return (
        lambda schema, *rows: frame(schema, *rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def documents(cluttered):
    """Return a factory that builds a corpus DataFrame from (doc_id, text) rows."""
    return lambda *rows: cluttered(DOCUMENT_SCHEMA, *rows)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
