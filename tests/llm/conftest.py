import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key long, component_id string, label int"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; it has columns whose names operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", None, 7, "own", None) for i, t in rows], SCHEMA)

    return build
