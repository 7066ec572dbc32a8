import pytest


@pytest.fixture()
def documents(spark):
    """Builds a table like `documents`, with columns whose names clash with the operators' own."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made up", 0, 0.5, "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, score double, id string")

    return build
