import os

import pytest

#: Made-up rows: NULLs, empty and white-space texts, repeated rows, a repeated id, long words.
ODD_ROWS = [
    (5, "The cat  sat on\nthe mat. " * 3, "a"), (1, None, "a"), (2, "", None), (3, " \t\n ", "b"),
    (None, "no id here", "b"), (4, "naïve café 東京 ключ 'quoted' it's", "b"), (4, "naïve café 東京 ключ 'quoted' it's", "b"),
    (6, "x" * 5000, "c"), (7, "one", "c"), (-8, "THE CAT SAT ON THE MAT. " * 40, "c"), (9, "a b c d e f g " * 700, "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small odd documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, s, 1, "x", 2) for i, t, s in ODD_ROWS],
                                 "doc_id long, text string, ids string, part int, start string, n long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
