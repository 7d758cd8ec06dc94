import pytest


@pytest.fixture
def rows(spark):
    """Builds a table from dictionaries; missing columns are null."""
    def build(schema: str, *records: dict):
        names = [field.split()[0] for field in schema.split(", ")]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)
    return build


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")


#: Texts with odd content for every operator, made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "one", "one two three", "One two  three", "é ü ß", "a" * 5000,
             "word " * 3000, "one two three four five six", "one two three four five seven",
             "\U0001f600 smile", "tab\tand\vvertical\fform", "one two three four five six"]


@pytest.fixture
def odd_docs(rows):
    """Odd texts with columns whose names operators use themselves."""
    schema = "doc_id bigint, text string, score string, hash string, id string, key string, source string"
    return rows(schema, *[{"doc_id": i, "text": t, "score": "x", "hash": "y", "source": f"s{i % 3}"}
                          for i, t in enumerate(ODD_TEXTS)])
