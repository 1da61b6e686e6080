import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """A table of documents from texts, or from (doc_id, text, lang, source)."""

    def build(rows, extra=()):
        full = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        table = spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], SCHEMA)
        for name in extra:  # columns that clash with working or result names
            table = table.selectExpr("*", f"'x' AS `{name}`")
        return table

    return build
