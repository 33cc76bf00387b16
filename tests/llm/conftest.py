import pytest

#: Made-up documents, among them odd ones: NULL in every column, empty, white space only, one word, a very long text, copies.
PROSE = "the quick brown fox jumps over the lazy dog while seven old sailors watch from a quiet harbour wall at dawn"


def odd_rows() -> list[tuple]:
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
    return [(1, PROSE, "en", "a"), (2, PROSE, "en", "a"), (3, None, "en", None), (4, "", None, "b"), (5, " \t\n ", None, None),
            (6, "word", "de", "b"), (7, long_text, "en", "a"), (8, PROSE, "en", "a"), (8, PROSE, "en", "a"),
            (9, "zażółć gęślą jaźń 漢字 😀   end", "pl", "b")]


@pytest.fixture()
def documents(spark):
    """Builds a documents table from rows; its other columns have names that operators might use themselves."""
    def build(rows: list[tuple]):
        extra = ("taken", "maybe", "row", "score", "count", 7)
        return spark.createDataFrame([(*row, *extra) for row in rows],
                                     "doc_id long, text string, lang string, source string, "
                                     "size string, removed string, n string, digest string, fp string, times int")
    return build


@pytest.fixture()
def odd(documents):
    return documents(odd_rows())
