import pytest

# Made-up rows for the tests: nulls, blanks, repeats, ties and extra columns whose names clash with results.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two three four five six", "one two three four five six", "ONE two\nthree four five six",
             "é" * 3000, "x y " * 5000, "<|endoftext|> it's 42  İ ﬁ", "line\n\nline\nother line"]


@pytest.fixture
def odd_docs(spark):
    rows = [(i, text, "en", "kept", 1.5, True) for i, text in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, digest string, score double, kept boolean")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture
def make_docs(spark):
    def make(texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return make
