import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Invented rows: null and empty texts, copies, a long text, white space of all kinds, symbols and letters of several scripts.
PASSAGE = "every word of this passage stands in several documents so that it repeats across them all without any change at all"
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two", "one two three", "One TWO three", "a  b\t c\r\nd", "été où ça va", "…!?", "12 34",
    PASSAGE, PASSAGE + " and then it ends", "it begins with " + PASSAGE, PASSAGE, "x" * 5000, "ab " * 3000, "same line here\nsame line here\nother line",
    "\x1cfile\x1d sep", "<|endoftext|> is text", "# * $ % & | < >", "日本語の文章です 日本語", "é combining",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts as documents, with a repeated id, a null id and columns that share names with results."""
    rows = [(i * 3, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def awkward_docs(spark, odd_docs):
    """The odd documents once more with repeated rows, null ids and clashing columns."""
    extra = spark.createDataFrame([(None, "no id here", None, None, None), (None, None, None, None, None), (36, PASSAGE, "en", "s0", 1)], SCHEMA)
    from pyspark.sql import functions as F
    return odd_docs.unionByName(odd_docs.limit(8)).unionByName(extra).withColumns(
        {n: F.lit(1) for n in ("n_words", "kept", "score", "fingerprint", "length", "block", "items", "hash", "row", "text_hash", "order")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
