import pytest

DOC = "doc_id long, text string, lang string, source string, n_chars long, row string, hash long, size int"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with nulls, empty and long texts, copies, and columns named like internal ones."""
    long_text = " ".join(f"w{i % 997}" for i in range(60_000))
    texts = [
        "the quick brown fox jumps over the lazy dog", "the quick brown fox jumps over the lazy dog",
        "The quick brown fox jumps over the lazy cat\nanother line of text that stays here", None, "", " \n\t ", long_text,
        "one two", "Größe ist nicht alles im Leben 😀", "a b c a b c a b c", "the quick brown fox jumps over the lazy dog"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 7 else f"s{i % 3}", len(t or ""), "r", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOC)
