import pytest

from gridcast.llm import quality


def test_measures_of_odd_texts():
    assert quality.measure(None) == quality.measure("") == (0, 0, 0, 0, 0)
    # A no-break space is no white space here, and counts as a character.
    assert quality.measure("a\xa0b #x\n\n a\x0bc \n a\x0bc \nq") == (7, 10, 1, 1, 0)
    assert quality.measure("a b c a b c d")[4] == 6
    assert quality.measure("a a a a")[4] == 4


def test_small_hosts_lean_on_the_others(spark):
    rows = [("big", i % 10 < 1) for i in range(2000)] + [("bad", i % 10 < 9) for i in range(2000)] + [("tiny", True)] + [(None, False)] * 50
    docs = spark.createDataFrame([(i, h, 10 if short else 100) for i, (h, short) in enumerate(rows)], "id long, host string, n_words long")
    docs = docs.selectExpr("*", "n_words * 5 word_chars", "0L n_symbols", "0L n_dup_lines", "0L n_repeat_words")
    rates = {r["host"]: r["rate"] for r in quality.host_rates(docs).where("rule = 'short'").collect()}
    assert rates["big"] == pytest.approx(0.1, abs=0.01) and rates["bad"] == pytest.approx(0.9, abs=0.01)
    assert 0.5 < rates["tiny"] < 0.95 and rates[None] < 0.05
    out = quality.judged(docs).groupBy("host").agg({"kept": "max"}).collect()
    assert {r[0]: r[1] for r in out} == {"big": True, "bad": False, "tiny": False, None: True}


def test_all_rows_are_judged(documents, no_documents):
    out = quality.judged(quality.measured(documents, "doc_id", "source", "text"))
    assert out.count() == documents.count() and out.where("kept is null").count() == 0
    assert quality.judged(quality.measured(no_documents, "doc_id", "source", "text")).count() == 0
