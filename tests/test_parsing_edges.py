"""Number and catalog texts that are easy to misread."""

from starmart.functions.expressions import decimal_text_to_double
from starmart.operators.codes import extract_code_labels


def test_only_plain_decimals_are_numbers(spark):
    texts = ["12.5", " -3 ", ".5", "1e3", "12D", "3.5f", "0x1p3", "NaN", "Infinity", "1,2", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_text_to_double("t"))
    assert [r[0] for r in df.collect()] == [12.5, -3.0, 0.5, 1000.0] + [None] * 7


def test_comment_signs_in_catalogs(spark):
    # A small catalog made up for the test.
    text = """value a 1 = 'one /* first' 2 = 'two' ; /* it's a note */ value $b 'x' = 'ex */ y' ;
/* purpose
1 = Business
2 = Pleasure */"""
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = sorted((r.list_name, r.code, r.label) for r in extract_code_labels(docs).collect())
    assert got == [
        ("a", "1", "one /* first"), ("a", "2", "two"), ("b", "x", "ex */ y"),
        ("purpose", "1", "Business"), ("purpose", "2", "Pleasure"),
    ]
