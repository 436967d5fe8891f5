"""Label catalog extraction and code-list operators."""

from __future__ import annotations

import datetime as dt

from starmart.operators import codes

# A made-up catalog exercising the syntax: numeric and quoted codes, a $ list,
# a doubled quote, ';' and '=' inside quotes, tabs and padding, an inline and a
# standalone terminator, comments holding quotes, and a list given only in a comment.
CATALOG_V1 = """/* RESCTRY - country codes; 'quoted' words here are not codes */
value resctryl
   582 =  'ALPHA, REPUBLIC OF'
   236 =  'BETA'
   999 =  'No Country Code (999)'   ;

/* PORTS */
value $portl
\t'ABC'\t=\t'O''HARE FIELD, ZZ '
\t'DEF'\t=\t'HARBOUR; ANNEX = PIER 2'
\t'GH '\t=\t'   PADDED   '
;
/* PURPOSE - grouped as follows:
   1 = Business
   2 = Pleasure
*/
/* MODE - blank when unknown, 9 when not stated */
run ;
"""

CATALOG_V2 = """value resctryl
   582 =  'ALPHA, REPUBLIC OF'
   236 =  'BETA RENAMED'
   111 =  'GAMMA' ;
value $portl 'ABC' = 'O''HARE FIELD, ZZ' ;
"""


def catalogs(spark):
    return spark.createDataFrame(
        [(1, "a.sas", dt.date(2015, 1, 1), CATALOG_V1), (2, "b.sas", dt.date(2016, 1, 1), CATALOG_V2)],
        "doc_id bigint, file_name string, issued date, text string",
    )


def test_extract_code_labels(spark):
    rows = {(r.doc_id, r.list_name, r.code): r.label for r in codes.extract_code_labels(catalogs(spark)).collect()}
    assert rows[(1, "resctryl", "582")] == "ALPHA, REPUBLIC OF"
    assert rows[(1, "resctryl", "999")] == "No Country Code (999)"
    assert rows[(1, "portl", "ABC")] == "O'HARE FIELD, ZZ"
    assert rows[(1, "portl", "DEF")] == "HARBOUR; ANNEX = PIER 2"
    assert rows[(1, "portl", "GH")] == "PADDED"
    assert rows[(1, "purpose", "1")] == "Business" and rows[(1, "purpose", "2")] == "Pleasure"
    assert not any(k[1] in ("mode", "ports") for k in rows)
    assert len([k for k in rows if k[0] == 1]) == 8
    assert len([k for k in rows if k[0] == 2]) == 4


def test_current_labels_and_changes(spark):
    cats = catalogs(spark)
    entries = codes.extract_code_labels(cats)
    cur = {(r.list_name, r.code): (r.label, r.retired) for r in codes.current_code_labels(entries, cats).collect()}
    assert cur[("resctryl", "236")] == ("BETA RENAMED", False)
    assert cur[("resctryl", "999")] == ("No Country Code (999)", True)
    assert cur[("resctryl", "111")] == ("GAMMA", False)
    assert cur[("purpose", "1")] == ("Business", False)
    changes = {(r.list_name, r.code): (r.change, r.old_label, r.new_label)
               for r in codes.label_changes_between_issues(entries, cats).collect()}
    assert changes == {
        ("resctryl", "236"): ("relabelled", "BETA", "BETA RENAMED"),
        ("resctryl", "999"): ("removed", "No Country Code (999)", None),
        ("resctryl", "111"): ("added", None, "GAMMA"),
        ("portl", "DEF"): ("removed", "HARBOUR; ANNEX = PIER 2", None),
        ("portl", "GH"): ("removed", "PADDED", None),
    }


def test_conform_codes_keeps_listed_and_nulls(spark):
    fact = spark.createDataFrame([("AA", 1), ("aa", 2), ("ZZ", 3), (None, 4), ("AA ", 5)], "s string, n int")
    dim = spark.createDataFrame([("AA",), ("99",)], "state_code string")
    out = {r.n: r.s for r in codes.conform_codes(fact, "s", dim, "state_code", "99").collect()}
    assert out == {1: "AA", 2: "99", 3: "99", 4: None, 5: "99"}


def test_label_shared_by_codes_sorts_codes(spark):
    labels = spark.createDataFrame([("b", "X"), ("a", "X"), ("B", "X"), ("c", "Y")], "code string, label string")
    rows = codes.label_shared_by_codes(labels, "t", "code", "label").collect()
    assert [(r.label, r.code_count, r.codes) for r in rows] == [("X", 3, ["B", "a", "b"])]


# A made-up catalog with one list inside a comment and a padded text code.
SMALL_CATALOG = """/* ZONE - a comment that mentions 'quotes' and a value */
value zones
   1 =  'NORTH '
   20 = 'INVALID: NOWHERE' ;
value $docks
   'A1 ' = 'KING''S QUAY, SA   '
   '007'='EAST; WEST'
;
/* PURPOSE - listed only in a comment:
   1 = Work
   2 = Leisure
*/
"""


def test_small_catalog_rows(spark):
    cats = spark.createDataFrame([(9, "z.sas", dt.date(2016, 1, 1), SMALL_CATALOG)],
                                 "doc_id bigint, file_name string, issued date, text string")
    rows = sorted(tuple(r)[1:] for r in codes.extract_code_labels(cats).collect())
    assert rows == sorted([
        ("zones", "1", "NORTH"), ("zones", "20", "INVALID: NOWHERE"), ("docks", "A1", "KING'S QUAY, SA"),
        ("docks", "007", "EAST; WEST"), ("purpose", "1", "Work"), ("purpose", "2", "Leisure"),
    ])
