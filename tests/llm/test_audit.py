"""The filter audit against its SQL statement and a plain recount of made-up documents."""

from itertools import permutations

import duckdb
import expected
from cases import documents, odd_texts, prose

from clickfold import sqlfiles
from clickfold.llm.audit import audit_filters, audit_orders


def made_up_corpus(spark):
    texts = odd_texts() + [prose(i, 60) for i in range(12)] + [prose(1, 60), prose(2, 60), "LOUD " * 60, "50% off & more", None]
    texts += [" ".join(f"w{i}" for i in range(80)) + end for end in ("", "", " #1")]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "lang", "n_chars", "if(doc_id % 3 = 0, null, 'site') AS source",
                                              "1 AS mask", "'x' AS part")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 30, 2)] + [(4, None, None), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def test_audit_matches_its_sql(spark):
    docs, labels = made_up_corpus(spark)
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    con.register("labels", labels.where("quality is not null").toArrow())
    expected.assert_same(audit_filters(docs, labels), con, "filter_audit")


def test_audit_of_no_documents(spark):
    docs, labels = made_up_corpus(spark)
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_repeated_rows_and_rows_without_an_id_count_as_copies(spark):
    docs, labels = made_up_corpus(spark)
    twice = docs.where("doc_id = 20")
    nameless = twice.selectExpr("cast(null as long) AS doc_id", *[c for c in docs.columns if c != "doc_id"])
    rows = audit_filters(twice.union(twice).union(nameless), labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["removed"], r["kept"]) for r in rows] == [(2, 1)]


def test_orders_of_fewer_filters(spark):
    cells = [("p", mask, mask + 1, 0, mask) for mask in range(8)]
    rows = audit_orders(spark.createDataFrame(cells, "part string, mask int, documents long, good long, toxic long"), "xyz").collect()
    assert len(rows) == 18
    for r in rows:
        gone = sum(1 << "xyz".index(x) for x in r["filter_order"][:r["step"] - 1])
        bit = 1 << "xyz".index(r["filter_order"][r["step"] - 1])
        hit = [c for c in cells if c[1] & bit and not c[1] & gone]
        assert (r["removed"], r["toxic_lost"]) == (sum(c[2] for c in hit), sum(c[4] for c in hit))
        assert r["kept"] == sum(c[2] for c in cells if not c[1] & (gone | bit))
    shares = {r["filter_order"][r["step"] - 1]: r["shapley"] for r in rows}
    assert sum(shares.values()) == len(list(permutations("xyz"))) * sum(c[2] for c in cells[1:])
