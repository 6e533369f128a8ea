"""Personal data against the patterns' plain form. All addresses and numbers are made up for the tests."""

import hashlib
import re

from cases import documents, odd_texts, prose

from pyspark.sql import functions as F

from clickfold.llm.personal import CANDIDATE_SIGNS, CANDIDATES, PATTERNS, SIGNS, personal_report, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b@c.de, x@y and p@q.r_s@t.u@v.w now @ a@b..c", "at 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5.6.7.8 and 001.2.3.04",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1111 2 and 4111111111111112 4111111111111111-", "5500005555555559  12 and 1 2 3",
    "+1 (523) 555-7040, +1 2 +49 30 1234567890123456, +4 (30) 12345.67", "é\U0001F600 +1 523 555 7040 é x@é.de ü@u.de",
    "1 " * 9000, "1-" * 9000 + "x", "a" * 30000 + "@b.c", "+" * 3000 + "1 23456789", "9" * 20000,
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_spans_and_redaction(spark):
    texts = odd_texts() + TEXTS + [prose(1)]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in personal_report(docs).collect()}
    covered = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert len(rows) == len(covered) == len(texts)
    for i, text in enumerate(texts):
        spans = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        for kind in PLAIN:
            assert rows[i][f"n_{kind}"] == sum(s[0] == kind for s in spans), (text[:80], kind)
        listed = ["%s:%d:%d" % s for s in spans]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(rows[i]["spans"].split(",")) | {""}
        if not spans and not rows[i]["spans"]:
            assert covered[i] == text
    assert covered[odd_texts().__len__() + 3].startswith("<card>  12")


def test_loose_notations(spark):
    docs = documents(spark, ["please call (555) 123-4567 today", "write to jo at mail dot com now", "on 2024-01-15 we met",
                             "order 1234567890 is late", "version 1.20.300.4000"])
    spans = [r["spans"] for r in personal_report(docs).orderBy("doc_id").collect()]
    assert spans == ["phone:12:26", "email:9:27", "", "", ""]


def test_neighbouring_numbers_are_judged_alone(spark):
    texts = ["+1 (826) 555-4081 190.137.223.204", "(555) 123-4567 192.168.1.20 x", "call 555-123-4567 555-234-5678 555-345-6789 now",
             "+1 (826) 555-4081 (826) 555-4082", "030 1234567 +49 30 7654321 2024-01-15"]
    covered = [r["text"] for r in redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert covered == ["<phone> <ip>", "<phone> <ip> x", "call <phone> <phone> <phone> now", "<phone> <phone>", "<phone> <phone> 2024-01-15"]


def test_redaction_with_clashing_column_names(spark):
    docs = documents(spark, ["write to jo@mail.example", "nothing"]).selectExpr(
        "*", "7 AS text_key", "'own' AS _body", "'mine' AS _spans", "'r' AS row", "'b' AS base")
    rows = redact(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["write to <email>", "nothing"] and redact(docs).columns == docs.columns
    assert {tuple(r)[-5:] for r in rows} == {(7, "own", "mine", "r", "b")} and rows[0]["n_chars"] == 16


def test_spans_hold_their_sign(spark):
    """Texts without a sign are not searched, so no span may lack it. The numbers and addresses are made up for the test."""
    texts = [t or "" for t in odd_texts()] + TEXTS[:6] + [
        "1.2.3.4", "(555)123-4567", "1 (555) 123-4567", "+49 (30) 1234567", "+33 1 23 45 67 89", "01 23 45 67 89", "123 456 789",
        "+1 .-(5 .-5 .-5 .-1 .-2 .-3 .-4", "4111 1111 1111 1111", "1()2()3()4()5()6()7", "1234567", "1/2.3-4/5.6-7", "030/123456",
        "jo at mail dot com", "jo(at)mail(dot)com", "jo [at] mail [dot] com", "jo{at} mail{dot}com", "jo at mail.com", "jo (at) mail. com"]
    rows = documents(spark, texts)
    for patterns, signs in ((PATTERNS, SIGNS), (CANDIDATES, CANDIDATE_SIGNS)):
        for kind, pattern in patterns.items():
            found = rows.where(F.col("text").rlike(pattern))
            has_sign = F.contains("text", F.lit(signs[kind])) if len(signs[kind]) == 1 else F.col("text").rlike(signs[kind])
            assert found.count() == found.where(has_sign).count() > 0, kind
    plain = documents(spark, [prose(2), "Meet me at home, please", "in 2024 and 1999", "version 1.20"])
    assert not any(plain.where(F.col("text").rlike(s)).count() for s in (SIGNS["ip"], SIGNS["card"], CANDIDATE_SIGNS["email"]))
