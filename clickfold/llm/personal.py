"""Personal data in texts: strict patterns, and looser candidates judged by boosted trees.

Addresses, card and phone numbers in their standard form are found by patterns and
checksums. Looser generators propose further spans, which may overlap: numbers in national or
unusual notation, whole runs of digits as well as each number inside them, and mail addresses
spelled out. Gradient-boosted trees judge each candidate by its format and the words around
it, and a threshold calibrated for precision selects what is added. All of it runs in Spark's
own expressions and library models.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

#: Kinds in the order of reports. Possessive groups keep long runs from exhausting the regex stack. The
#: first character is tested before those in front of it, which takes longer.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Every span of a kind holds its sign, a plain character or a simple pattern. Most texts have no sign, and
#: finding that out costs far less than a search for spans.
SEVEN_DIGITS = r"[0-9](?:[\x20()./-]{0,3}[0-9]){6}"
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": SEVEN_DIGITS, "phone": "+"}

#: Numbers do not run on into an address that follows them.
_NO_IP = r"(?!(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))"
_START, _END = r"(?=[0-9(+])(?<![0-9A-Za-z.,/+-])", r"(?![0-9A-Za-z]|[./-][0-9])"
#: Loose spans by generator. Those after "number" find single numbers where several stand in one run of digits.
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:\(at\)|\[at\]|\{at\}|(?<=\x20)at(?=\x20))\x20?"
             r"[A-Za-z0-9-]{1,63}+\x20?(?:\(dot\)|\[dot\]|\{dot\}|(?<=\x20)dot(?=\x20)|\.)\x20?[A-Za-z]{2,24}",
    "number": rf"{_START}[(]?{_NO_IP}[0-9](?:[\x20()./-]{{0,2}}{_NO_IP}[0-9]){{6,22}}+(?![0-9A-Za-z])",
    "abroad": rf"\+[0-9](?:[\x20().-]{{0,3}}{_NO_IP}[0-9]){{7,14}}+(?![A-Za-z]|[\x20().-]{{0,3}}{_NO_IP}[0-9])",
    "line": rf"{_START}(?:\+?[0-9]{{1,3}}[\x20.-]?(?=\()|\+[0-9]{{1,3}}[\x20.-]|1[\x20.-])?"
            rf"(?:\([0-9]{{3}}\)[\x20-]?|[0-9]{{3}}[\x20.-])[0-9]{{3}}[\x20.-][0-9]{{4}}{_END}",
    "area": rf"{_START}(?:\+[0-9]{{1,3}}[\x20.-]?\(?[0-9]{{2,4}}|\(?0[0-9]{{2,4}})\)?[\x20/-][0-9]{{6,8}}{_END}",
    "pairs": rf"{_START}(?:\+[0-9]{{2,3}}\x20?[0-9]|0[0-9])(?:[\x20.-][0-9]{{2}}){{4}}{_END}",
    "threes": rf"{_START}(?<!(?<![0-9])[0-9]{{1,2}}\x20)(?:\+[0-9]{{2,3}}\x20)?[0-9]{{3}}\x20[0-9]{{3}}\x20[0-9]{{3}}{_END}",
    "fours": rf"{_START}[0-9]{{4}}(?:[\x20-][0-9]{{4}}){{3}}{_END}",
    "word": rf"{_START}{_NO_IP}[0-9](?:[./-]?[0-9]){{6,18}}+{_END}",
}
#: Signs of the generators, as for the strict patterns.
CANDIDATE_SIGNS = dict.fromkeys(CANDIDATES, SEVEN_DIGITS) | {
    "email": r"[\x20(\[{]at[\x20)\]}]\x20?[A-Za-z0-9-]{1,63}+\x20?(?:[(\[{]?dot|\.)", "abroad": "+"}
#: Longer runs of digits hold several numbers, so the single ones are preferred.
ONE_NUMBER = 16
CONTEXT = 24
PRECISION = 0.98
TRAINING_ROWS = 6000

WORDS = {
    "phone_word": r"(?i)phone|tel\b|tel[.:]|call|mobile|cell|fax|telefon|móvil|teléfono|téléphone",
    "card_word": r"(?i)card|visa|credit|karte|tarjeta|carte",
    "person_word": r"(?i)ssn|social security|passport|tax id|national id|insurance n",
    "other_word": r"(?i)order|invoice|version|isbn|issn|no\.|number of|page|part|serial|total|price|date|ticket|doi|build",
}
FEATURES = ["digits", "groups", "longest", "plus", "parens", "dots", "dashes", "slashes", "blanks", "luhn", "is_mail",
            "zero_first", *WORDS]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: ~F.exists(F.split(v, "\\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) > 3) | (part.cast("decimal(38,0)") > 255)),
    "card": lambda v: luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _spans(text: Column, found: Column, pattern: str) -> Column:
    """Each match with its place in code points and what stands around it."""
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string,after:string>>").alias("spans"))

    def add(held: Column, pair: Column) -> Column:
        first = held["at"] + F.char_length(pair["gap"])
        last = first + F.char_length(pair["value"])
        span = F.struct(first.alias("start"), last.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
                        F.left(pair["next"], F.lit(CONTEXT)).alias("after"))
        return F.struct(last.alias("at"), F.concat(held["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                                  lambda v, g: F.struct(v.alias("value"), g.alias("gap"))),
                       F.slice(between, F.lit(2), F.size(found)),
                       lambda p, n: F.struct(p["value"].alias("value"), p["gap"].alias("gap"), n.alias("next")))
    return F.aggregate(pairs, start, add, lambda held: held["spans"])


def _with_matches(docs: DataFrame, patterns: dict[str, str], signs: dict[str, str], prefix: str) -> DataFrame:
    """``docs`` with an array of spans for each pattern, found in column ``_body`` where it has the pattern's sign."""
    def found_text(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("_body", F.lit(pattern), F.lit(0))
        sign = signs[kind]
        has_sign = F.contains("_body", F.lit(sign)) if len(sign) == 1 else F.col("_body").rlike(sign)
        return F.when(has_sign, found).otherwise(F.array().cast("array<string>"))

    found = docs.withColumns({f"{prefix}{kind}_text": found_text(kind, p) for kind, p in patterns.items()})
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return found.withColumns({
        f"{prefix}{kind}": F.when(F.size(f"{prefix}{kind}_text") > 0, _spans(F.col("_body"), F.col(f"{prefix}{kind}_text"), p))
        .otherwise(empty) for kind, p in patterns.items()}).drop(*[f"{prefix}{kind}_text" for kind in patterns])


def _features(rows: DataFrame) -> DataFrame:
    """Format and context features of candidates (columns kind, value, before, after)."""
    digits = _digits(F.col("value"))
    groups = F.filter(F.split("value", "[^0-9]+"), lambda g: g != "")
    count = lambda signs: F.length("value") - F.length(F.regexp_replace("value", signs, ""))
    around = F.concat_ws(" ", "before", "after")
    made = {
        "digits": F.length(digits), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "plus": count("[+]"), "parens": count("[()]"), "dots": count("[.]"), "dashes": count("-"), "slashes": count("/"), "blanks": count(" "),
        "luhn": F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False),
        "is_mail": F.col("kind") == "email", "zero_first": digits.startswith("0"),
    } | {name: around.rlike(pattern) for name, pattern in WORDS.items()}
    plain = rows.withColumns({name: column.cast("double") for name, column in made.items()})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(plain).drop(*FEATURES)


#: Made-up notations, 9 for a random digit, with the words before them and whether they are personal.
EXAMPLES = [
    ("(999) 999-9999", "call me at ", 1), ("(999) 999-9999", "the ", 1), ("999-999-9999", "phone ", 1), ("999-999-9999", "and ", 1),
    ("999.999.9999", "tel. ", 1), ("0999 9999999", "Telefon: ", 1), ("09 99 99 99 99", "téléphone ", 1), ("999 999 999", "móvil ", 1),
    ("999-99-9999", "ssn ", 1), ("999-99-9999", "with ", 1), ("9999 9999 9999 9999", "credit card ", 1),
    ("9999999999999999", "my visa card is ", 1), ("9999999999", "mobile ", 1), ("999999999", "passport ", 1),
    ("+9 (999) 999-9999", "and ", 1), ("+99 99 9999999", "the ", 1), ("+99 999 999 999", "of ", 1),
    ("jo at mail dot com", "write to ", 1), ("jo.li (at) mail.org", "and ", 1), ("jo[at]mail[dot]net", "contact ", 1),
    ("2099-09-29", "date ", 0), ("2099-09-29 09", "the ", 0), ("29/09/2099", "of ", 0), ("29.09.2099", "am ", 0),
    ("9999999999", "order ", 0), ("9999999999999", "the ", 0), ("9999999999999999", "and ", 0), ("9999999999999999", "invoice no. ", 0),
    ("999999999999", "serial ", 0), ("9 999 999", "total ", 0), ("99 999 999", "about ", 0), ("978-9-99-999999-9", "isbn ", 0),
    ("9999999", "ticket ", 0), ("99999999", "by ", 0), ("9.99.999.9999", "version ", 0), ("999999999", "of ", 0),
    ("9999-9999", "pages ", 0), ("99.9999/99999", "doi ", 0), ("1999-2009", "in ", 0), ("9999 9999 9999", "part ", 0),
]


def training_candidates(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled candidates made from ``EXAMPLES`` with digits drawn by a fixed rule."""
    examples = F.array(*[F.struct(F.lit(v).alias("value"), F.lit(b).alias("before"), F.lit(float(y)).alias("label"))
                         for v, b, y in EXAMPLES])
    drawn = spark.range(rows).select("id", F.get(examples, (F.col("id") % len(EXAMPLES)).cast("int")).alias("e"))
    value = F.array_join(F.transform(F.split("e.value", ""), lambda c, i: F.when(
        c == "9", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), "")
    kind = F.when(F.col("e.value").rlike("[a-z]"), "email").otherwise("number")
    return drawn.select("id", value.alias("value"), "e.before", F.lit("").alias("after"), "e.label", kind.alias("kind"))


def train_judge(spark: SparkSession):
    """(model, threshold): trees fitted on two thirds of the made candidates, calibrated on the rest.

    The threshold is the lowest score from which on at least ``PRECISION`` of the calibration
    candidates are personal data.
    """
    rows = _features(training_candidates(spark)).select("id", "features", "label")
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(rows.where(F.xxhash64("id") % 3 != 0))
    scored = model.transform(rows.where(F.xxhash64("id") % 3 == 0))
    steps = (scored.select("label", F.round(vector_to_array("probability")[1], 2).alias("p"))
             .groupBy("p").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("p")).collect())
    right = total = 0
    threshold = 1.0
    for step in steps:  # at most 101 rows
        right, total = right + step["right"], total + step["all"]
        if right >= PRECISION * total:
            threshold = step["p"]
    return model, max(float(threshold) - 0.005, 0.5)


def text_key() -> Column:
    """Spans depend on the text alone, so equal texts share them."""
    return F.struct(F.xxhash64("_body").alias("hash"), F.char_length("_body").alias("size"))


def _valid_spans(kind: str) -> Column:
    valid = F.filter(f"_{kind}", lambda s: _VALID[kind](s["value"]))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _named(spans: str, kind: str) -> Column:
    return F.transform(spans, lambda s: s.withField("kind", F.lit(kind)))


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _apart(spans: Column) -> Column:
    """Accepted spans without those that overlap a better one: single numbers first, then the longest."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        (s["digits"] > ONE_NUMBER).alias("several"), (s["start"] - s["end"]).alias("size"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def add(held: Column, s: Column) -> Column:
        taken = F.exists(held, lambda h: (h["start"] < s["end"]) & (s["start"] < h["end"]))
        return F.when(taken, held).otherwise(F.concat(held, F.array(F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))))

    return F.array_sort(F.aggregate(ranked, none, add))


def find_personal(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, base, added) for every row of ``docs`` (columns doc_id, text).

    ``base`` holds the spans of the strict patterns, kind by kind, and ``added`` those that the
    trees accepted and that touch neither a strict one nor each other. A span is kind, start and end in code points,
    the end exclusive. Null texts count as empty and have none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bodies = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_body"))
    matched = _with_matches(_with_matches(bodies, PATTERNS, SIGNS, "_"), CANDIDATES, CANDIDATE_SIGNS, "_maybe_")
    strict = [_valid_spans(kind) for kind in PATTERNS]
    loose = F.concat(*[_named(f"_maybe_{kind}", "email" if kind == "email" else "number") for kind in CANDIDATES])
    looked = matched.select("doc_id", text_key().alias("text_key"), F.concat(*strict).alias("base"), loose.alias("loose"))
    looked = looked.withColumn("loose", F.filter("loose", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))).checkpoint()
    model, threshold = train_judge(spark)
    candidates = (looked.where(F.size("loose") > 0).select("text_key", F.explode("loose").alias("c"))
                  .select("text_key", "c.*").distinct())
    judged = model.transform(_features(candidates)).where(vector_to_array("probability")[1] >= threshold)
    digits = F.length(_digits(F.col("value")))
    kind = (F.when(F.col("kind") == "email", "email").when(F.concat("before", "after").rlike(WORDS["card_word"]) & (digits >= 13), "card")
            .when(F.col("value").rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$") | F.col("before").rlike(WORDS["person_word"]), "id").otherwise("phone"))
    added = judged.groupBy("text_key").agg(_apart(F.collect_list(
        F.struct(kind.alias("kind"), F.col("start"), F.col("end"), digits.alias("digits")))).alias("added"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return looked.join(added, "text_key", "left").select("doc_id", "text_key", "base", F.coalesce("added", none).alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _in_order(spans: Column) -> Column:
    """Spans by kind as reported, then by place."""
    kinds = [*PATTERNS, "id"]
    return F.concat(*[F.array_sort(_of_kind(spans, kind)) for kind in kinds])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    A column ``n_chars`` is counted anew where a text changes; all else passes through.
    """
    spans = (find_personal(docs).where(F.size("base") + F.size("added") > 0)
             .select("text_key", F.array_sort(F.concat("base", "added"), lambda a, b: a["start"] - b["start"]).alias("_spans"))
             .dropDuplicates(["text_key"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cover(held: Column, s: Column) -> Column:
        clear = F.substring("_body", held["at"] + 1, F.greatest(s["start"] - held["at"], F.lit(0)))
        mark = F.when(s["end"] > held["at"], F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(held["at"], s["end"]).alias("at"), F.concat(held["text"], clear, mark).alias("text"))

    covered = F.aggregate("_spans", start, cover, lambda held: F.concat(
        held["text"], F.substring("_body", held["at"] + 1, F.char_length("_body"))))
    changed = F.col("_spans").isNotNull()
    values = {c: F.col("row")[c] for c in docs.columns}
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.char_length(covered)).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    values["text"] = F.when(changed, covered).otherwise(values["text"])
    # Own columns travel in one struct, so none can be mistaken for a helper column.
    return (docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("_body")).withColumn("text_key", text_key())
            .join(spans, "text_key", "left").select(*[value.alias(c) for c, value in values.items()]))


def personal_report(docs: DataFrame) -> DataFrame:
    """Counts of the strict spans of each document, and all spans as text."""
    found = find_personal(docs)
    counts = [F.size(_of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(_in_order(F.concat("base", "added"))).alias("spans"))
