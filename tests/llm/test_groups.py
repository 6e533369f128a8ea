"""Copies, near copies and repeated lines against brute force."""

import hashlib
import random
import re

import pytest
import xxhash
from cases import documents, odd_texts, prose
from pyspark.sql import functions as F

from clickfold.llm import copies
from clickfold.llm.fingerprints import SHARD_LIMIT, fingerprint_groups, fingerprint_links
from clickfold.llm.lines import remove_lines, repeated_lines
from clickfold.operators import hot_keys
from clickfold.operators.components import component_roots

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def find_roots(links, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {n: top(n) for n in nodes}


def test_components_of_random_links(spark):
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(220)] + [(400 + i, 401 + i) for i in range(50)]
    found = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert found == find_roots(real, {n for pair in real for n in pair})


def brute_fingerprint(text):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("task_rows", [hot_keys.TASK_ROWS, 5])
def test_fingerprint_groups(spark, monkeypatch, task_rows):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", task_rows)  # few rows are enough to make a fingerprint hot
    texts = odd_texts() + [prose(i) for i in range(30)] + [prose(i) + " extra" for i in range(0, 30, 2)] + [prose(3, 400) + f" {i}" for i in range(40)]
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = find_roots(links, prints)
    rows = fingerprint_groups(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and len(set(roots.values())) < len(texts) - 20
    for r in rows:
        assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}" and r["component_id"] == roots[r["doc_id"]]
    assert fingerprint_groups(documents(spark, [])).count() == 0


def test_crowded_shards_are_split(spark, monkeypatch):
    rng = random.Random(4)
    seeds = [rng.getrandbits(63) for _ in range(6)]
    points = {s ^ (1 << rng.randint(0, 62)) ^ (1 << rng.randint(0, 62)) ^ (1 << rng.randint(0, 62)) ^ (1 << rng.randint(0, 62)) for s in seeds for _ in range(60)}
    expected = find_roots([(a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= 3], points)
    frame = spark.createDataFrame([(p,) for p in points], "fp long")
    for limit in (SHARD_LIMIT, 10):
        monkeypatch.setattr("clickfold.llm.fingerprints.SHARD_LIMIT", limit)
        links = [(r["a"], r["b"]) for r in fingerprint_links(frame).collect()]
        assert find_roots(links, points) == expected


def check_copies(spark, texts, **options):
    rows = {r["doc_id"]: r for r in copies.find_copies(documents(spark, texts), **options).collect()}
    plain = [SPACE.sub("", t or "") for t in texts]
    for i, p in enumerate(plain):
        group = [j for j, q in enumerate(plain) if q == p]
        stays = min(group, key=lambda j: (-len(texts[j] or ""), j))
        got = rows[i]
        assert (got["keep_id"], got["group_size"], got["kept"]) == (stays, len(group), i == stays)
        assert got["text_sha256"] == hashlib.sha256(p.encode()).hexdigest()


def test_copies(spark):
    texts = odd_texts() + [prose(1), prose(1).replace(" ", "\n "), prose(1)[:-1], prose(2, 3000), prose(2, 3000) + "x"]
    check_copies(spark, texts)
    check_copies(spark, texts, block_chars=7)
    check_copies(spark, texts, block_chars=50, name=lambda *c: F.pmod(F.xxhash64(*c), F.lit(3)))  # names that collide
    assert copies.copy_groups(documents(spark, [])).count() == 0


def test_drop_copies_keeps_one_of_repeated_rows(spark):
    docs = documents(spark, ["one text", "one  text", "other", None])
    kept = copies.drop_copies(docs.union(docs.where("doc_id = 2")))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3] and kept.columns == docs.columns


def edit_distance_at_most_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines(spark):
    rng = random.Random(6)
    stock = [prose(i, 8) for i in range(12)] + ["ab" * 15, "short"]
    edits = []
    for _ in range(150):
        line = rng.choice(stock)
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randint(0, len(line))
            line = rng.choice([line[:at] + "q" + line[at:], line[:at] + line[at + 1:], line[:at] + "z" + line[at + 1:]])
        edits.append(line)
    texts = [None, "", "\n"] + ["\n".join(edits[i:i + 5]) for i in range(0, 150, 5)] + ["Read more\n \n\nMenu", "Menu\n \n\nRead more\nRead mode"]
    lines = [(i, j, x) for i, t in enumerate(texts) if t is not None for j, x in enumerate(t.split("\n")) if x.strip()]
    expected = {(i, j) for n, (i, j, x) in enumerate(lines) if any(
        x == y or min(len(x), len(y)) >= 20 and edit_distance_at_most_one(x, y) for _, _, y in lines[:n])}
    assert any(len(x) < 20 and (i, j) in expected for i, j, x in lines)
    docs = documents(spark, texts)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    clashing = docs.withColumn("removed_lines", F.col("doc_id") + 1)
    cleaned = remove_lines(clashing)
    assert cleaned.columns == clashing.columns
    rows = cleaned.collect()
    assert all(r["removed_lines"] == r["doc_id"] + 1 for r in rows)
    kept = {r["doc_id"]: r["text"] for r in rows}
    assert kept[0] is None and len(kept) == len(texts)
    for i, t in enumerate(texts[1:], 1):
        assert kept[i] == "\n".join(x for j, x in enumerate(t.split("\n")) if (i, j) not in expected)


def test_lines_with_equal_hashes_and_very_common_lines(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 20)  # few rows are enough to make a line hot
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.length(F.concat_ws("", *columns)).cast("long"))  # forces collisions
    texts = ["Subscribe"] * 60 + ["Continue", "Directly", "Continue", "Elements"]
    found = {r["doc_id"] for r in repeated_lines(documents(spark, texts)).collect()}
    assert found == set(range(1, 60)) | {62}
