"""Repeated byte strings against brute force."""

import random
from collections import Counter

from cases import documents, odd_texts, prose

from clickfold.llm.repeats import cut_repeats, repeat_report


def brute(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)


def test_cut_repeats(spark):
    rng = random.Random(8)
    texts = [t and t[:3000] for t in odd_texts()]
    passages = [prose(i, 90) for i in range(4)]
    for i in range(50):
        parts = [prose(100 + i, rng.randint(1, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            low = rng.randint(0, 120)
            parts += [passage[low:low + rng.randint(380, 460)], "".join(rng.choices("xyzé ", k=rng.randint(0, 30)))]
        texts.append("".join(parts))
    texts += [texts[20], texts[21][:-5] + "!" + texts[21][-5:], "ab" * 700, "abc" * 500]
    for window in (400, 60):
        found = {r["doc_id"]: tuple(r)[1:] for r in cut_repeats(documents(spark, texts), window).collect()}
        for i, expected in enumerate(brute(texts, window)):
            assert (*found[i][:3], bytes(found[i][3])) == expected, (window, i)
    assert repeat_report(documents(spark, [])).count() == 0
