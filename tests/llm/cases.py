"""Small made-up documents for the corpus tests, with nulls, ties, repeats and odd texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    rows = [(first + i, t, "en", "made-up", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    return [None, "", " ", "\n\n", "x", "a b", "\U0001F600 ünïcödé 　 x", "word " * 3000, "a" * 20000, "no end<|endoftext|>",
            "tab\tand\x0bfeed\x0c", "same text here", "same text here", "Same  text\nhere"]


def prose(seed, words=200):
    rng = random.Random(seed)
    stock = ["the", "of", "and", "river", "stone", "walks", "green", "house", "night", "slow", "letter", "seven", "to", "a"]
    return " ".join(rng.choice(stock) + ("." if rng.random() < 0.1 else "") for _ in range(words))


ENGLISH = "the of and to in a is that it for on are as with was by this be at or from have not".split()


def natural(seed, words=200):
    """Text whose common words are as frequent as in real English; the others are made up."""
    rng = random.Random(seed)
    shares = [0.06 / rank for rank in range(1, len(ENGLISH) + 1)]
    other = ["".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(3, 9))) for _ in range(400)]
    picked = rng.choices([*ENGLISH, None], [*shares, 1 - sum(shares)], k=words)
    return " ".join((w or rng.choice(other)).capitalize() if i % 12 == 0 else (w or rng.choice(other)) + ("." if i % 12 == 11 else "")
                    for i, w in enumerate(picked))
