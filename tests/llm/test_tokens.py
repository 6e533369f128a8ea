"""Encoding, decoding and packing against the tokenizer library."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from cases import documents, odd_texts, prose
from tokenizers import Tokenizer

from clickfold.llm.packing import balance_steps, pack_documents, piece_digests
from clickfold.llm.tokens import MergeAutomaton, decode_tokens, encode_texts, read_vocabulary, round_trip


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


def test_automaton_accepts_what_merging_gives(library, vocabulary_path):
    automaton = MergeAutomaton(read_vocabulary(vocabulary_path))
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choices("abcdehinorst  .\n'é日!1", k=rng.randint(0, 40)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text).tolist() == ids
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns_round_trip(spark, library, vocabulary_path):
    texts = odd_texts() + [prose(1)]
    docs = documents(spark, texts).withColumnRenamed("source", "token_ids_of")
    back = decode_tokens(encode_texts(docs, vocabulary_path), vocabulary_path).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in back] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["decoded"] for r in back] == [t or "" for t in texts]
    assert round_trip(spark, docs.limit(0), vocabulary_path).count() == 0


def test_packing_places_every_token_once(spark, library, vocabulary_path):
    texts = odd_texts() + [prose(i, 40 * i) for i in range(60)]
    docs = documents(spark, texts).repartition(3)
    pieces = pack_documents(docs, vocabulary_path).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p["doc_id"]].append((p["start"], np.frombuffer(p["tokens"], "<u4").tolist(), p["doc_tokens"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["context"]))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        joined = []
        for start, part, total in sorted(whole[i]):
            assert start == len(joined) and total == len(ids)
            joined += part
        assert joined == ids
    for held in sequences.values():
        end = 0
        for offset, length, context in sorted(held):
            assert offset == end
            end += length
        assert end == context <= 2048 and context & (context - 1) == 0
    digests = piece_digests(docs, vocabulary_path).where("doc_id = 20 and start = 0").first()
    assert digests["ids_crc32"] == zlib.crc32(np.array(sorted(whole[20])[0][1][:digests["length"]], "<u4").tobytes())


def test_steps_hold_equal_tokens_over_all_partitions(spark, vocabulary_path):
    docs = documents(spark, [prose(i, 20 + 37 * i % 900) for i in range(300)]).repartition(7)
    pieces = balance_steps(pack_documents(docs, vocabulary_path, contexts=(512, 256)), step_tokens=4096)
    steps = defaultdict(dict)
    for p in pieces.select("sequence_id", "context", "step_id").collect():
        steps[p["step_id"]][p["sequence_id"]] = p["context"]
    partly = [next(iter(s.values())) for s in steps.values() if sum(s.values()) < 4096]
    assert all(len(set(s.values())) == 1 and sum(s.values()) <= 4096 for s in steps.values())
    assert len(partly) == len(set(partly)) and len(steps) > 2 * len(partly)
    assert piece_digests(docs.limit(0), vocabulary_path).count() == 0
