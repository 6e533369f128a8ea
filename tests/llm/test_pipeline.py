"""The whole corpus pipeline over a small made-up table. Its personal data is invented."""

from collections import defaultdict

import numpy as np
from cases import documents, natural
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, tmp_path, vocabulary_path):
    good = [natural(i, 400) for i in range(8)]
    texts = [None, "", "too short", *good, good[0].replace(" ", "  "), good[1], good[2] + " end", good[3] + " write to jo@mail.example now",
             "spam spam spam " * 100]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    whole = defaultdict(list)
    for p in corpus_pipeline.run(spark, str(tmp_path)).collect():
        whole[p["doc_id"]].append((p["start"], np.frombuffer(p["tokens"], "<u4")))
    library = Tokenizer.from_file(vocabulary_path)
    kept = {i: library.decode(np.concatenate([ids for _, ids in sorted(parts, key=lambda s: s[0])]).tolist()[:-1]) for i, parts in whole.items()}
    # Of the copies the longer text stays; near copies leave the smaller id.
    assert set(kept) <= {*range(4, 11), 11, 14} and {4, 5, 7, 8, 9, 10, 11} <= set(kept)
    assert all(kept[i] == texts[i] for i in kept if i != 14) and "@" not in kept.get(14, "")


def test_pipeline_of_an_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
