"""The whole pipeline on a small corpus and on the odd one."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialstar.llm.tables import stored


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_acts_on_what_is_left(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 3
    packed = stored(corpus_pipeline.pack_sequences(spark, docs, root), "stage")
    assert packed.where("piece = 0").count() == counts[4]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept, pieces = {r.doc_id: r.text for r in docs.collect()}, {}
    for r in packed.orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).extend(r.ids)
    assert pieces.keys() == kept.keys()
    for i, ids in pieces.items():
        assert ids.pop() == 1
        assert tokenizer.decode(ids) == tokenizer.decode(tokenizer.encode(kept[i] or "", add_special_tokens=False).ids)
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count()
    assert full == 0
