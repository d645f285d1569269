"""The corpus pipeline over the tables with nulls and repeated rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from msgstats.llm.shared import stored
from msgstats.llm.tokens import tokenizer_path


def test_stages_keep_columns_and_lose_only_what_they_should(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(odd_tables)), name.replace(" ", "-"))
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True)
    assert left[-1] > 0.6 * left[0]
    assert docs.where("text is null").count() == 0
    sequences = stored(corpus_pipeline.training_sequences(spark, docs, str(odd_tables)), "sequences")
    placed = sequences.select("sequence_id", F.inline("pieces"))
    sizes = placed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert all(r[1] <= corpus_pipeline.SEQUENCE_TOKENS for r in sizes)
    assert placed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert placed.agg({"length": "sum"}).first()[0] > 0.98 * (len(sizes) - 1) * corpus_pipeline.SEQUENCE_TOKENS
    with open(tokenizer_path()) as file:
        tokenizer = Tokenizer.from_str(file.read())
    texts = Counter(r["text"] for r in docs.select("text").collect())
    found, parts = Counter(), defaultdict(list)
    for r in sequences.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        for p in r["pieces"]:
            own = ids[p["offset"] : p["offset"] + p["length"]]
            if p["start"] == 0 and own[-1] == corpus_pipeline.END_ID:
                found[tuple(own)] += 1
            else:
                parts[p["doc_id"]].append(p["start"])
    whole = Counter()
    for text, n in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, corpus_pipeline.END_ID]
        if len(ids) <= corpus_pipeline.SEQUENCE_TOKENS:
            whole[tuple(ids)] += n
    assert found == whole  # every document can be read from the sequences
    assert all(0 in starts for starts in parts.values())
