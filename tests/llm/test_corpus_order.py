import json

from pyspark.sql import functions as F

import corpus_pipeline
from docfacts.llm.mixing import mixed_order


def test_sequences_follow_the_mixture(spark, tmp_path, monkeypatch):
    # A tokenizer and documents made up for the test: every word is one id.
    words = {"[UNK]": 0, "[END]": 1, "word": 2}
    (tmp_path / "word_bpe_49k.json").write_text(json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Whitespace"}, "post_processor": None, "decoder": None,
        "model": {"type": "WordLevel", "vocab": words, "unk_token": "[UNK]"}}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', 200 + cast(id % 7 as int) * 300)").alias("text"),
        F.when(F.col("id") % 2 == 0, "web").otherwise("books").alias("source")).repartition(3, "doc_id")
    slots = mixed_order(docs).select("doc_id", "slot")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").join(slots, "doc_id").orderBy(
        "sequence_id").select("slot").collect()
    latest = behind = 0
    for row in rows:
        latest = max(latest, row.slot)
        behind = max(behind, latest - row.slot)
    assert latest > 100
    # Both sources last to the end, so a slot is a block; what one packing leaves over goes into the next.
    assert behind <= 2 * corpus_pipeline.IDS_IN_ORDER * len("word ") // (1 << 16)
