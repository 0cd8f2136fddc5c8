"""The five stages in a row, on documents made up for the test."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import frames
from tests.llm import brute


def near_copy(text):
    """The text with one word changed such that few fingerprint bits differ."""
    rng, words = random.Random(1), text.split()
    while True:
        changed = list(words)
        changed[rng.randrange(len(words))] = "changed"
        if (brute.fingerprint(" ".join(changed)) ^ brute.fingerprint(text)).bit_count() <= 4:
            return " ".join(changed)


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch):
    good = [brute.prose(i, 150) for i in range(120)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:40]]
    texts = good + bad + [good[3].replace(" ", "\n"), good[3], near_copy(good[5])]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, 160, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept, current = {}, docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        current = frames.store(stage(spark, current, scratch), "stage")
        assert current.columns == docs.columns
        kept[name] = {r["doc_id"] for r in current.select("doc_id").distinct().collect()}
    assert not kept["quality classifier"] & set(range(120, 160)) and len(kept["quality classifier"]) >= 120
    assert kept["exact dedup"] == kept["quality classifier"] - {160, 161}
    assert kept["near dedup"] == kept["exact dedup"] - {162}
    assert kept["source mix"] <= kept["near dedup"]
    mixed = [r["text"] for r in current.collect()]
    pieces = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(frames.tokenizer_file("word_bpe_49k.json"))
    ids = [[*e.ids, 2] for e in tokenizer.encode_batch(mixed, add_special_tokens=False)]
    assert sum(r["length"] for r in pieces) == sum(map(len, ids))
    whole = sorted(r["ids_crc32"] for r in pieces if r["length"] == r["doc_tokens"])
    every = [zlib.crc32(np.array(x, "<u4")) for x in ids]
    assert whole and set(whole) <= set(every)
