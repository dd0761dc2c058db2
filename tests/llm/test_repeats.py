"""Repeated passages around frequent anchors, and columns of the input that share names with helper columns."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskspark.llm import near_copies, packing, quality, repeats, url_rules


def kept_bytes(texts):
    """What the operator's steps leave of each text, with all texts in one block."""
    block = pd.DataFrame({"block": 0, "doc_id": range(len(texts)), "order": range(len(texts)), "text": texts})
    repeated = repeats._repeated_hashes(repeats._anchor_hashes(1)(block))
    marks = repeats._marks(repeats._segments(1)(block, repeated))
    return repeats._cut(block, marks)["kept"].tolist()


def plainly_kept(texts):
    first, left = {}, []
    for text in texts:
        own, gone = [text[i:i + 50] for i in range(len(text) - 49)], set()
        for i, string in enumerate(own):
            if string in first:
                gone.update(range(i, i + 50))
        first |= dict.fromkeys(own)
        left.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return left


@pytest.mark.parametrize("limit", [100, 1_000, 1_000_000])
def test_frequent_anchors_are_split_without_loss(monkeypatch, limit):
    """Invented texts: passages that many documents share, cut at any place and in ever new surroundings."""
    monkeypatch.setattr(repeats, "ARRAY_BYTES", limit)
    draw = random.Random(5)
    letters = lambda n: bytes(draw.choice(b"abcdefgh ") for _ in range(n))
    passages = [letters(90), letters(55), b"ab" * 60, letters(20) * 4]
    texts = []
    for _ in range(150):
        passage = draw.choice(passages)
        start = draw.randrange(0, 30)
        texts.append(letters(draw.randrange(0, 60)) + passage[start:start + draw.randrange(45, 90)] + letters(draw.randrange(0, 60)))
    assert kept_bytes(texts) == plainly_kept(texts)


def test_any_extra_column_is_kept(spark, odd_docs):
    names = ["best", "removed_lines", "judged_id", "judged_text", "kept_id", "cut_text", "cut_id", "piece_key", "group", "Kept_ID_"]
    docs = odd_docs.withColumns({name: F.lit(7) for name in names})
    pages = docs.select("*", F.lit("http://www.Example.com/en/a").alias("url"))
    rules = spark.createDataFrame([("example.com", "/en/", "block")], "host string, path string, verdict string")
    pieces = docs.withColumn("length", F.lit(3))
    results = [url_rules.judge_urls(pages, rules), quality.keep_good_documents(docs), near_copies.drop_near_copies(docs, 3, 2),
               repeats.cut_texts(docs), packing.pack(pieces, 8)]
    for result in results:
        rows = result.select(*names).distinct().collect()
        assert [tuple(r) for r in rows] in ([], [(7,) * len(names)])
    assert results[0].where("verdict = 'block'").count() == docs.count() == results[4].count()
    assert results[1].columns == results[2].columns == results[3].columns == docs.columns
