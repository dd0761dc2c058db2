"""Score texts for toxicity by the words and word pairs that toxic texts use more often.

An expression counts by the distinct documents it occurs in, not by its
occurrences. The toxic share of a word pair backs off to that of its second
word, a word's to that of its stem (its first letters), and a stem's to the
share of all words. Each word of a text adds its log-odds, after the word
before it where that pair is known to differ, and the sum is divided by the
text's length in words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskspark.llm.storage import stored

#: Labelled documents that the models are fitted on, at most.
TRAINING_DOCS = 20_000
#: Tasks that share the training documents.
TRAINING_TASKS = 32
#: Letters of a stem.
STEM = 4
#: Documents' worth of evidence that the next level has in an estimate.
BACKOFF_DOCS = 50
#: Log-odds by which words and stems must differ from all words, and pairs from their second word, to count.
MIN_DIFFERENCE = 1.0

_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    """Log-odds of words, stems and word pairs (by second word, then first) against all words, and the scale of the score."""
    words: dict[str, float]
    stems: dict[str, float]
    offset: float
    slope: float
    pairs: dict[str, dict[str, float]] = {}

    def difference(self, text: str | None) -> float:
        """The mean log-odds of a text's words; 0 for a text without words."""
        found = _WORD.findall((text or "").lower())
        if not found:
            return 0.0
        words, stems, pairs = self.words, self.stems, self.pairs
        total, before = 0.0, ""
        for word in found:
            if word in pairs and before in pairs[word]:
                total += pairs[word][before]
            elif word[:STEM] in stems or word in words:
                total += words.get(word, stems.get(word[:STEM], 0.0))
            before = word
        return total / len(found)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.offset + self.slope * self.difference(text), -30, 30))))


def _fit_scale(differences: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve from difference to score.

    It crosses one half where the fewest training texts fall on the wrong
    side, in the middle of the gap there, and is steeper for a lower crossing.
    """
    order = np.argsort(differences, kind="stable")
    values, marks = differences[order], toxic[order]
    wrong = np.cumsum(marks)[:-1] + (marks[::-1].cumsum()[::-1] * -1 + np.arange(len(marks), 0, -1))[1:]
    wrong = np.where(values[1:] > values[:-1], wrong, len(marks) + 1)
    best = int(np.argmin(wrong))
    middle = float(values[best:best + 2].mean())
    slope = 5 / max(abs(middle), 1e-3)
    return -slope * middle, slope


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the model on at most TRAINING_DOCS rows of ``labelled`` (text, toxic 0 or 1).

    Rows with a null text or label are left out. With one class only, every
    text gets that class's share as its score.
    """
    sample = stored(
        labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select(F.col("text"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("text"), "toxic").limit(TRAINING_DOCS).repartition(TRAINING_TASKS)
        .withColumn("found", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))), "toxicity-sample")
    n, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not n or n_toxic in (0, n):
        return ToxicityModel({}, {}, 20.0 if n_toxic else -20.0, 0.0)
    words = (sample.select("toxic", F.explode(F.array_distinct("found")).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
             .withColumn("stem", F.substring("word", 1, STEM)))
    share = words.agg(F.sum("toxic") / F.sum("docs")).first()[0]
    rate = lambda toxic, docs, prior: (toxic + BACKOFF_DOCS * prior) / (docs + BACKOFF_DOCS)
    difference = lambda p: F.ln(p / (1 - p)) - F.lit(float(np.log(share / (1 - share))))
    gated = lambda value: F.when(F.abs(value) >= MIN_DIFFERENCE, value).otherwise(0.0)
    stems = (words.groupBy("stem").agg(F.sum("toxic").alias("stem_toxic"), F.sum("docs").alias("stem_docs"))
             .withColumn("stem_rate", rate(F.col("stem_toxic"), F.col("stem_docs"), F.lit(share)))
             .withColumn("stem_value", gated(difference(F.col("stem_rate")))))
    rated = (words.join(stems, "stem").withColumn("word_rate", rate(F.col("toxic"), F.col("docs"), F.col("stem_rate")))
             .withColumn("value", gated(difference(F.col("word_rate")))))
    known = (rated.where("value <> 0 OR stem_value <> 0").select("word", "value", "stem", "stem_value").collect())
    following = F.transform(F.slice("found", 2, F.greatest(F.size("found"), F.lit(1))), lambda word, i: F.concat(F.get("found", i), F.lit(" "), word))
    pairs: dict[str, dict[str, float]] = {}
    for r in (sample.select("toxic", F.explode(F.array_distinct(following)).alias("pair")).groupBy("pair").agg(F.sum("toxic").alias("pair_toxic"), F.count("*").alias("pair_docs"))
              .withColumns({"before": F.substring_index("pair", " ", 1), "word": F.substring_index("pair", " ", -1)})
              .join(rated.select("word", "word_rate"), "word")
              .withColumn("pair_value", difference(rate(F.col("pair_toxic"), F.col("pair_docs"), F.col("word_rate"))))
              .where(F.abs(F.col("pair_value") - difference(F.col("word_rate"))) >= MIN_DIFFERENCE).select("word", "before", "pair_value").collect()):
        pairs.setdefault(r.word, {})[r.before] = r.pair_value
    model = ToxicityModel({r.word: r.value for r in known}, {r.stem: r.stem_value for r in known if r.stem_value}, 0.0, 0.0, pairs)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([model.difference(t.as_py()) for t in batch.column(0)], pa.float64()), batch.column(1)],
                                             names=["difference", "toxic"])

    fitted = np.array(sample.select("text", "toxic").mapInArrow(differences, "difference double, toxic int").collect(), dtype=float)
    return model._replace(**dict(zip(("offset", "slope"), _fit_scale(fitted[:, 0], fitted[:, 1]))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher for toxic) of every row; a null or empty text scores like one without marked words."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
