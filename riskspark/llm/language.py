"""Tell the language of a text by how well it compresses beside each language's words.

Each language has a zstandard dictionary of plain sample text. A text is
compressed with every dictionary, in short blocks so that long texts keep
using the dictionary and not their own past. The language with the smallest
result wins; if the runner-up is close, the decision is marked as uncertain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Different sample texts per language that dictionaries are made from.
SAMPLE_DOCS = 200
#: Passages taken from each, spread evenly over all of its words, and characters in a passage.
PASSAGES, PASSAGE_CHARS = 4, 500
#: Bytes of a dictionary and of the blocks that texts are compressed in.
DICTIONARY_BYTES, BLOCK_BYTES = 110_000, 2_048
LEVEL = 6
#: A decision is certain if the runner-up needs at least this many more bytes for each byte of text.
MIN_MARGIN = 0.005

_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and marks."""
    return _OTHER.sub(" ", text.lower()).encode("utf-8", "replace")


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from at most SAMPLE_DOCS texts of each.

    Rows with a null ``lang`` or a text without letters are left out, and copies
    count once. The sample follows a hash of the text, so it is the same in each run.
    """
    known = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", F.xxhash64("text").alias("order"), "text"))
    first = Window.partitionBy("lang").orderBy("order")
    drawn = known.select("lang", "order").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_DOCS).drop("n")
    texts = known.join(F.broadcast(drawn), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))
    words = texts.select("lang", "order", F.regexp_replace("text", r"[^\p{L}\p{M}]+", " ").alias("words"))
    between = F.greatest(F.lit(PASSAGE_CHARS), F.floor((F.length("words") - PASSAGE_CHARS) / (PASSAGES - 1))).cast("int")
    passages = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring("words", i * between + 1, F.lit(PASSAGE_CHARS))), "")
    joined: dict[str, list[bytes]] = {}
    for row in words.select("lang", "order", passages.alias("text")).orderBy("lang", "order").collect():
        joined.setdefault(row.lang, []).append(letters(row.text))
    return {lang: b" ".join(texts)[:DICTIONARY_BYTES] for lang, texts in joined.items()}


class LanguageSizes:
    """Compressed sizes of texts under every language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self._compress = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(dictionaries[lang]), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
                write_checksum=0, write_content_size=0, write_dict_id=0)
            content.precompute_compress(compression_params=settings)
            self._compress.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)

    def judge(self, text: str) -> tuple[str, float, bool]:
        """The language, a confidence from 0 to 1 and whether the decision is certain."""
        data = letters(text)
        sizes = np.array([sum(len(f(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES)) for f in self._compress])
        best = int(np.argmin(sizes))
        ratio = np.exp2(-np.minimum(sizes - sizes[best], 64.0))
        margin = np.delete(sizes, best).min() - sizes[best] if len(sizes) > 1 else len(data)
        return self.languages[best], float(1 / ratio.sum()), bool(margin >= MIN_MARGIN * len(data) and margin > 0)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and certain for every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned. Of equal sizes, the first name wins.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(dictionaries) if dictionaries else None
        for batch in batches:
            found = [sizes.judge(text.as_py()) if ok and sizes else ("und", 0.0, False)
                     for text, ok in zip(batch.column(1), batch.column(2).to_pylist())]
            langs, scores, certain = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(certain, pa.bool_())], names=["doc_id", "lang_pred", "score", "certain"])

    return docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")).mapInArrow(
        judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, certain boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold number for each id: the CRC-32 of its text form, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
