"""Each corpus operator against a plain version of what it computes."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from riskspark.llm import queries, text_encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_urls(spark, folder):
    rules = {h + p: (h, p, v) for h, p, v in queries.URL_RULES}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    found = by_id(queries.filter_urls(spark, folder))
    assert found.keys() == pages.keys()
    for page, url in pages.items():
        rest = (url or "").partition("://")[2]
        host = lower(re.match("[^/?#]*", rest)[0])
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [r for r, (h, p, _) in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        assert tuple(found[page]) == (page, host, path, rule, rules[rule][2] if rule else "allow")


def test_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in queries.pack_sequences(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    total = 0
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        total += len(ids)
        own = sorted(pieces[doc])
        assert [p for p, *_ in own] == list(range(-(-len(ids) // 1024)))
        at = 0
        for piece, start, length, crc in own:
            assert start == at and (piece == 0 or length == 1024) and crc == zlib.crc32(ids[at:at + length].tobytes())
            at += length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.03 * total / 1024 + 1


def test_quality_counts(spark, folder, texts):
    found = by_id(queries.judge_quality(spark, folder))
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        r = found[doc]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_near_copies(spark, folder, texts):
    def fingerprint(text):
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {d: fingerprint(t) for d, t in texts.items()}
    distinct = np.array(sorted(set(prints.values())), dtype=np.uint64)
    group = {int(p): int(p) for p in distinct}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for p in distinct:
        for q in distinct[np.bitwise_count(distinct ^ p) <= 2]:
            group[root(int(p))] = root(int(q))
    least = {}
    for d in sorted(prints):
        least.setdefault(root(prints[d]), d)
    found = by_id(queries.group_near_copies(spark, folder))
    assert {d: tuple(r)[1:] for d, r in found.items()} == {d: (f"{p:016x}", least[root(p)]) for d, p in prints.items()}


def test_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = by_id(queries.write_tokens(spark, folder)), 0
    assert found.keys() == texts.keys()
    for doc in sorted(texts):
        ids = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert tuple(found[doc]) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_contamination(spark, folder, texts):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = split.findall(lower(r.text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(r.item_id))
    found = by_id(queries.find_contamination(spark, folder))
    assert found.keys() == texts.keys() and any(r.contaminated for r in found.values())
    for doc, text in texts.items():
        words, hit, items = split.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                own = windows.get(tuple(words[i:i + size]))
                if own:
                    hit |= set(range(i, i + size))
                    items |= own
        assert tuple(found[doc])[:6] == (doc, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
        assert found[doc].n_near_items >= len(items)


def test_repeats(spark, folder, texts):
    first = {}
    data = {d: (t or "").encode() for d, t in texts.items()}
    for doc in sorted(data):
        for i in range(len(data[doc]) - 49):
            first.setdefault(data[doc][i:i + 50], doc)
    found = by_id(queries.remove_repeats(spark, folder))
    assert found.keys() == texts.keys()
    for doc, text in data.items():
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = 1
        kept = np.frombuffer(text, dtype=np.uint8)[gone[:-1] == 0].tobytes()
        assert tuple(found[doc]) == (doc, len(text), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()), hashlib.sha256(kept).hexdigest())


def test_languages_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in queries.identify_languages(spark, folder).collect() if r.held_out]
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in held)
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in held]) > 0.95


def test_toxicity_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").collect()}
    held = [r for r in queries.score_toxicity(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.predicted == (r.score >= 0.5) for r in held)
    assert np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.97
    assert np.mean([r.predicted for r in held if toxic[r.doc_id]]) > 0.85


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_like_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, words, draw = Tokenizer.from_file(path), text_encoder.TextEncoder(path), random.Random(1)
    whole.encode_special_tokens = True
    parts = ["é", "É", "ß", "a", "Zb", "\n", " ", " ", ".", ",", "'s", "µ", "ª", "7", "\t", "\r", "İ", "e\u0301", "中", "<|endoftext|>", "\xa0", "÷"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(5000)] + [" a" + "\nb" * 5000]
    for text in texts:
        assert np.frombuffer(words.encode(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:50]
