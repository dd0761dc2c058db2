"""Balanced packing and token alignment against plain versions."""

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskspark.llm import alignment, balanced_packing, queries, text_encoder


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_balanced_sequences(spark, folder):
    """Every id lies in one piece, and no sequence needs padding."""
    rows = queries.balance_sequences(spark, folder).collect()
    whole = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    whole.encode_special_tokens = True
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    copies = Counter(t.doc_id for t in texts)
    for doc_id, text in texts:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        if copies[doc_id] > 1:
            continue
        at = 0
        for r in sorted(docs[doc_id], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 4096 or at < 4096 and at & (at - 1) == 0


def test_costs_are_balanced():
    draw = random.Random(3)
    pieces = balanced_packing.balance([draw.randint(1, 900) for _ in range(4000)], 4096)
    costs = defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        costs[sequence] += balanced_packing.piece_cost(length)
    full = [cost for cost in costs.values() if cost > 4096]
    assert max(full) < 1.02 * min(full)


def test_cheapest_sequence_with_room():
    """Against a plain search, with costs and room changing."""
    draw, sizes = random.Random(5), [64] * 20 + [32, 8, 1]
    open_sequences, plain = balanced_packing.OpenSequences(sizes), {i: (0.0, i, size) for i, size in enumerate(sizes)}
    for _ in range(500):
        length = draw.randint(1, 64)
        expected = min((s for s in plain.values() if s[2] >= length), default=None)
        found = open_sequences.cheapest(length)
        assert found == expected
        if found:
            open_sequences.fill(found, length)
            plain[found[1]] = (found[0] + balanced_packing.piece_cost(length), found[1], found[2] - length)


def test_awkward_documents_are_packed_and_aligned(spark, awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        packed = balanced_packing.pack_by_cost(docs, vocabulary("word_bpe_49k.json"), 2, 64).collect()
        assert sum(r.start == 0 for r in packed) == docs.count() and all(len(r.ids) == 4 * r.length for r in packed)
        found, pairs = alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
        assert found.count() == docs.count() and (pairs.count() > 0) == (docs.count() > 0)


def plain_groups(ends_a, ends_b):
    both = sorted(set(ends_a) & set(ends_b))
    return [sum(e <= cut for e in ends_a) for cut in both], [sum(e <= cut for e in ends_b) for cut in both]


def test_group_ends_against_common_offsets():
    draw = random.Random(7)
    for _ in range(3000):
        n, share = draw.randint(1, 60), draw.choice([0.2, 0.6, 0.97])
        common = [i for i in range(1, n) if draw.random() < 0.8]
        ends_a, ends_b = ([*(i for i in common if draw.random() < share), n] for _ in range(2))
        found = alignment.group_ends(np.array(ends_a), np.array(ends_b))
        assert tuple(f.tolist() for f in found) == plain_groups(ends_a, ends_b)


def test_alignment_against_plain_links(spark, folder, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 5000)
    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    letters, links, expected = text_encoder.byte_letters(), [], []
    docs_with = Counter()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    for doc_id, text in texts:
        whole, own = (" " + text).encode() if text else b"", []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            links.append([])
            expected.append([doc_id, 0, 0, 0, 0, ""])
            continue
        ends_a, ends_b = (np.cumsum([len(t) for t in tokens]).tolist() for tokens in (bytes_a, bytes_b))
        cuts, groups, i, j = set(ends_a) & set(ends_b), [], 0, 0
        for cut in sorted(cuts):
            group_a, group_b = [], []
            while i < len(ends_a) and ends_a[i] <= cut:
                group_a.append(ids_a[i])
                i += 1
            while j < len(ends_b) and ends_b[j] <= cut:
                group_b.append(ids_b[j])
                j += 1
            groups.append(f"{','.join(map(str, group_a))}|{','.join(map(str, group_b))}")
            own += [(x, y) for x in group_a for y in group_b]
        docs_with.update(set(own))
        links.append(own)
        expected.append([doc_id, len(ids_a), len(ids_b), len(groups), len(own), sha256(";".join(groups).encode()).hexdigest()])
    most = defaultdict(int)
    for (x, _), n in docs_with.items():
        most[x] = max(most[x], n)
    rows = [(*e[:5], sum(docs_with[p] == most[p[0]] for p in own), sum(docs_with[p] for p in own), e[5]) for e, own in zip(expected, links)]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted((tuple(r) for r in queries.align_tokenizers(spark, folder).collect()), key=key) == sorted(rows, key=key)


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, 9, 40), draw.integers(0, 9, 50)
    stops = np.array([3, 30, 40]), np.array([5, 45, 50])
    plain = alignment.linked_pairs(a, b, *stops, 10)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 20)
    for found, expected in zip(alignment.linked_pairs(a, b, *stops, 10), plain):
        assert found.tolist() == expected.tolist()
