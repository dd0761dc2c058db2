"""Every corpus operator on nulls, empty and repeated rows, clashing columns and empty tables."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskspark.llm import contamination, language, masked_model, near_copies, packing, quality, queries, repeats, suffix_array, token_files, toxicity, url_rules
from riskspark.session import new_folder


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("a", "in several documents so that it repeats across them all"), ("b", "one"), (None, "two"), ("c", None), ("d", "--")], "item_id string, text string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing(awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        pieces = packing.cut_documents(docs, vocabulary("byte_bpe_50k.json"), 2, 64)
        packed = packing.pack(pieces, 64).collect()
        assert sum(r.piece == 0 for r in packed) == docs.count()
        for r in packed:
            assert 0 < r.length <= 64 and r.offset + r.length <= 64 and len(r.ids) == 4 * r.length


def test_best_fit_prefers_the_tightest_sequence():
    sequences, offsets = packing.best_fit_decreasing(np.array([6, 7, 3, 4, 10, 1]), 10)
    assert sequences[1] == sequences[2] and sequences[0] == sequences[3] and offsets[2] == 7 and offsets[3] == 6
    assert len(set(sequences.tolist())) == 4


def test_token_files(spark, awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        path = new_folder(spark, "tokens")
        rows = token_files.read_token_files(spark, path, token_files.write_token_files(docs, path, vocabulary("word_bpe_49k.json"), 2)).collect()
        assert len(rows) == docs.count() and sum(r.doc_id is None for r in rows) == docs.where("doc_id IS NULL").count()
        assert sorted(r.start for r in rows) == np.cumsum([0, *(r.n_tokens for r in sorted(rows, key=lambda r: r.start))])[:len(rows)].tolist()


def test_quality(awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        assert quality.judge_documents(docs).count() == docs.select("doc_id", "text").distinct().count()
        assert quality.keep_good_documents(docs).columns == docs.columns


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "this notice stands on every page of the site and says nothing at all about what the page holds"
    own = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    rows = [(i, f"{own(i, 60)}\n{notice}", "site") for i in range(40)]
    rows += [(100 + i, f"{notice}\n{own(100 + i, 3)}\n" + "\n".join([notice + " again"] * 3), "site") for i in range(30)]
    rows += [(200 + i, f"{own('c', 70)}\n{own('d', 70)}", "site") for i in range(40)]  # copies of one good document
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(docs).collect()}
    assert set(kept) == {*range(40), *range(200, 240)}
    assert kept[0] == own(0, 60) and kept[200] == rows[70][1]


def test_documents_of_one_template_are_no_copies(spark):
    """Documents that hold little but a template of several lines go; slightly changed copies of one good document stay."""
    own = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    template = "\n".join(own(f"t{k}", 20) for k in range(5))
    rows = [(i, f"{template}\n{own(i, 6)}", "site") for i in range(100)]
    good = [own(f"g{k}", 30).split() for k in range(6)]
    for i in range(100):
        changed = [list(line) for line in good]
        changed[i % 6][i % 30] = f"changed{i}"
        rows.append((100 + i, "\n".join(map(" ".join, changed)), "site"))
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert set(kept) == set(range(100, 200)) and kept[100] == rows[100][1]


def test_documents_of_boilerplate_alone_go(spark):
    """Documents that draw all their lines from one stock go; exact copies of one good document stay."""
    draw, own = np.random.default_rng(4), lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    stock = [own(f"s{k}", 12) for k in range(40)]
    rows = [(i, "\n".join(stock[k] for k in draw.permutation(40)[:8]), "site") for i in range(200)]
    rows += [(200 + i, "\n".join(own(f"g{k}", 20) for k in range(6)), "site") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert {r.doc_id for r in quality.judge_documents(docs).where("kept").collect()} == set(range(200, 250))


def test_boilerplate_goes_from_large_sources_too(spark):
    own = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    notice = "this notice stands on some pages of a large site"
    rows = [(i, own(i, 60) + (f"\n{notice}\nThank you." if i < 30 else ""), "site") for i in range(1000)]
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert len(kept) == 1000 and kept[0] == own(0, 60) + "\nThank you."


def test_near_copies(awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        groups = near_copies.near_copy_groups(docs, 3, 2)
        assert groups.count() == docs.count()
        left = near_copies.drop_near_copies(docs, 3, 2)
        assert left.columns == docs.columns and left.count() == groups.select("component_id").distinct().count()


def test_close_fingerprints_are_linked_whatever_bits_differ(spark):
    rng = np.random.default_rng(1)
    rows = []
    for base in rng.integers(-2 ** 63, 2 ** 63 - 1, 200).tolist():
        one, two = rng.choice(64, 2, replace=False).tolist()
        rows += [(base,), (int(np.int64(base) ^ np.array([(1 << one) | (1 << two)], dtype=np.uint64).view(np.int64)[0]),)]
    linked = near_copies.similar_fingerprints(spark.createDataFrame(rows, "fingerprint bigint"), 2)
    assert linked.count() == 200


def test_languages(awkward_docs, no_docs):
    learned = language.learn_dictionaries(awkward_docs)
    assert set(learned) == {"en"} and language.learn_dictionaries(no_docs) == {}
    for known in (learned, {}):
        found = language.identify_languages(awkward_docs, known).collect()
        assert len(found) == awkward_docs.count() and {r.lang_pred for r in found} == {"und", *known}
    assert language.identify_languages(no_docs, learned).count() == 0


def test_languages_are_learned_from_whole_texts_and_copies_count_once(spark):
    """Invented texts: words only after many digits, and more copies than the sample has places."""
    rows = [("late", "12 34 " * 2_000 + "das sind deutsche worte"), *[("many", "ein und derselbe text")] * 500, ("many", "noch ein anderer")]
    found = language.learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"))
    assert found["late"].strip() == b"das sind deutsche worte"
    assert sorted(found["many"].split()) == sorted(b"ein und derselbe text noch ein anderer".split())
    long = " ".join(f"wort{'abcdefghij'[i // 1000]}" for i in range(10_000))
    found = language.learn_dictionaries(spark.createDataFrame([("de", long)], "lang string, text string"))
    assert {b"worta", b"wortd", b"wortg", b"wortj"} <= set(found["de"].split())


def test_toxicity(awkward_docs, no_docs):
    for labels in (F.lit(None).cast("int"), F.lit(1), F.col("doc_id") % 2):
        model = toxicity.fit_toxicity(awkward_docs.withColumn("toxic", labels))
        found = toxicity.score_toxicity(awkward_docs, model).collect()
        assert len(found) == awkward_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity(no_docs.withColumn("toxic", F.lit(1)))).count() == 0


def test_toxic_phrases_of_ordinary_words_count(spark):
    """The labels are made up: only the order of two words tells the classes apart."""
    rows = [(i, f"some plain text {'get lost' if i % 2 else 'lost get'} and more of it", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in found)


def test_contamination(awkward_docs, no_docs, benchmark, monkeypatch):
    found = sorted(contamination.find_contamination(awkward_docs, benchmark).collect(), key=str)
    assert len(found) == awkward_docs.count() and {i for r in found for i in r["items"]} == {"a", "b"}
    monkeypatch.setattr(contamination, "SLICE_BYTES", 20)  # several passes give the same
    assert sorted(contamination.find_contamination(awkward_docs, benchmark).collect(), key=str) == found
    assert contamination.find_contamination(no_docs, benchmark).count() == 0
    assert contamination.find_contamination(awkward_docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_proximity_finds_changed_order(spark, benchmark):
    docs = spark.createDataFrame([(1, "documents in several so that it repeats across them all")], "doc_id bigint, text string")
    row = contamination.find_contamination(docs, benchmark.where("item_id = 'a'")).first()
    assert row["items"] == [] and row.near_items == ["a"]


def test_repeats(awkward_docs, no_docs):
    for docs in (awkward_docs, no_docs):
        assert repeats.remove_repeats(docs).count() == docs.count()
        assert repeats.cut_texts(docs).columns == docs.columns


def test_maximal_repeats_against_all_substrings():
    rng = np.random.default_rng(3)
    for _ in range(30):
        texts = [bytes(rng.choice(list(b"ab"), rng.integers(1, 40)).tolist()) for _ in range(rng.integers(1, 6))]
        places = {}
        for t, text in enumerate(texts):
            for i in range(len(text)):
                for j in range(i + 4, len(text) + 1):
                    places.setdefault(text[i:j], set()).add((t, i))
        want = set()
        for s, at in places.items():
            before = {texts[t][i - 1] if i else (t, i) for t, i in at}
            after = {texts[t][i + len(s)] if i + len(s) < len(texts[t]) else (t, i) for t, i in at}
            if len(at) > 1 and (len(before) > 1) and (len(after) > 1):
                want.add((len(s), frozenset(at)))
        array = suffix_array.SuffixArray(texts, 4)
        got = {(n, frozenset((int(array.text_of[p]), int(p - array.starts[array.text_of[p]])) for p in at)) for n, at in array.maximal_repeats(4)}
        assert got == want


def test_masked_model_prefers_word_order_of_its_corpus(spark, awkward_docs, no_docs):
    rng = np.random.default_rng(5)
    start = rng.integers(0, 9, 400)
    rows = [(i, " ".join(f"w{(s + j) % 9}" for j in range(300))) for i, s in enumerate(start.tolist())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    model = masked_model.fit_masked_model(docs)
    shuffled = " ".join(rng.permutation(rows[0][1].split()))
    scores = {r.doc_id: r for r in masked_model.score_texts(spark.createDataFrame([rows[0], (-1, shuffled), (-2, None)], docs.schema), model).collect()}
    assert scores[0].mean_log_likelihood > scores[-1].mean_log_likelihood + 1
    assert scores[-2].n_words == 0 and scores[-2].log_likelihood == 0 and scores[-2].mean_log_likelihood is None
    assert masked_model.score_texts(awkward_docs, masked_model.fit_masked_model(no_docs)).count() == awkward_docs.count()
    assert masked_model.score_texts(no_docs, masked_model.fit_masked_model(awkward_docs)).count() == 0


def test_masked_model_tells_rare_words_of_one_symbol_apart(spark):
    """Words that share a symbol differ by how often the corpus has them, and unknown letters score like a word that occurs once."""
    symbol = lambda word: zlib.crc32(word.encode()) % masked_model.SHARED
    names = [f"name{i}" for i in range(2000)]  # made up for the test
    often, once, unknown = [w for w in names if symbol(w) == 5][:3]
    frequent = " ".join(f"w{i}" for i in range(masked_model.SYMBOLS))
    rows = [(i, f"{frequent} {frequent} {often if i % 2 else ''}") for i in range(60)] + [(60, once)]
    model = masked_model.fit_masked_model(spark.createDataFrame(rows, "doc_id bigint, text string"))
    asked = spark.createDataFrame([(i, f"w1 w2 {w} w3 w4") for i, w in enumerate((often, once, unknown))], "doc_id bigint, text string")
    scores = {r.doc_id: r.log_likelihood for r in masked_model.score_texts(asked, model).collect()}
    assert scores[0] - scores[1] == pytest.approx(np.log(30)) and scores[1] == pytest.approx(scores[2])


def test_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://EXAMPLE.com/en/x", "http://example.com", "a://b://c.com/", "http://example.com/en/x", "http://www.example.com/en/?q", "x" * 5000]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id int, url string, rule int")
    rules = spark.createDataFrame(queries.URL_RULES + [(None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: None, 1: None, 2: None, 3: None, 4: "example.com/en/", 5: None, 6: None, 7: "example.com/en/", 8: "www.example.com/en/", 9: None}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict <> 'allow'").count() == 0
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_pipeline(spark, small_dir, no_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, no_docs, small_dir).count() == 0
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"} <= set(packed.columns)
