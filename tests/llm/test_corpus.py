"""Corpus jobs against plain Python on small, odd tables (all rows are made up for the tests)."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from portmeter.llm import components, embedding_links, language_id, mixing, nearest_vectors, packing, similar_texts, text_model, token_counts, token_files, url_rules
from portmeter.llm.tokens import tokenizer_path
from portmeter.llm.words import short_batches, text_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
BASE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall old oak near the quiet river bank"
TEXTS = [
    BASE, BASE, BASE + " today", BASE.upper(), "  " + BASE.replace(" ", "\n\t"), None, "", " \n ", "one two", "One  two", "1234 5678", "a  b",
    "<|endoftext|> x", "x" * 5000, "Été à la plage. Il fait beau! Oui?\nNon.", "word " * 3000, "der Hund und die Katze sind im Garten",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("web", None)[i % 2], None, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], SCHEMA)


def ids_of(name, text):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_path(name))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_hold_every_text_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    rows = token_files.id_checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    want = sorted((-1 if r.doc_id is None else r.doc_id, crc([*ids_of("word_bpe_49k.json", r.text), 1])) for r in docs.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    named = [r.doc_id for r in rows if r.doc_id is not None]
    assert rows[0].doc_id is None and named == sorted(named)


def test_packing_has_no_gaps_and_needs_the_fewest_sequences(docs):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=64).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert total == sum(len(ids_of("byte_bpe_50k.json", r.text)) + 1 for r in docs.collect())
    assert len(by) == -(-total // 64)


def test_a_large_batch_is_tokenised_in_short_ones():
    texts = pa.array(["made up " * 1000] * 500 + [None, "", "x" * 3_000_000])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    parts = list(short_batches(iter([batch.slice(0, 0), batch])))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert all(len(p) == 1 or p["text"].nbytes < 600_000 for p in parts)


def test_bin_completion_beats_longest_fit_where_it_is_not_optimal():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11)  # 6+4, 5+5, 4+3+3
    assert sum(times for times, _ in packing.complete_bins(counts, 10)) == 3


def test_a_plan_above_the_lower_bound_is_logged(caplog):
    counts = np.bincount([4, 4, 4], minlength=11)  # 12 tokens, and any two pieces fit together
    with caplog.at_level("INFO"):
        packing.complete_bins(counts, 10)
        packing.complete_bins(np.bincount([4, 4, 4, 4, 4], minlength=11), 10)
    assert [(r.levelname, r.args) for r in caplog.records] == [("INFO", (2, 2)), ("WARNING", (3, 2))]


def with_long_texts(spark):
    """Long random texts, edited copies near the threshold, and one passage in many texts (all made up)."""
    rng = np.random.default_rng(3)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = []
    for n in (90, 300, 1500, 4000):
        words = [f"w{x}" for x in rng.integers(0, 10**6, n)]
        for edits in (0, 1, n // 60, n // 47, n // 45, n // 43, n // 30):
            copy = list(words)
            for at in rng.choice(n // 5, edits, replace=False) * 5:
                copy[at] = "edited"
            texts.append(" ".join(copy))
    texts += [f"{passage} " + " ".join(f"w{x}" for x in rng.integers(0, 10**6, 40)) for _ in range(60)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("long", [False, True])
def test_similar_texts_equal_brute_force(spark, docs, long):
    docs = with_long_texts(spark) if long else docs
    rows = docs.collect()
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = []
    for r in rows:
        w = re.findall("[^\x20\x09-\x0d]+", (r.text or "").translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    want = sorted((r.doc_id, len(sets[i]), rows[group[i]].doc_id) for i, r in enumerate(rows) if r.doc_id is not None)
    got = similar_texts.similar_texts(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_long_texts_that_share_a_passage_are_ruled_out_before_they_are_compared(spark):
    texts = [" ".join(f"{name}{i}" if i > 300 else f"shared{i}" for i in range(2000)) for name in "ab"]  # made-up words
    data, bounds = text_bytes(pa.array([*texts, texts[0] + " more"]))
    s = similar_texts.Shingles(data, bounds, 5)
    rows = [(i, int(n), *map(int, bits), more) for i, (n, bits, more) in enumerate(zip(s.size, s.sketch(), s.long_sketches().to_pylist()))]
    own = spark.createDataFrame(rows, "node long, size long, " + ", ".join(f"{c} long" for c in similar_texts.SKETCH) + ", more array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [(r.a, r.b) for r in similar_texts.plausible(pairs, own).collect()] == [(0, 2)]


def test_different_texts_may_share_an_id_or_have_none(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]  # made-up words
    a, b, c, d = texts
    rows = [(1, a), (2, a + " more"), (2, b), (2, c), (3, c + " more"), (None, d), (None, d + " more"), (None, b + " more"), (4, None), (2, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0), r.text or "") for r in similar_texts.one_of_each(docs.selectExpr("*", "1 AS row", "2 AS ROW_2", "3 AS _row")).where("row = 1 AND _row = 3").collect())
    assert [x for x in kept if x[0]] == [(1, a), (2, b), (2, c), (4, "")]
    assert len(kept) == 5 and kept[0][1] in (d, d + " more")
    groups = {(r.doc_id, r.component_id) for r in similar_texts.similar_texts(docs).collect()}
    assert groups == {(1, 1), (2, 1), (2, 2), (3, 2), (None, None), (None, 2), (4, 4)}


def test_languages_of_texts_with_and_without_letters(docs):
    model = language_id.fit(docs, tokenizer_path("piece_bpe_32k.model"), rounds=1)
    found = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {5, 6, 7, 10}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit(docs.where("false"), tokenizer_path("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_word_scores_and_a_proper_byte_model(docs):
    scored = text_model.TextModel(docs).score(docs, ["doc_id"]).collect()
    assert len(scored) == docs.count() and all(r.n_known == r.n_tokens for r in scored)
    tree = text_model.TextModel(docs).tree
    every = np.arange(256, dtype=np.uint64) | np.uint64(ord("t") << 8)
    assert abs((10 ** tree.log10(every)).sum() - 1) < 1e-4


def test_what_tasks_hold_in_memory_changes_no_score(docs):
    """With hardly any word or gram at hand, the rest come by joins, also those that training text lacked."""

    def scores(**limits):
        model = text_model.TextModel(docs.where("doc_id % 3 > 0"), **limits)
        return sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in model.score(docs, ["doc_id"]).collect())

    usual, few = scores(), scores(most_words=1, most_grams=1)
    assert len(few) == docs.count()
    assert np.allclose(usual, few, rtol=1e-5)


def test_mixing_reaches_its_targets(docs):
    rows = mixing.sample_to_mix(docs, exponents=(0.5, 1.0, 1.0)).collect()
    assert len(rows) == docs.count() and all(0 < r.probability <= 1 for r in rows)
    assert mixing.sample_to_mix(docs.where("false")).count() == 0


def test_a_tiny_source_leaves_the_others_their_tokens(spark):
    rows = [(i, "some words of a made up text " * 20, "en", ("web", "books")[i % 4 == 0]) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (2000, "tiny source " * 60, "en", "tiny")], "doc_id long, text string, lang string, source string")
    found = mixing.sample_to_mix(docs).collect()
    total = sum(r.n_tokens for r in found)
    assert sum(r.n_tokens for r in found if r.kept) > 0.9 * total
    assert abs(sum(r.n_tokens * r.copies for r in found) / total - 1) < 0.03
    assert max(r.copies for r in found if r.source == "tiny") > 1
    half = mixing.sample_to_mix(docs, budget=total // 2).collect()
    assert abs(sum(r.n_tokens * r.copies for r in half) / total - 0.5) < 0.03


def test_sentences_share_out_all_tokens(docs):
    rows = token_counts.section_tokens(docs.where("doc_id != 3"), tokenizer_path("byte_bpe_50k.json")).collect()
    for r in docs.where("doc_id is not null").collect():
        if r.doc_id != 3:
            own = [x for x in rows if x.doc_id == r.doc_id]
            assert sum(x.n_tokens for x in own) == len(ids_of("byte_bpe_50k.json", r.text))
    assert len([x for x in rows if x.doc_id == 14]) == 4


def test_url_rules(spark):
    urls = [None, "", "x", "http://A.Example.org/es/1?q", "http://org/", "http://org", "http://borg/", "https://x.com/de/a/b#c", "http://a.b/x.org/y"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = [url_rules.Rule("allow", "org/"), url_rules.Rule("block", "example.org/es/"), url_rules.Rule("block", "com/de/")]
    got = [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert got == [none, none, none, ("example.org/es/", "block"), ("org/", "allow"), none, none, ("com/de/", "block"), none]


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 8))
    points[100:200] = points[:100] + rng.normal(size=(100, 8)) * 0.15
    points[200:220] = points[0]
    rows = [(i, [float(np.float32(x)) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 0), (303, [None] * 8, 0), (304, rows[0][1], None)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    for sizes in ({}, {"cell_size": 50, "block": 16}):
        found = {r.vec_id: r for r in embedding_links.link(table, 0.93, **sizes).collect()}
        assert [found[i].n_links for i in range(300)] == near.sum(axis=1).tolist()
        assert all(found[i].n_links == 0 and found[i].kept for i in range(300, 305))
    scores = x @ x.T
    np.fill_diagonal(scores, -np.inf)
    got = nearest_vectors.nearest(table.where("vec_id < 304"), table.vec_id % 20 == 0, k=5).collect()
    hits = sum(r.vec_id in np.argsort(-scores[r.query_id], kind="stable")[:5] for r in got if r.query_id < 300)
    assert hits >= 0.9 * 15 * 5


def test_neighbours_are_found_among_many_lists(spark):
    x = np.random.default_rng(5).normal(size=(8000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, p) for i, p in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest(table, table.vec_id % 40 == 0, k=5, list_size=20).collect()
    scores = x[::40] @ x.T
    scores[np.arange(200), np.arange(200) * 40] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :5]
    assert sum(r.vec_id in best[r.query_id // 40] for r in got) >= 0.9 * 200 * 5


def test_jobs_cover_whole_tables(spark):
    from portmeter.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (queries.languages, queries.text_scores, queries.mixed_sources):
        assert job(spark, folder).count() == n


def test_short_lists_are_topped_up(spark):
    """Five vectors far from a crowd: their own lists hold too few neighbours, so all candidates are searched."""
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(5, 6)) * 0.01 - 40, rng.normal(size=(400, 6))])
    rows = [(i, p) for i, p in enumerate(x.tolist())]
    table = spark.createDataFrame([*rows, rows[0], (6, rows[7][1])], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(table, table.vec_id < 5, k=20, list_size=10, first=1, reach=1.0).collect()
    scores = x[:5] @ x.T
    scores[np.arange(5), np.arange(5)] = -np.inf
    scores[:, 6] = np.maximum(scores[:, 6], scores[:, 7])
    want = [(q, r + 1, int(v)) for q in range(5) for r, v in enumerate(np.lexsort((np.arange(405), -scores[q]))[:20])]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == want
    few = nearest_vectors.nearest(table.where("vec_id < 4"), table.vec_id == 1, k=20).collect()
    assert len(few) == 3
    assert nearest_vectors.nearest(table.where("false"), table.vec_id == 1, k=20).count() == 0


def test_components_grow_with_further_links(spark):
    """Chains, a star and new nodes, linked in two steps, give the components of all links at once."""
    first = spark.createDataFrame([(1, 2), (2, 3), (7, 8), (9, 8), (20, 21)], "a long, b long")
    then = spark.createDataFrame([(9, 3), (3, 9), (1, 3), (30, 31), (0, 21), (8, 40)], "a long, b long")
    parts = components.joined_components(components.connected_components(first), then)
    want = {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 9: 1, 40: 1, 0: 0, 20: 0, 21: 0, 30: 30, 31: 30}
    assert sorted(map(tuple, parts.collect())) == sorted(want.items())
    assert sorted(map(tuple, components.joined_components(parts, then.where("false")).collect())) == sorted(want.items())


def test_evenly_spread_vectors_are_compared_as_matrices_and_clusters_by_a_tree():
    rng = np.random.default_rng(8)
    spread = rng.normal(size=(3000, 64))
    gathered = spread[rng.integers(0, 60, 3000)] + rng.normal(size=(3000, 64)) * 0.2
    for points, has_levels in ((spread, False), (gathered, True)):
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        assert bool(embedding_links.CoverTree(points, 0.18).levels) == has_levels
        links, _ = embedding_links.link_group(points, np.ones(3000, np.int64), np.ones(3000, bool), None, 0.93)
        assert links.tolist() == ((points @ points.T >= 0.93).sum(axis=1) - 1).tolist()
