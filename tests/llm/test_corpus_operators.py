"""The corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from io import BytesIO

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from jobstream.llm import embeddings, language_id, line_dedup, order_minhash, packing, queries, toxicity, url_filter, warc
from jobstream.llm.bpe import automaton, column_ids, encode_texts, encoding_digests
from jobstream.llm.common import looked_up
from jobstream.llm.components import connected_components
from jobstream.llm.near_duplicates import cell_links, near_duplicates, signature_links

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow north oasis prairie quarry river summit tundra".split()
ODD = [None, "", " \n\t", "x", "Σ' don't É 12\x00 é", "a" * 3000, "<|endoftext|> end"]


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


vocabulary = queries.vocabulary


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, copies, near copies and others, a repeated row, and columns with clashing names."""
    base = [_text(i) for i in range(12)]
    near = [t.rsplit(" ", 1)[0] + " changed" for t in base[:5]]
    rows = [*enumerate([*ODD, *base, *base[:3], *near, _text(99, 6000)])]
    rows += [rows[9], (None, base[0]), (None, None)]
    return spark.createDataFrame([(i, t, 1, 2, "k") for i, t in rows], "doc_id long, text string, key int, own int, family string").repartition(3)


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def _sets(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(n, linked):
    up = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = up[i], up[j]
                up = [min(a, b) if x in (a, b) else x for x in up]
    return up


def test_near_duplicates_match_brute_force(documents):
    known = sorted({(r.doc_id, r.text) for r in documents.collect() if r.doc_id is not None})
    sets = [_sets(t) for _, t in known]
    up = _components(len(known), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    expected = {d: (len(s), known[u][0]) for (d, _), s, u in zip(known, sets, up, strict=True)}
    found = near_duplicates(documents).collect()
    assert len(found) == documents.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id] and r.kept == (r.doc_id == r.component_id)


def test_components_of_a_long_chain(spark):
    ids = list(range(40))
    random.Random(1).shuffle(ids)
    links = [(a, b) for a, b in zip(ids, ids[1:], strict=False)] + [(100, 101), (None, 3), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert found == {i: 0 for i in range(1, 40)} | {101: 100}


def test_encoding_is_that_of_the_library(documents):
    definition = vocabulary()
    library = Tokenizer.from_str(definition)
    for r in encode_texts(documents, definition).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.token_ids, r.decoded) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    row = encoding_digests(documents.where("doc_id = 3"), definition).first()
    assert row.ids_sha256 == hashlib.sha256(str(library.encode("x").ids[0]).encode()).hexdigest() and row.key == 1


def test_automaton_spells_every_word(spark):
    """All tokens, pairs of them, and random letters: each has the library's path."""
    definition, rng = vocabulary(), random.Random(3)
    library = Tokenizer.from_str(definition)
    tokens = [t.removesuffix("</w>") for t in library.get_vocab() if t.isascii()]
    texts = tokens + [rng.choice(tokens) + rng.choice(tokens) for _ in range(5000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 256), rng.randrange(0x300, 0xD7FF), rng.randrange(97, 123)])) for _ in range(9)) for _ in range(3000)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in column_ids(pa.array(texts), definition)] == expected
    assert automaton(definition).decode(expected[7]) == library.decode(expected[7], skip_special_tokens=False)


def test_packing_is_whole_and_tight(documents):
    definition = vocabulary()
    library = Tokenizer.from_str(definition)
    found = packing.pack_documents(documents, definition).collect()
    expected = Counter()
    for r in documents.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.update((r.doc_id, a // 2048, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for a in range(0, len(ids), 2048))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    bins = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert bins.get(r.sequence_id, 0) == r.offset
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 2048 and len(bins) <= 1 + -(-sum(bins.values()) // 2048)


def test_crossover_improves_a_poor_packing():
    rng = np.random.default_rng(2)
    cuts = np.sort(rng.integers(1, 100, (150, 2)), axis=1)
    sizes = np.diff(np.pad(cuts, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 100))), axis=1).ravel()
    sizes = rng.permutation(sizes[sizes > 0])
    n = len(sizes)
    poor = np.arange(n)
    child = packing.cross(sizes, poor, packing.best_fit(sizes, np.arange(n), np.full(n, -1), 100), rng, 100)
    assert np.bincount(child, sizes).max() <= 100 and packing.cost(sizes, child) < packing.cost(sizes, poor)
    assert packing.cost(sizes, packing.evolve(sizes, [poor], 1, 100)[0])[0] <= 1.03 * 150


def test_fingerprints_of_edits(documents):
    found = order_minhash.fingerprint_edits(documents)
    order = sorted(((r.doc_id, r.text or "") for r in documents.collect()), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for k, (doc_id, text) in enumerate(order):
        following, half = order[(k + 1) % len(order)][1], len(text) // 2
        expected.append((doc_id, len(text), hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()))
    assert _rows(found, "doc_id", "n_chars", "edited_sha256") == sorted(expected, key=repr)
    a, b = _text(1, 400), _text(2, 400)
    one, moved, other = (order_minhash.fingerprint(t) for t in (a, a[2000:] + a[:2000], b))
    near = order_minhash.fingerprint(a.replace("river", "brook", 1))
    assert order_minhash.likeness(one, one) == 1 and order_minhash.likeness(one, other) < 0.1
    assert order_minhash.likeness(one, near) > order_minhash.likeness(one, moved) > order_minhash.likeness(one, other)


def test_repeated_lines_go_once(spark):
    lines = [_text(i, 40) for i in range(6)]
    near = lines[1].replace(lines[1].split()[5], "edited", 1) + " more"
    rows = [(1, f"{lines[0]}\nshort\n{lines[1]}"), (2, f"{lines[2]}\nshort\n{lines[0].upper()}"), (3, near), (4, f"{lines[3]}\r\n\n{lines[3]}"), (5, None), (6, ""), (None, lines[0])]
    found = {r.doc_id: (r.text, r.removed_lines, r.line) for r in line_dedup.deduplicate_lines(spark.createDataFrame([(*r, 7) for r in [*rows, rows[0]]], "doc_id long, text string, line int")).collect()}
    assert found[1] == (rows[0][1], 0, 7) and found[2] == (lines[2], 2, 7)
    assert found[3] == ("", 1, 7) and found[5][0] is None and found[6][0] == "" and found[None][0] == lines[0]
    assert found[4][0].startswith(lines[3])


def test_lines_with_a_small_edit_are_near(spark):
    """One letter or one word changed in lines of ordinary length, and lines that only share words."""
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    lines = [" ".join(word(5) for _ in range(n)) for n in [6] * 40 + [11] * 40]
    edits = [x[:14] + "#" + x[15:] for x in lines[:40]] + [x[:30] + word(5) + x[35:] for x in lines[40:]]
    others = [" ".join(x.split()[::2] + [word(5) for _ in x.split()[::2]]) for x in lines]
    found = line_dedup.deduplicate_lines(spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(edits)), (3, "\n".join(others))], "doc_id long, text string")).collect()
    removed = {r.doc_id: r.removed_lines for r in found}
    assert removed[1] == removed[3] == 0 and removed[2] >= 78


def test_removed_lines_match_brute_force(spark):
    """Lines edited word by word, several times over, so that groups hold chains of links."""
    rng = random.Random(3)
    lines = [_text(i, 14) for i in range(12)]
    while len(lines) < 72:
        words = rng.choice(lines).split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        lines.append(" ".join(words))
    strings = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    first = _components(len(lines), lambda i, j: 100 * len(strings[i] & strings[j]) >= 70 * len(strings[i] | strings[j]))
    texts = {d: range(d * 6, d * 6 + 6) for d in range(12)}
    found = line_dedup.deduplicate_lines(spark.createDataFrame([(d, "\n".join(lines[i] for i in own)) for d, own in texts.items()], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {d: "\n".join(lines[i] for i in own if first[i] == i) for d, own in texts.items()}
    assert 12 <= len(set(first)) < 40


def test_only_lines_to_compare_leave_their_task(spark):
    lines = [_text(i, 12) for i in range(200)]
    docs = spark.createDataFrame([(d, "\n".join(lines[d * 20 : d * 20 + 20])) for d in range(10)], "doc_id long, text string")
    data = np.frombuffer("\n".join(lines).encode(), np.uint8)
    ids = line_dedup._lines(data, np.array([0, len(data)]))[4]
    members = spark.createDataFrame([(int(ids[k]), 0) for k in (3, 77, 199)], "doc_id long, family long")
    assert sorted(map(tuple, line_dedup._line_texts(docs, members).collect())) == sorted((int(ids[k]), lines[k]) for k in (3, 77, 199))


def test_cells_are_linked_through_any_signature():
    """A cell near its first signature, a chain, a pair too far apart, and a single one."""
    cells = {1: [0, 1, 2], 2: [0, 3, 6, 40], 3: [0, 9], 4: [5]}
    rows = [(key, 10 * key + i, bytes([1] * n + [0] * (48 - n))) for key, signs in cells.items() for i, n in enumerate(signs)]
    key, ids, signs = (list(c) for c in zip(*rows, strict=True))
    batch = pa.RecordBatch.from_arrays([pa.array(key), pa.array([0] * len(key)), pa.array([0] * len(key)), pa.array(ids), pa.array(signs)], ["key", "lo", "hi", "doc_id", "signature"])
    links = pa.Table.from_batches(list(signature_links(np.uint8, 4)(iter([batch]))))
    assert sorted(zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True)) == [(10, 11), (10, 12), (20, 21), (21, 22)]


@pytest.mark.parametrize("kind", [np.uint8, np.uint16])
@pytest.mark.parametrize("at_once", [3, 1 << 13])
def test_links_of_cells_connect_the_same_rows_as_all_pairs(monkeypatch, kind, at_once):
    monkeypatch.setattr("jobstream.llm.near_duplicates.LEFT_AT_ONCE", at_once)
    rng = np.random.default_rng(3)

    def groups(n, links):
        found = np.arange(n)
        for a, b in links:
            found[found == found[b]] = found[a]
        return {frozenset(np.flatnonzero(found == x).tolist()) for x in found}

    for distance in (3, 4, 5, 6, 7):
        size = rng.permutation([1, 1, 2, 2, 3, 5, 9, 30, 63, 64, 65, 120])
        cell, n = np.repeat(np.arange(len(size)), size), size.sum()
        signs = rng.integers(0, 3, (n, 16)).astype(kind) * kind(77)
        near = ((signs[:, None] != signs[None]).sum(axis=2) <= distance) & (cell[:, None] == cell[None])
        a, b = cell_links(np.append(0, np.cumsum(size)), signs.view(np.uint64), 8 * signs.itemsize, distance)
        assert groups(n, zip(a, b, strict=True)) == groups(n, np.argwhere(near))


def test_short_lines_go_only_as_exact_copies(spark):
    rows = [(1, "Menu\n\n \nitem 1\nx"), (2, "menu\n\n \nitem 2\nX\nmenu"), (3, "item 1")]
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, rows[0][1], 0), (2, "\n \nitem 2", 3), (3, "", 1)]


def test_archives_round_trip(spark):
    html = "<p>" + "long enough to refer to " * 20
    rows = [(3, "http://a.example/x y\n", html), (1, None, html), (2, "u", None), (5, "u", "small"), (6, "u", "small"), (None, "u", html), (7, "é", "\x00é" * 70000)]
    found = warc.archive_round_trip(spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string").repartition(2)).collect()
    assert len(found) == len(rows) and all(r.intact for r in found)
    for r in found:
        page = next((h or "").encode() for p, _, h in rows if p == r.record_id)
        assert (r.payload_bytes, r.payload_digest) == (len(page), hashlib.sha256(page).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.record_id == 3 else ("response", None))
        assert r.payload == (None if r.record_id == 3 else page)


def test_damaged_archives_are_reported():
    whole = warc.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    read = lambda data: [warc.parse(*m)[-1] for m in warc.members(BytesIO(data))]
    assert read(whole * 3) == [True] * 3 and read(whole + whole[:-9]) == [True, False]
    wrong = warc.record(1, "u", b"payload", "0" * 64, None, "2026-01-01T00:00:00Z")
    assert read(wrong + whole) == [False, True]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(scale=0.12, size=16)).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0]] * 3 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v, None if i % 50 == 49 else i % 2, 5) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n int")).collect()}
    good = [i for i, v, label, _ in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([vectors[i] for i in good])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (np.array([i % 2 for i in good])[:, None] == np.array([i % 2 for i in good])[None, :])
    assert sum(found[i].n_links for i in good) >= 0.99 * (near.sum() - len(good)) > 300
    assert all(found[i].n_links <= near[k].sum() - 1 for k, i in enumerate(good))
    up = _components(len(good), lambda i, j: near[i, j])
    assert np.mean([found[i].component_id == good[u] for i, u in zip(good, up, strict=True)]) > 0.98
    assert all(found[i].component_id == i and not found[i].n_links for i in found if i not in good) and len(found) == len(rows)


def test_rare_links_are_found_beside_a_large_group(spark):
    """Pairs right above the limit, among thousands of others and one group of alike vectors."""
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    others, ends = unit(rng.normal(size=(9000, 32))), unit(rng.normal(size=(300, 32)))
    aside = rng.normal(size=ends.shape)
    aside = unit(aside - (aside * ends).sum(axis=1)[:, None] * ends)
    alike = unit(unit(rng.normal(size=32)) + rng.normal(scale=0.01, size=(400, 32)))
    vectors = np.concatenate([ends, 0.932 * ends + (1 - 0.932**2) ** 0.5 * aside, alike, others])
    expected = np.concatenate([(vectors[i : i + 1000] @ vectors.T >= 0.93).sum(axis=1) - 1 for i in range(0, len(vectors), 1000)])
    found = embeddings.near_vectors(spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int"))
    assert [r.n_links for r in found.orderBy("vec_id").collect()] == expected.tolist() and expected[:600].min() == 1


def test_near_cells_hold_every_link():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + rng.normal(scale=0.3, size=(1500, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    home, cells = embeddings.near_cells(vectors, (embeddings.codebook(vectors[:, :4], 9), embeddings.codebook(vectors[:, 4:], 9)), 2 - 2 * 0.93 + 1e-6)
    x, y = np.nonzero(vectors @ vectors.T >= 0.93)
    assert all(home[b] in cells[a] for a, b in zip(x, y, strict=True)) and np.mean([len(c) for c in cells]) < 40


def test_searches_reach_links_at_the_limit_in_a_falling_share_of_cells():
    """Random partners at the limit meet both ways; finer grids leave out more of the table."""
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    vectors = unit(rng.normal(size=(300, 32))[rng.integers(0, 300, 4000)] + rng.normal(scale=0.3, size=(4000, 32)))
    aside = rng.normal(size=vectors.shape)
    moved = 0.93 * vectors + (1 - 0.93**2) ** 0.5 * unit(aside - (aside * vectors).sum(axis=1)[:, None] * vectors)
    shares = []
    for size in (2, 8, 24):
        sample = vectors[: 64 * size]
        books = embeddings.codebook(sample[:, :16], size), embeddings.codebook(sample[:, 16:], size)
        radius = embeddings.search_radius(sample, books, 0.93)
        (a, visits), (b, back) = (embeddings.near_cells(v, books, radius) for v in (vectors, moved))
        assert np.mean([y in v and x in w for x, y, v, w in zip(a, b, visits, back, strict=True)]) >= 0.99
        assert all(len(set(v.tolist())) == len(v) for v in visits)
        shares.append(np.mean([len(v) for v in visits]) / size**2)
    assert shares[0] > shares[1] > shares[2] and shares[2] < 0.4


def test_cells_are_visited_nearest_first():
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(200, 6))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    books = embeddings.codebook(vectors[:, :3], 7), embeddings.codebook(vectors[:, 3:], 5)
    home, visits = embeddings.near_cells(vectors, books, 0.3)
    _, first = embeddings._reach(vectors[:, :3], books[0])
    _, second = embeddings._reach(vectors[:, 3:], books[1])
    for h, cells, x, y in zip(home, visits, first, second, strict=True):
        away = (x[:, None] + y[None, :]).ravel()
        assert sorted(cells.tolist()) == np.flatnonzero(away <= 0.3).tolist() and h in cells
        assert (np.diff(away[cells]) >= 0).all()


def test_rows_of_hot_and_null_keys_are_spread_and_kept(spark):
    rows = spark.createDataFrame([(i, None if i % 3 == 0 else 7 if i % 3 == 1 else i) for i in range(600)], "id long, k long").checkpoint()
    sizes = rows.where("k is not null").groupBy("k").agg(F.count("*").alias("copies"))
    found = looked_up(rows, sizes.select("k", (F.col("k") * 2).alias("twice")), ["k"], sizes, "id").collect()
    assert sorted((r.id, r.twice) for r in found) == [(i, None if i % 3 == 0 else 14 if i % 3 == 1 else 2 * i) for i in range(600)]


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.com", "/x/", "block"), (None, "/", "block")]
    urls = {"http://Example.NET/en/1?q": ("example.net/en/", "allow"), "https://m.example.net/de/": ("net/", "block"), "http://net": (None, "allow"),
            "http://b.a.example.com/x/y#z": ("a.example.com/x/", "block"), "http://example.com/x/": (None, "allow"), "notnet/en/": (None, "allow"),
            None: (None, "allow"), "": (None, "allow"), "http://othernet/": (None, "allow"), "x://h.net/a\nb": ("net/", "block")}
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, "http://net"]], "url string, hash string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 1 and all((r.rule, r.verdict) == urls[r.url] and r.hash == "mine" for r in found)


def test_very_long_urls_are_judged(spark):
    rules = spark.createDataFrame([("net", "/a/", "block")], "host string, path string, verdict string")
    urls = ["http://x.net/a/" + "b/" * 60_000, "http://" + "y." * 20_000 + "net/a/b", "http://x.net/b/" + "a/" * 60_000]
    found = url_filter.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string"), rules)
    assert [r.verdict for r in found.orderBy("page_id").collect()] == ["block", "block", "allow"]


def test_languages_of_short_texts_can_be_learned(spark):
    """Texts made up for the test."""
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("12", "xx"), (None, "xx"), ("x" * 5, None)] * 3)]
    samples = language_id.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the dog", "a"), (2, "die katze und", "a"), (3, None, "a"), (4, "34 !", "a"), (5, "the cat " * 40_000, "a"), (1, "the dog", "a")]
    found = language_id.identify_language(spark.createDataFrame(asked, "doc_id long, text string, lower_text string"), samples).collect()
    assert samples.keys() == {"en", "de"} and [(r.doc_id, r.lang_pred) for r in found] == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "en"), (1, "en")]


def test_stages_keep_columns_of_the_same_names(spark, tables):
    """Own columns named like those that the operators add, nulls, and an empty table."""
    names = ["toxicity", "score", "lang_pred", "removed_lines", "scored_text", "repeated_places"]
    rows = [(1, "the quick brown fox jumps\nover", None, None, 30, *range(6)), (2, None, "en", "a", None, *range(6)), (3, "the quick brown fox jumps\nagain", "en", "a", 31, *range(6))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in names))
    for own in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, own, tables)
            assert out.columns == docs.columns and all(tuple(r)[5:] == tuple(range(6)) for r in out.collect()), name
        assert corpus_pipeline.pack(spark, own, tables).select("doc_id").distinct().count() == own.count()
    cut = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, tables).collect()}
    assert cut == {1: (rows[0][1], 30), 2: (None, None), 3: ("again", 5)}


def test_toxicity_sees_through_disguises():
    """The insults and their disguises are made up for the test."""
    lexicon = toxicity.Lexicon((("clown", 3.0), ("trash", 2.0)), ("trash can",), 1.0)
    score = lambda t: toxicity.density(t, lexicon)
    assert score("you сl0wn") == score("you clown") > score("you clown " + "and so on " * 50) > 0
    assert score("a trash can") == 0 == score("a trash  can") == score(None) == score("") and score("such trash") > 0
    assert score("you trash cannot write") == score("you trash cannot read") > 0
    assert score("you clo\u0301wn") == score("you cl\u00f3wn") == score("you clo\u200bwn") == score("you clown") == score("you clown" + " ." * 3000)


def test_language_phrases_match_a_plain_parse():
    samples = ("the cat and the dog", "der hund und die katze")
    text = b"the katze and the hund"
    counts = language_id.phrase_counts(np.frombuffer(text, np.uint8), np.array([0, len(text)]), samples)[0]
    for sample, count in zip(samples, counts, strict=True):
        phrases, at = 0, 0
        while at < len(text):
            n = 1
            while at + n < len(text) and text[at : at + n + 1].decode() in sample:
                n += 1
            phrases, at = phrases + 1, at + n
        assert phrases == count


def test_held_out_accuracy(spark, tables):
    """Both classifiers on rows of the given tables that they did not learn from."""
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id", "left")
    language = queries.language_job(spark, tables).where("held_out").join(truth, "doc_id").where("lang is not null")
    assert language.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    toxic = queries.toxicity_job(spark, tables).where("held_out").join(truth, "doc_id").where("toxic is not null")
    assert toxic.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stages_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert clean.columns == docs.columns and clean.join(labels.where("toxic = 0"), "doc_id").count() >= 0.98 * labels.where("toxic = 0").count()
    assert corpus_pipeline.drop_unknown_language(spark, docs, tables).count() >= 0.98 * docs.count()
    packed = corpus_pipeline.run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_empty_tables(spark):
    """Every operator answers an empty table with an empty result."""
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    definition = vocabulary()
    samples = language_id.language_samples(docs)
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    results = [near_duplicates(docs), encode_texts(docs, definition), packing.pack_documents(docs, definition), order_minhash.fingerprint_edits(docs), line_dedup.deduplicate_lines(docs),
               language_id.identify_language(docs, samples), toxicity.score_toxicity(docs, lexicon), warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")),
               embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
               url_filter.judge_urls(spark.createDataFrame([], "url string"), spark.createDataFrame([], "host string, path string, verdict string"))]
    assert [r.count() for r in results] == [0] * len(results)
