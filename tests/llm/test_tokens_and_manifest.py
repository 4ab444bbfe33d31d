"""Byte-level encoding, alignment of tokenizers and the manifest, against plain versions.

All rows are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobstream.llm import alignment, byte_bpe, merkle
from jobstream.llm.queries import BYTE_RANKS, BYTE_VOCABULARY, PIECE_MODEL, tokenizer_file

RNG = random.Random(5)
TEXTS = [None, "", "x", " \n\t  x 　 y", "don't WE'll 'll'l", "a" * 3000, "ab" * 900 + "-" * 700, "漢字仮名交じり文" * 90, "<|endoftext|> <s></s><unk>", "\x00é😀",
         "a▁b", "".join(RNG.choice("abcdeinghtosr") for _ in range(3000)), "the cat and the dog " * 300, *(f"the cat {i} and the dogs\n" for i in range(9))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "the cat")]
    return spark.createDataFrame([(i, t, "mine", 7) for i, t in rows], "doc_id long, text string, encoded_text string, n_tokens int").repartition(3)


def test_ids_are_those_of_the_library(documents):
    content = tokenizer_file(BYTE_RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    found = byte_bpe.encode_texts(documents, content).collect()
    assert len(found) == documents.count()
    for r in found:
        ids = library.encode_ordinary(r.text or "")
        assert (r.n_tokens, r.token_ids, bytes(r.decoded).decode(), r.encoded_text) == (len(ids), ids, r.text or "", "mine")
    row = byte_bpe.encoding_digests(documents.where("doc_id = 4"), content).first()
    ids = " ".join(map(str, library.encode_ordinary(TEXTS[4])))
    assert (row.ids_sha256, row.decoded_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (ids, TEXTS[4]))


def test_windows_do_not_change_the_pieces(monkeypatch):
    machine = byte_bpe.encoder(tokenizer_file(BYTE_RANKS))
    texts = [t or "" for t in TEXTS]
    expected = [machine.split.findall(t) for t in texts]
    for size in (1, 5, 37):
        monkeypatch.setattr(byte_bpe, "WINDOW_CHARS", size)
        assert [[p for part in machine.pieces(t) for p in part] for t in texts] == expected


def test_merging_follows_ranks_that_fall():
    """A vocabulary in which a longer token has a smaller rank than its parts need."""
    tokens = [bytes([b]) for b in range(256)] + [b"aba", b"bb", b"ab", b"ba", b"abab"]
    ranks = {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("made-up", pat_str=r"[ab]+", mergeable_ranks=ranks, special_tokens={})
    machine = byte_bpe.ByteEncoder(ranks, r"[ab]+")
    texts = ["".join(RNG.choice("ab") for _ in range(n)) for n in [*range(1, 40), *range(125, 400, 25)]]
    ids, counts = machine.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode_ordinary(t) for t in texts]


def _letter_bytes(token):
    """The bytes that a byte-level token's printable letters stand for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return bytes(rest[ord(c) - 256] if ord(c) > 255 else ord(c) for c in token)


def _piece_bytes(model, i):
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def _aligned(a, b, text):
    """Groups as (ids of a, ids of b), by walking both spellings of the text; none if one does not spell it."""
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts = [_letter_bytes(a.id_to_token(i)) for i in ids[0]], [_piece_bytes(b, i) for i in ids[1]]
    if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
        return []
    ends, found, i, j = [np.cumsum([len(x) for x in p]).tolist() for p in parts], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        k, n = ends[0].index(end) + 1, ends[1].index(end) + 1
        found.append((ids[0][i:k], ids[1][j:n]))
        i, j = k, n
    return found


def test_alignment_matches_a_plain_walk(documents):
    files = tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL)
    a, b = Tokenizer.from_str(files[0].decode()), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    aligned = alignment.align_texts(documents, *files).cache()
    rated = alignment.rate_links(aligned, alignment.count_links(aligned, *files)).collect()
    groups = {t: _aligned(a, b, t or "") for t in TEXTS + ["the cat"]}
    links = {t: [(x[-1], y[-1]) for x, y in g] for t, g in groups.items()}
    counts = Counter(link for r in documents.collect() for link in links[r.text])
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    assert len(rated) == documents.count() and not links["a▁b"] and links["<|endoftext|> <s></s><unk>"]
    for r in rated:
        own = links[r.text]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in groups[r.text]), sum(len(y) for _, y in groups[r.text]), len(own), len(own))
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups[r.text])
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top of a tree, and the siblings of every leaf on its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            first = k - k % 8
            beside[leaf].append("".join(nodes[first:k] + nodes[k + 1 : first + 8]))
        nodes, at = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_a_plain_tree(spark, levels):
    """Trees of one leaf, of one more than a full run, and of many blocks; ids and trees that are null."""
    sizes = {None: 9, "": 1, "de": 600, "é": 64, **{f"t{i}": 2 for i in range(7)}}
    trees = [t for t, n in sizes.items() for _ in range(n)]
    ids = RNG.sample(range(10000), len(trees))
    rows = [(i, t, _hash(str(i)), _hash(str(i), "changed" if i % 3 == 0 else "")) for i, t in zip(ids, trees, strict=True)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "place long, tree string, node string, other string, root string, size int")
    found = {r.place: r for r in merkle.merkle_manifest(frame, F.col("tree"), ["place"], "node", "other", levels=levels).collect()}
    own = {t: sorted(r for r in rows if r[1] == t) for t in sorted(sizes, key=lambda t: (t is not None, (t or "").encode()))}
    tops = {t: _tree([r[2] for r in members]) for t, members in own.items()}
    root, above = _tree([top for top, _ in tops.values()])
    assert len(found) == len(rows)
    for (tree, members), up in zip(own.items(), above, strict=True):
        for r, beside in zip(members, tops[tree][1], strict=True):
            got = found[r[0]]
            assert (got.tree, got.subroot, got.root, got.proof, got.size) == (tree, tops[tree][0], root, beside + up, 1)
            assert (got.folded_root == root) == (r[2] == r[3])


def test_record_digests(spark):
    row = spark.createDataFrame([(5, None, "é:", "")], "a int, b string, c string, d string").select(merkle.record_digest(*(F.col(c) for c in "abcd"))).first()
    assert row[0] == _hash("1:5", "-", "3:é:", "0:")


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    files = tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL)
    aligned = alignment.align_texts(documents, *files)
    records = documents.withColumn("leaf", F.lit("x"))
    results = [byte_bpe.encode_texts(documents, files[0]), alignment.rate_links(aligned, alignment.count_links(aligned, *files)), merkle.merkle_manifest(records, F.col("text"), ["doc_id"], "leaf", "leaf")]
    assert [r.count() for r in results] == [0, 0, 0]
