"""Whitening, piece encoding and spelling variants on small rows made up here, against brute force or the library."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from levelscope.llm import pieces, spelling, whitening
from levelscope.llm.piece_normalizing import Normalizer
from levelscope.llm.spectral import leading_eigenvectors

RNG = np.random.default_rng(3)
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# ``n``, ``x`` and ``word`` clash with names that the operators use themselves.
TEXTS = [None, "", " ", "  \n\t", "Hello  wörld,\n\n x\tﬁ ½ é 日本 𝔘 ▁ end ", "a\0b", "ab" * 3000, "plain words", "plain words"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 2, 2, 1]), np.diag([1.0, 0, -1]), np.zeros((3, 3)), np.array([[5.0]]), np.cov(RNG.normal(size=(40, 300))),
    np.cov(RNG.normal(size=(12, 3)) @ RNG.normal(size=(3, 50)))])
def test_spectrum_is_that_of_a_dense_solver(matrix):
    values, vectors = leading_eigenvectors(matrix, 4)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * max(1, np.abs(matrix).max()))
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, np.abs(matrix).max()))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_embeddings_become_white_whatever_rows_repeat(spark):
    clean = (RNG.normal(size=(60, 5)) * [3, 1, 2, .5, .1]).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate(clean + [clean[0]] * 500 + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, n int").select(
        "vec_id", whitening.in_steps(F.col("embedding")).alias("x"))
    model = whitening.fit(vectors, 3)
    got = {r.vec_id: r for r in whitening.whiten(vectors, model).collect()}
    assert set(got) == set(range(560)) and model.n == 60 and model.identity_error < 1e-12
    x = np.floor(np.array(clean) * 256).astype(int)
    white = np.array([got[i].whitened for i in range(60)])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-12)
    assert [got[i].deviation for i in range(60)] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]] * 3, [None]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    vectors = spark.createDataFrame([(v,) for v in rows], "e array<double>").select(whitening.in_steps(F.col("e")).alias("x"))
    assert whitening.fit(vectors, 3) is None


def test_pieces_are_those_of_the_library_and_know_their_source(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("ab e  \n.,'0é日𝔘THE▁ing\x00") for _ in range(rng.randrange(40))) for _ in range(500)]
    encoded = pieces.encode_pieces(documents(spark, texts), MODEL)
    decoded = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, MODEL).collect()}
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and decoded[row.doc_id] == library.decode(row.ids)
        for piece, begin, end in zip(row.ids, row.begins, row.ends, strict=True):
            source, wanted = text.encode()[begin:end].decode(), library.id_to_piece(piece)
            if not library.is_byte(piece):
                # The first piece may start with the space that the model adds.
                assert source.replace(" ", "▁") in ([wanted, wanted[1:]] if begin == 0 else [wanted])
    assert pieces.encode_pieces(documents(spark, []), MODEL).count() == 0


def test_compiled_character_maps_normalise_as_the_library_does():
    library = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    spec = ModelProto()
    spec.ParseFromString(library.serialized_model_proto())
    normalize = Normalizer(spec.normalizer_spec)
    for text in [t for t in TEXTS if t] + ["ｶﾞ ﬁ  ½", "é x", " ﷺ​ "]:
        assert normalize(text).text == library.normalize(text)
    found = normalize("x ½ é")
    assert found.text == "▁x▁1⁄2▁é"
    raw = found.text.encode()
    half, accented = raw.index("⁄".encode()), raw.index("é".encode())
    assert (found.begins[half], found.ends[half]) == (2, 4) and (found.begins[accented], found.ends[accented]) == (5, 8)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("subtree_words", [5000, 3])
def test_variants_are_those_of_all_pairs(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    monkeypatch.setattr(spelling, "TASK_WORDS", 40)
    rng = random.Random(2)
    base = ["".join(rng.choice("abeé") for _ in range(rng.randint(5, 7))) for _ in range(150)]
    words = base * 6 + [w[1:] for w in base] * 3 + [w[1:] + "b" for w in base[::2]] * 2 + ["X" * 4000, "x" * 4001] * 3
    texts = [None, "", "12 ..."] + [" ".join(words[i: i + 50]).replace("a", "A", 3) for i in range(0, len(words), 50)]
    counts = Counter(w.lower() for w in words if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 2}
    form, partners = {}, {w: [v for v in counts if near(w, v)] for w in counts}
    for w, found in partners.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = spelling.group_variants(spelling.count_words(spelling.words_of(documents(spark, texts)), least_count=2)).collect()
    assert {tuple(r) for r in got} == {
        (w, form.get(w), root(w), n, len(partners[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(got) == len(counts) > 50 and form


def test_no_documents_have_no_variants(spark):
    assert spelling.group_variants(spelling.count_words(spelling.words_of(documents(spark, [])))).count() == 0
