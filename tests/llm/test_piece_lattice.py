"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from relwright.llm import piece_lattice as P


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], P.MODEL)


def test_odd_texts(path):
    rng = random.Random(1)
    library, pieces = SentencePieceProcessor(model_file=path), P.Pieces.load(path)
    texts = ["", " ", "a  b   c ", "\n\n\t x", " " * 19, "a" * 30, "x1" * 3000] + [
        "".join(rng.choice("  aabceth\néü漢😀.,!0123") for _ in range(rng.randint(1, 80))) for _ in range(1500)]
    assert [x.tolist() for x in pieces.encode(texts, {})] == library.encode(texts)


def test_documents(spark, data_root, path):
    library = SentencePieceProcessor(model_file=path)
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        for r in P.run_encode_documents(spark, folder).collect():
            if name == "sf0.01":
                assert r.pieces == library.encode(texts[r.doc_id]) and r.n_pieces == len(r.pieces)
            assert r.round_trip


def test_rows(spark, path):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (2, "two words", 0), (2, "two words", 0)], "doc_id long, text string, pieces int")
    coded = P.encode_texts(docs, path)
    assert sorted(map(str, (r[0] for r in coded.select(P.decoded(coded, path)).collect()))) == ["", "None", "two words", "two words"]
    assert P.encode_texts(docs.limit(0), path).count() == 0
    checked = P.encode_checked(docs, path).collect()
    assert sorted((r.doc_id, r.pieces is None, r.round_trip) for r in checked) == [(1, False, True), (1, True, True), (2, False, True), (2, False, True)]
    assert P.encode_checked(docs.limit(0), path).count() == 0
