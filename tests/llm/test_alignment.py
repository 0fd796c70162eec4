"""Token alignment against a plain version that tries every pair of tokens of a text."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relwright.llm import alignment as A
from relwright.llm.byte_tokens import VOCABULARY, byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encode():
    """(ids, byte ranges) by each library."""
    a, b = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY)), SentencePieceProcessor(model_file=os.path.join(FOLDER, A.MODEL))
    a.encode_special_tokens = True
    letters = byte_letters()

    def spans(ids, spell):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(spell(i))))
            at += len(spell(i))
        return out, b"".join(map(spell, ids))

    def piece(i):
        p = b.id_to_piece(i)
        return bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode()

    def run(text):
        one, whole = spans(a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i)))
        two, same = spans(b.encode(text), piece)
        return (one, two) if text and whole == same == (" " + text).encode() else ([], [])

    return run


def plain(texts, encode):
    """One row per text: the four numbers, the best links, the summed counts and the groups."""
    coded = [encode(t or "") for t in texts]
    links = [[(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] for a, b in coded]
    counts = Counter(p for x in links for p in set(x))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    out = []
    for (a, b), x in zip(coded, links):
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(i) for i, _, e in a if low < e <= high) + "|" + ",".join(str(i) for i, _, e in b if low < e <= high)
                  for low, high in zip([0, *shared], shared)]
        out.append((len(a), len(b), len(groups), len(x), sum(counts[p] == most[p[0]] for p in x), sum(counts[p] for p in x), ";".join(groups)))
    return out


TEXTS = [None, "", " ", "a  b\n\n c ", "an unhappily-tokenised word", "漢字 と 😀 naïve", "▁ is not a blank", "<|endoftext|> <s> plain", "x" * 300,
         "\x00 control \x1f", "two words", "two words", "　wide　blank", "á é ﬁ"]


@pytest.mark.parametrize("sent", [0, A.SENT])
def test_odd_texts(spark, encode, sent):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, a int, aligned string")
    found = A.stage(A.align(docs), "aligned-test")
    got = A.link_support(found, A.pair_counts(found), sent).orderBy("doc_id").collect()
    wanted = plain(TEXTS, encode)
    assert [(*r.aligned[:4], r.n_best, r.count_sum, r.aligned.groups) for r in got] == wanted
    assert sum(r[0] > 0 for r in wanted) > 8 and found.columns == ["doc_id", "a", "aligned"]
    assert A.align(docs.limit(0)).count() == 0


def test_forgetting(monkeypatch):
    """What a worker remembers does not change its results."""
    texts = [t for t in TEXTS if t] * 3
    once = A.Aligner(A.ByteTokens(), A.PieceTokens()).align(texts)
    monkeypatch.setattr(A, "REMEMBERED", 5)
    other = A.Aligner(A.ByteTokens(), A.PieceTokens())
    assert [x for t in texts for x in other.align([t]).to_pylist()] == once.to_pylist()


def test_documents(spark, data_root, encode):
    folder = os.path.join(data_root, "sf0.001")
    docs = [r for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in A.run_align_documents(spark, folder).collect()}
    short = [r for r in docs if len(r.text or "") < 3000]
    for r in short:
        a, b = encode(r.text or "")
        assert got[r.doc_id][:2] == (len(a), len(b))
    assert len(got) == len(docs)
    groups = {r.doc_id: g[-1] for r, g in zip(short, plain([r.text for r in short], encode))}
    assert all(got[i][-1] == (hashlib.sha256(g.encode()).hexdigest() if g else "") for i, g in groups.items())
