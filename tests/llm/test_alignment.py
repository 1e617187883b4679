"""Token alignment against a plain version that compares byte offsets; texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from trialstar.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=PIECES), alignment.byte_alphabet()


def plain_groups(tokenizers, text):
    """Groups as pairs of id lists; none where a side changes the bytes."""
    first, second, alphabet = tokenizers
    if not text:
        return []
    raw = f" {text}".encode()
    sides = ([(i, bytes(alphabet[c] for c in first.id_to_token(i)))
              for i in first.encode(f" {text}", add_special_tokens=False).ids],
             [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
               second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)])
    ends = []
    for side in sides:
        if b"".join(t for _, t in side) != raw:
            return []
        at, own = 0, {}
        for i, token in side:
            at += len(token)
            own[at] = i
        ends.append(own)
    groups, open_group = [], ([], [])
    for at in sorted(ends[0].keys() | ends[1].keys()):
        for side in (0, 1):
            if at in ends[side]:
                open_group[side].append(ends[side][at])
        if at in ends[0] and at in ends[1]:
            groups.append(open_group)
            open_group = ([], [])
    return groups


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_matches_plain_version(spark, tokenizers, monkeypatch, broadcast):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(alignment, "PLAIN_LINKS", 6)
    monkeypatch.setattr(alignment, "LONG_TEXT", 5000)
    rng = random.Random(5)
    parts = ["token", "izer", " ", "  ", "\n", "été", "ß", "日本語", "𝕏", "x1", "...", "the", "unhappily", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(80)]
    texts += [None, "", " ", "▁x", "<|endoftext|> <s>", "<unk>", "x" * 20_000, " " * 9_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, BYTES, PIECES).collect()}
    groups = [plain_groups(tokenizers, t) for t in texts]
    linked = [Counter((a, b) for g in found for a in g[0] for b in g[1]) for found in groups]
    n_docs = Counter(pair for own in linked for pair in own)
    best = defaultdict(int)
    for (a, _), n in n_docs.items():
        best[a] = max(best[a], n)
    assert len(got) == len(texts)
    for i, (found, own) in enumerate(zip(groups, linked, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert got[i] == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), own.total(),
            sum(n for (a, b), n in own.items() if n_docs[a, b] == best[a]),
            sum(n * n_docs[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else ""), texts[i]


def test_groups_cover_the_text():
    aligner = alignment.Aligner(BYTES, PIECES)
    found = aligner.align("Unhappily aligned")
    for a, b in found.groups():
        assert b"".join(aligner.first_bytes[i] for i in a) == b"".join(aligner.second_bytes[i] for i in b)
    assert aligner.written(found).count(";") == found.n_groups - 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, BYTES, PIECES).count() == 0
