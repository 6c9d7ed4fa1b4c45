"""Groups and links of two tokenizers, against the public libraries and plain set arithmetic."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from emporia.llm.pieces import model_bytes
from emporia.llm.token_alignment import Aligner, align_tokenizers, alignment_report, cuts


@pytest.fixture(scope="module")
def files():
    return model_bytes(None, "byte_bpe_50k.json"), model_bytes(None, "piece_bpe_32k.model")


def texts():
    rng = random.Random(4)
    letters = "aeinrstou" * 4 + "     \n\tßé中́<|>1290.,'\U0001f917"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(300)]
    return made + ["", None, " ", "has ▁ inside", "<|endoftext|> </s>", "a" * 4000, "中" * 900, "The same words again. " * 300, "don't  stop"]


def expected_groups(text, folder=None):
    """Tokens of both libraries, and the groups that their common ends leave."""
    if not text or "▁" in text:
        return [], [], []
    folder = os.environ["TOKENIZER_DIR"]
    a_side, b_side = expected_groups.sides = getattr(expected_groups, "sides", None) or (
        tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"),
        sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"),
    )
    a_side.encode_special_tokens = True
    encoded = a_side.encode(" " + text, add_special_tokens=False)
    ends, at = [], 0
    letters = dict(zip([chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]], range(256)))
    for token in encoded.tokens:  # every character of a token stands for one byte
        at += len(token)
        ends.append((at, "a"))
    at, b_ids = 0, b_side.encode(text)
    for i in b_ids:
        piece = b_side.id_to_piece(i)
        at += 1 if b_side.is_byte(i) else len(piece.replace("▁", " ").encode())
        ends.append((at, "b"))
    common = {e for e, side in ends if side == "a"} & {e for e, side in ends if side == "b"}
    groups, a, b = [], [], []
    ids = iter(encoded.ids), iter(b_ids)
    a_ends, b_ends = ([e for e, side in ends if side == s] for s in "ab")
    i = j = 0
    for cut in sorted(common):
        k, l = i, j
        while k < len(a_ends) and a_ends[k] <= cut:
            k += 1
        while l < len(b_ends) and b_ends[l] <= cut:
            l += 1
        groups.append((encoded.ids[i:k], b_ids[j:l]))
        i, j = k, l
    return encoded.ids, b_ids, groups


def test_cuts_are_all_common_ends():
    rng = np.random.default_rng(2)
    for most in (3, 30, 3000):
        for _ in range(100):
            a, b = (np.unique(np.append(rng.integers(1, 3001, rng.integers(1, most + 1)), 3001)) for _ in "ab")
            expected = np.flatnonzero(np.isin(a, b))
            assert cuts(a, b, np.array([len(a) - 1])).tolist() == expected.tolist()
            known = np.unique(np.append(rng.choice(expected, 2), len(a) - 1))
            assert cuts(a, b, known).tolist() == expected.tolist()


def test_possible_pairs_are_those_whose_bytes_end_alike(files):
    side = Aligner(*files)
    assert len(side.pairs) < len(b"".join(side.a_bytes)) + len(b"".join(side.b_bytes))
    for code in random.Random(1).sample(side.pairs.tolist(), 500):
        a, b = side.a_bytes[code // len(side.b_bytes)], side.b_bytes[code % len(side.b_bytes)]
        assert a.endswith(b) or b.endswith(a)


def test_operator_returns_ids_and_groups(spark, files):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, b_stops string").repartition(3)
    got = {r.doc_id: r for r in align_tokenizers(docs, *files).collect()}
    for doc, text in rows:
        a, b, groups = expected_groups(text)
        r = got[doc]
        assert (r.a, r.b) == (a, b), repr(text)
        starts = zip([0, *r.a_stops], r.a_stops, [0, *r.b_stops], r.b_stops)
        assert [(r.a[i:k], r.b[j:l]) for i, k, j, l in starts] == groups, repr(text)


def test_report(spark, tmp_path):
    rows = [*enumerate(texts()), (5, texts()[5]), (None, "no id")]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    made = [(doc, expected_groups(text)) for doc, text in rows]
    links = Counter((a[-1], b[-1]) for _, (_, _, groups) in made for a, b in groups)
    best = Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    expected = []
    for doc, (a, b, groups) in made:
        pairs = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        n_best = sum(links[p] == best[p[1]] for p in pairs)
        expected.append((doc, len(a), len(b), len(groups), len(pairs), n_best, sum(links[p] for p in pairs), digest))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, alignment_report(spark, str(tmp_path)).collect()), key=key) == sorted(expected, key=key)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment_report(spark, str(tmp_path)).collect() == []
