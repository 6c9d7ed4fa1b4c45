"""Sentencepiece ids and byte ranges equal those of the library; decoding gives the text back."""

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from emporia.llm.pieces import PieceModel, decode_pieces, encode_pieces, model_bytes, piece_report

ODD = ["", " ", "   ", "\n a", "a  b ", " x", "▁a", "a\0b", "Ａ ① ﾊﾞ  á ", "\U0001f917\U0001f917b", "<s>[INST]</s>", "\t　  ", "a" * 5000, "12 345", "ẹ́"]


def texts():
    rng = random.Random(3)
    letters = "aeinrst" * 4 + "   \n\téß中́Ａ①ﬁ　▁<>1\U0001f917"
    return ODD + ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(400)]


def with_map(rule, **settings):
    """The usual model with the library's own character map ``rule`` in place of its empty one."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes(None, "piece_bpe_32k.model"))
    other = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model.normalizer_spec.MergeFromString(other.serialized_normalizer_spec())
    for name, value in settings.items():
        setattr(model.normalizer_spec, name, value)
    return model.SerializeToString()


MODELS = {
    "as it is": lambda: model_bytes(None, "piece_bpe_32k.model"),
    "nmt_nfkc": lambda: with_map("nmt_nfkc", remove_extra_whitespaces=True),
    "nfkc_cf, blanks kept": lambda: with_map("nfkc_cf", remove_extra_whitespaces=False, add_dummy_prefix=False),
}


@pytest.mark.parametrize("name", MODELS)
def test_ids_and_ranges_equal_the_library(name):
    data = MODELS[name]()
    model, library = PieceModel(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for text, (ids, places) in zip(texts(), model.encode(texts())):
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in pieces], repr(text)
        assert list(zip(places[:-1], places[1:])) == [(p.begin, p.end) for p in pieces], repr(text)


def test_character_map_replaces_the_longest_key():
    model = PieceModel(with_map("nmt_nfkc"))
    assert model.rules["ﾊﾞ"] == "バ" and model.rules["ﾊ"] == "ハ"
    text, places = model.normalise("ﾊﾞﾊ")
    assert text == "▁バハ" and places.tolist() == [0] * 6 + [6] * 3 + [9]


def test_report(spark, tmp_path):
    rows = list(enumerate(texts())) + [(900, None), (None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, ids string, n_tokens int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc, text in rows:
        ids = library.encode(text or "")
        expected.append((doc, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)), len((text or "").encode())))
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(map(tuple, piece_report(spark, str(tmp_path)).collect()), key=key) == sorted(expected, key=key)


def test_decoding_gives_the_text_back_and_empty_tables_stay_empty(spark):
    data = model_bytes(None, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "a  b\né \U0001f917"), (2, None)], "doc_id long, text string")
    decoded = decode_pieces(encode_pieces(docs, data), data)
    assert {r.doc_id: r.decoded for r in decoded.collect()} == {1: "a  b\né \U0001f917", 2: ""}
    assert decode_pieces(encode_pieces(docs.where("false"), data), data).collect() == []
