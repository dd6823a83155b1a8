"""Token ids, record files and packing. The texts are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quire.llm import packing, token_records, tokens
from quire.llm.tokens import TextEncoder, tokenizer_json

TEXTS = [
    None, "", " ", "\n\n a  b \t\n", "It's  the   word's end.  ", "tab\tand\r\nline\r end", "nb\u00a0sp\u2003x  y",
    "a\x1cb \x1d c", "<|endoftext|> and<|endoftext|>", "Ünïcödé e\u0301 \u0301x ΣΑΣ ΟΔΟΣ", "1234 5,6.7 !?!", "word " * 3000, "x" * 5000, "\u0085a \u0085",
]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_the_whole_text(name):
    definition = tokenizer_json(name)
    encoder, plain = TextEncoder(definition), Tokenizer.from_str(definition)
    want = [plain.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)] == want


def test_common_words_stay_known(monkeypatch):
    monkeypatch.setattr(tokens, "TOGETHER", 1)
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    encoder, encoded = TextEncoder(tokenizer_json("byte_bpe_50k.json")), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    found = list(encoder.encode(f"common words n{i}" for i in range(20)))
    assert len(set(found)) == 20 and encoded.count("common") == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_straight_to_the_model(monkeypatch, name):
    definition = tokenizer_json(name)
    encoder, joined = TextEncoder(definition), []
    encode = encoder._encode_joined
    monkeypatch.setattr(encoder, "_encode_joined", lambda texts: joined.extend(texts) or encode(texts))
    texts = ["Plain words, größer Łódź!?\nNext word.", "e\u0301a a\u0301. don't I\u0307 İx \u0149a ǅ, x\n\ny a.b, a'.", "\nA\r\nB \nC %% D%#"]
    want = [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts[:1])] == want[:1]
    assert set(joined) == {",", "!?", "\n", "."}
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


def test_any_character_can_be_encoded():
    definition = tokenizer_json("byte_bpe_50k.json")
    texts = [f"a {chr(c)}b {chr(c)}" for c in (0, 0xE000, 0xFFFD, 0x10FFFD, 0x10FFFF)]
    want = [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in TextEncoder(definition).encode(texts)] == want


def test_records_read_back(spark, scratch):
    rows = [(i * 3, t) for i, t in enumerate(TEXTS)] + [(None, "no key"), (3, "again")]
    random.Random(1).shuffle(rows)
    definition = tokenizer_json("word_bpe_49k.json")
    token_records.write_records(docs(spark, rows), f"{scratch}/records", definition, 1)
    encoder = TextEncoder(definition)
    encoded = encoder.encode(t for _, t in rows)
    want = sorted((-1 if i is None else i, [*np.frombuffer(ids, "<u4").tolist(), 1]) for (i, _), ids in zip(rows, encoded))
    read = token_records.read_records(spark, f"{scratch}/records").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read) == want
    index = token_records.with_start(token_records.write_index(spark, f"{scratch}/records", f"{scratch}/index")).collect()
    at = 0
    for r in sorted(index, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    one = max(index, key=lambda r: r.size)
    with open(one.file.replace("file:", ""), "rb") as f:
        f.seek(one.offset)
        key, ids, _ = token_records.unframe(f.read(one.size))
    assert key == one.doc_id and zlib.crc32(ids.astype("<u4").tobytes()) == one.ids_crc32


def test_broken_records_are_noticed():
    record = token_records.frame(5, np.arange(9), 2) + b"\n"
    assert token_records.unframe(record)[2] == len(record)
    for at in (0, 9, 20, len(record) - 2):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(broken))


def test_open_sequences_take_the_tightest():
    dice, capacity = random.Random(4), 37
    tree, rooms = packing.OpenSequences(capacity), []
    for i in range(500):
        room = dice.randint(0, capacity)
        tree.put(room, i)
        rooms += [room] * (room > 0)
        length = dice.randint(1, capacity)
        found = tree.take(length)
        best = min((r for r in rooms if r >= length), default=None)
        assert (found and found[0]) == best
        if best:
            rooms.remove(best)


def test_packed_documents_hold_every_token(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(2, " "), (None, "a b")]
    definition = tokenizer_json("byte_bpe_50k.json")
    pieces = packing.token_pieces(docs(spark, rows), definition, 0, 64, keep_ids=True)
    packed = packing.pack(pieces, 64)
    found = packed.collect()
    encoder = TextEncoder(definition)
    total = sum(len(ids) // 4 + 1 for ids in encoder.encode(t for _, t in rows))
    assert sum(r.length for r in found) == total
    filled = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 4 * 64 for ids in filled.values())
    for r in found:
        assert filled[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert len(filled) <= -(-total // 64) + 2
    assert packing.pack(packing.token_pieces(docs(spark, []), definition, 0, 64), 64).collect() == []
