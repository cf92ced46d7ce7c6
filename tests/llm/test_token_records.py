"""Exact round trips of token records, and agreement with the tokenizer on whole texts."""

import io
import struct
import tempfile
import zlib

import pytest
from tokenizers import Tokenizer

from marquee.llm import token_records
from marquee.llm.token_records import Encoder, default_tokenizer, frame, read_frame, read_record, read_token_records, write_token_records

TEXTS = [
    (3, "Hello World, it's  GREAT\n\nnée\tcafé"), (1, None), (2, ""), (9, "\x1c odd \x85 blanks here 　 x\r\n"), (None, "no id"), (9, "a <|endoftext|> inside"),
    (9, "a <|endoftext|> inside"), (-4, "1234 Σ ΑΣ 😀!! don't"), (70, "word " * 50000),
    (71, "record\x1emarks \x1e between words"),
]


def test_round_trip_equals_the_tokenizer(spark):
    whole = Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, part string").repartition(4)
    folder = tempfile.mkdtemp(prefix="records-")
    index = write_token_records(docs, folder, default_tokenizer(), 2)
    got = sorted(map(tuple, read_token_records(index, folder).collect()), key=lambda r: r[1])
    at, want = 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, at, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        at += len(ids)
    assert got == want
    place = index.where("doc_id = -4").first()
    doc_id, ids = read_record(folder, place.file, place.width, place.offset)
    assert doc_id == -4 and ids.tolist() == [*whole.encode(dict(TEXTS)[-4], add_special_tokens=False).ids, 2]


def test_damage_is_noticed():
    record = bytearray(frame(b"some payload"))
    assert read_frame(io.BytesIO(record)) == b"some payload"
    for place in (0, 5, 10, len(record) - 1):
        bad = bytearray(record)
        bad[place] ^= 1
        with pytest.raises(ValueError):
            read_frame(io.BytesIO(bad))


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    index = write_token_records(spark.createDataFrame([], "doc_id long, text string"), folder, default_tokenizer(), 2)
    assert read_token_records(index, folder).count() == 0


def test_a_full_word_cache_keeps_the_words_met_again(monkeypatch):
    monkeypatch.setattr(token_records, "CACHED_WORDS", 20)
    encode, whole = Encoder(default_tokenizer(), 2), Tokenizer.from_file(default_tokenizer())
    for i in range(12):
        text = " ".join(["the", "same", *(f"new{i}x{j}" for j in range(5))])
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        assert encode([text]) == [struct.pack(f"<{len(ids)}{'H' if encode.width == 2 else 'I'}", *ids)]
        assert len(encode.known) <= 20 and {"the", "same"} <= set(encode.known)
    sent = []
    monkeypatch.setattr(encode, "_encode_words", lambda words: sent.extend(words) or [b""] * len(words))
    encode(["the same " + " ".join(f"last{j}" for j in range(16))])
    assert not {"the", "same"} & set(sent)
