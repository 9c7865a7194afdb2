import json
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.documents import TEXTS, frame
from tripflow.llm import packing, token_counts, token_records
from tripflow.llm.checksums import masked_crc32c
from tripflow.llm.tokenizer import TokenizerFile


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load()


def expected_ids(reference, text, *end):
    return [*reference.encode(text or "", add_special_tokens=False).ids, *end]


@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sdlemrt.,!?0127<|endoftext|>éß"), st.characters(exclude_categories=["Cs"]))))
@settings(max_examples=400, deadline=None)
def test_encoder_agrees_with_the_tokenizer_library(text):
    reference = _library()
    assert TokenizerFile.load().encoder()(text).tolist() == expected_ids(reference, text)


def _library(found=[]):
    if not found:
        found.append(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return found[0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_use_their_own_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids = TokenizerFile.load(path).encoder()("Some plain words, twice.").tolist()
    if name.endswith(".json"):
        assert ids == Tokenizer.from_file(path).encode("Some plain words, twice.", add_special_tokens=False).ids
    else:
        import sentencepiece

        assert ids == sentencepiece.SentencePieceProcessor(model_file=path).encode("Some plain words, twice.")


@pytest.mark.parametrize("blank", [" ", "\n", "\t"])
def test_a_million_blanks_are_encoded_as_the_library_does(blank, tokenizer, reference):
    text = "start" + blank * 1_000_100 + "end"
    assert tokenizer.encoder()(text).tolist() == expected_ids(reference, text)


def test_counts_match_and_each_text_is_encoded_once(spark, work, reference, tokenizer):
    docs = frame(spark)
    first = token_counts.count_tokens(docs, work, tokenizer)
    expected = sorted((str(i), len((t or "").encode()), len(expected_ids(reference, t))) for i, t in TEXTS)
    assert sorted((str(r.id), r.n_bytes, r.n_tokens) for r in first.collect()) == expected
    assert spark.read.parquet(work).count() == len({t or "" for _, t in TEXTS})
    token_counts.count_tokens(docs.limit(5).union(frame(spark, [(77, "A new text.")])), work, tokenizer).collect()
    assert spark.read.parquet(work).count() == len({t or "" for _, t in TEXTS}) + 1


def test_texts_with_stored_counts_are_not_read_again(spark, work, tokenizer, monkeypatch):
    first = sorted(map(str, token_counts.count_tokens(frame(spark), work, tokenizer).collect()))
    counted = []
    monkeypatch.setattr(token_counts, "_count_missing", lambda *args: counted.append(args))
    assert sorted(map(str, token_counts.count_tokens(frame(spark), work, tokenizer).collect())) == first
    assert not counted


def test_counts_of_another_tokenizer_are_not_reused(spark, work, tokenizer):
    docs = frame(spark, [(1, "Größe und Maß")])
    other = TokenizerFile.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    a = token_counts.count_tokens(docs, work, tokenizer).collect()[0].n_tokens
    b = token_counts.count_tokens(docs, work, other).collect()[0].n_tokens
    assert (a, b) == (len(tokenizer.encoder()("Größe und Maß")), len(other.encoder()("Größe und Maß")))


def test_empty_tables(spark, work, tokenizer):
    docs = frame(spark, [])
    assert token_counts.count_tokens(docs, f"{work}/counts", tokenizer).count() == 0
    assert packing.pack_documents(docs, tokenizer).count() == 0
    token_records.write_token_records(docs, f"{work}/records", tokenizer, end_id=2)
    assert token_records.read_token_records(spark, f"{work}/records").count() == 0


@given(st.lists(st.one_of(st.integers(1, 3000), st.sampled_from([1, 255, 256, 257, 512, 1023, 1024, 1025, 2048])), max_size=60))
@settings(max_examples=200, deadline=None)
def test_packing_keeps_every_token_once_and_never_pads(lengths):
    pieces = {d: [] for d in range(len(lengths))}
    for size, found in packing.pack(lengths):
        assert size <= 1024 and size & size - 1 == 0 and sum(p.length for p in found) == size
        for p in found:
            pieces[p.document].append((p.start, p.length))
    for length, found in zip(lengths, pieces.values()):
        at = 0
        for start, size in sorted(found):
            assert start == at and size > 0
            at += size
        assert at == length


def test_packed_pieces_hold_the_ids_of_their_documents(spark, reference, tokenizer):
    rows = packing.pack_documents(frame(spark), tokenizer).collect()
    ids = {i: np.array(expected_ids(reference, t, 0), dtype="<u4") for i, t in TEXTS}
    offsets = {}
    for r in rows:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own)
        assert r.ids_crc32 == zlib.crc32(own[r.start : r.start + r.length].tobytes())
        offsets.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.length))
    for (_, size), found in offsets.items():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at == size
    assert sum(r.length for r in rows) == sum(len(expected_ids(reference, t, 0)) for _, t in TEXTS)


def test_step_groups_are_even():
    sizes = [1024] * 300 + [256] * 77 + [512] * 5
    groups = packing.balance(sizes)
    totals = [sum(s for s, g in zip(sizes, groups) if g == k) for k in set(groups)]
    assert max(totals) - min(totals) <= 1024 and max(totals) <= packing.STEP_TOKENS + 1024


def plain_masked_crc32c(data):
    crc = 0xFFFFFFFF
    for octet in data:
        crc ^= octet
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return (crc >> 15 | crc << 17 & 0xFFFFFFFF) + 0xA282EAD8 & 0xFFFFFFFF


@given(st.lists(st.binary(max_size=700), max_size=12))
@settings(max_examples=60, deadline=None)
def test_checksums_match_the_bitwise_definition(records):
    assert masked_crc32c(records).tolist() == [plain_masked_crc32c(r) for r in records]


@given(st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(0, 2**32 - 1)))
@settings(max_examples=100, deadline=None)
def test_records_round_trip(doc_id, ids):
    got, values = token_records.deserialize(token_records.serialize(doc_id, np.array(ids, dtype="<u4")))
    assert (got, values.tolist()) == (doc_id, ids)


def test_record_files_return_all_ids_in_order(spark, work, reference, tokenizer):
    index = token_records.write_token_records(frame(spark), work, tokenizer, end_id=2)
    got = token_records.read_token_records(spark, work).orderBy("start").collect()
    ordered = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(got, ordered, strict=True):
        ids = expected_ids(reference, text, 2)
        assert (row.doc_id, row.start, np.frombuffer(row.ids, dtype="<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    entry = index.where("doc_id = 6").first()
    with open(entry.file.removeprefix("file://"), "rb") as file:
        file.seek(entry.offset)
        frame_ = file.read(entry.length)
    assert token_records.deserialize(frame_[12:-4])[0] == 6


def test_a_damaged_record_is_noticed(spark, work, tokenizer):
    path = token_records.write_token_records(frame(spark, [(1, "some text")]), work, tokenizer, end_id=2).first().file.removeprefix("file://")
    with open(path, "r+b") as file:
        file.seek(20)
        file.write(b"\xff")
    with pytest.raises(Exception, match="damaged"):
        token_records.read_token_records(spark, work).collect()
