"""Token files and piece encoding against the tokenizer libraries, on every kind of white space and symbol."""

import io
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fitforge.llm import huffman, pieces, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
# made-up fragments: odd white space, marks, other scripts and strings that look like special tokens
FRAGMENTS = [
    " ", "  ", "\n", "\t", " ", "　", " ", "a", "the", "é", "ß", ".", ",", "'s", "'", "!", "1", "23", "漢", "🙂", "▁",
    "\x85", "\x1c", "\r\n", "<|endoftext|>", "<s>", "×", "don't", "́", "\x00", "$$$", "ÿ", "﻿",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice(FRAGMENTS) for _ in range(rng.randrange(30))) for _ in range(1500)]
    return [*mixed, None, "", "a" * 5000, "x y" * 20_000, "same", "same"]


def test_files_give_back_every_id(spark, texts, tmp_path):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    rows = [(3 * i, text, "x") for i, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), str(tmp_path / "f"), f"{FOLDER}/byte_bpe_50k.json")
    start = 0
    checks = {r.doc_id: r for r in token_files.read_token_checksums(spark, str(tmp_path / "f")).collect()}
    whole = {r.doc_id: r.ids for r in token_files.read_token_files(spark, str(tmp_path / "f")).collect()}
    for doc_id, text, _ in sorted(rows):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert bytes(whole[doc_id]) == ids
        assert checks[doc_id][1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_empty_table_of_token_files(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "f"), f"{FOLDER}/byte_bpe_50k.json")
    assert token_files.read_token_files(spark, str(tmp_path / "f")).count() == 0


@pytest.mark.parametrize("used", [1, 2, 3, 700])
def test_code_round_trip_within_the_length_limit(used):
    counts = np.zeros(1000, np.int64)
    counts[:used] = np.minimum(2.0 ** np.arange(used), 1e15).astype(np.int64)  # would need very long code words
    lengths = huffman.code_lengths(counts, 12)
    assert lengths.max() <= 12 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    ids = np.random.default_rng(2).integers(0, used, 10_001)
    coded, checkpoints = huffman.encode(ids, lengths, huffman.code_words(lengths))
    assert (huffman.Decoder(lengths).decode(coded, checkpoints, len(ids)) == ids).all()


def test_pieces_match_the_library(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pieces.encode_documents(docs, f"{FOLDER}/piece_bpe_32k.model").collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.matches_library and row.ids == ids
        assert row.decoded == (library.decode(ids) if ids else "")
    assert pieces.token_ids(docs.limit(0)).count() == 0


def test_ids_that_differ_from_the_library_raise_an_error(spark, tmp_path):
    # this made-up vocabulary folds case, which only the library does
    model, words = io.BytesIO(), ["one two three four", "five six seven eight"] * 20
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(words), model_writer=model, model_type="bpe", vocab_size=290, byte_fallback=True, normalization_rule_name="nmt_nfkc_cf"
    )
    file = tmp_path / "folding.model"
    file.write_bytes(model.getvalue())
    docs = spark.createDataFrame([(1, "one two"), (2, "ONE two")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert pieces.token_ids(docs.where("doc_id = 1"), str(file)).count() == 1
    for encoded in (pieces.token_ids(docs, str(file)), pieces.document_piece_digests(spark, str(tmp_path), str(file))):
        with pytest.raises(Exception, match="document 2 differ"):
            encoded.collect()
