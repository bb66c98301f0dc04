import os
import zlib

import numpy as np
import pytest

from dasymetry.llm import token_files as tf
from dasymetry.llm.queries import token_id_files
from tests.llm.helpers import docs, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a  b", "a   b \n c  ", "\n\nx", "don't stop.\nÉtre façon, “quoted” text", "x  y   z",
         "日本語 text ؟ ١٢٣", "tab\t end \t", "line one\nline two\n\nline four", "A1b2 --> c3|d4 !", "é\n", ".\n.", "a\r\nb c",
         "x" * 3000, prose(1, 4000)]


def test_encoder_gives_the_library_ids():
    encoder = tf.Encoder(TOKENIZER)
    for text in [*TEXTS, *TEXTS]:
        assert encoder.encode(text or "").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_give_back_every_document(spark, tmp_path, monkeypatch):
    docs(spark, TEXTS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(token_id_files(spark, str(tmp_path)).collect())
    plain = tf.Encoder(TOKENIZER).tokenizer
    before = 0
    for r, text in zip(rows, TEXTS, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"]) == (before, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        before += len(ids)


@pytest.mark.parametrize("counts", [[1], [5, 1], [1, 1, 2, 4, 8, 16, 32, 64], list(range(1, 2000))])
def test_codes_round_trip_and_keep_the_limit(counts):
    ids = np.arange(len(counts)) * 3
    lengths = tf.code_lengths(np.array(counts))
    assert lengths.max() <= tf.MAX_BITS and (2.0 ** -lengths).sum() <= 1
    stream = np.random.default_rng(1).choice(ids, 5000).astype(np.uint32)
    book = tf.Codebook(ids, lengths)
    for n in (1, 255, 256, 257, 5000):
        assert (book.unpack(*book.pack(stream[:n]), n) == stream[:n]).all()


def test_short_limit_gives_the_best_code():
    # Unlimited Huffman lengths would be 5, 5, 4, 3, 2, 1.
    assert sorted(tf.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 3).tolist()) == [2, 2, 3, 3, 3, 3]


def test_no_documents(spark, tmp_path):
    docs(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_id_files(spark, str(tmp_path)).collect() == []
