import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorewright.llm import token_files as tf
from scorewright.llm import tokens
from scorewright.llm.tokens import TextEncoder, tokenizer_json
from tests.llm.samples import documents, odd_documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_ids(tokenizer, texts):
    encoder = Tokenizer.from_str(tokenizer)
    return [encoder.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_tokenizer(name):
    tokenizer = tokenizer_json(name=name)
    pick = random.Random(3)
    signs = [*" \n\t'sdlt.,!?aéÉ1２\u0301Σςσ漢😀\xa0\x1c\x85", "<|endoftext|>", "it's", "  ", "Ġ"]
    texts = odd_texts() + ["", "a  ", "  a", "ΣΑΣ İ ǅ", *("".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(3000))]
    ids, lengths = TextEncoder(tokenizer).encode(pa.array(texts, pa.string()))
    ends = np.cumsum(lengths).tolist()
    assert [ids[end - n : end].tolist() for end, n in zip(ends, lengths)] == plain_ids(tokenizer, texts)
    assert len(TextEncoder(tokenizer).encode(pa.array([], pa.string()))[0]) == 0


def test_texts_are_encoded_alike_in_small_steps(tokenizer, monkeypatch):
    texts = pa.array(odd_texts(), pa.string())
    whole = TextEncoder(tokenizer).encode(texts)
    monkeypatch.setattr(tokens, "TEXT_BYTES_AT_ONCE", 700)
    monkeypatch.setattr(tokens, "PIECES_AT_ONCE", 3)
    steps = TextEncoder(tokenizer).encode(texts)
    assert (steps[0] == whole[0]).all() and (steps[1] == whole[1]).all()


def test_other_kinds_of_tokenizers_are_refused(tokenizer):
    with pytest.raises(ValueError):
        TextEncoder(tokenizer.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))


def test_wavelet_matrix_answers_like_the_plain_sequence():
    pick = np.random.default_rng(1)
    for size, most in ((0, 1), (1, 1), (7, 3), (511, 2), (512, 50_000), (1700, 9)):
        values = pick.integers(0, most, size).astype(np.uint32)
        matrix = tf.WaveletMatrix.build(values)
        assert matrix.values().tolist() == values.tolist()
        for at in range(0, size, 13):
            assert matrix.access(at) == values[at]
        for value in {0, 1, most + 70_000, *values[:5].tolist()}:
            places = np.flatnonzero(values == value).tolist()
            assert matrix.rank(value) == len(places)
            assert matrix.rank(value, size // 2) == sum(p < size // 2 for p in places)
            assert [matrix.select(value, n) for n in range(len(places))] == places
            assert matrix.select(value, len(places)) == matrix.select(value, -1) == -1


def test_shards_give_back_every_token_in_id_order(spark, tokenizer):
    texts = odd_texts() + [prose(i, 50) for i in range(40)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    tf.write_token_shards(documents(spark, texts).repartition(5), path, tokenizer, shard_tokens=3000)
    shards = tf.read_token_shards(spark, path)
    assert shards.count() > 3
    found = sorted(tuple(r) for r in tf.token_digests(shards).collect())
    start, expected = 0, []
    for i, ids in enumerate(plain_ids(tokenizer, texts)):
        data = np.array([*ids, 0], dtype="<u4").tobytes()
        expected.append((i, start, len(ids) + 1, zlib.crc32(data)))
        start += len(ids) + 1
    assert found == expected


def test_odd_rows_and_empty_table(spark, tokenizer):
    docs = odd_documents(spark)
    for table in (docs, docs.limit(0)):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
        tf.write_token_shards(table, path, tokenizer)
        rows = sorted(tf.token_digests(tf.read_token_shards(spark, path)).collect(), key=lambda r: r.start)
        assert len(rows) == table.count()
        assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
