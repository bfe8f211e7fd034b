"""Token files against the tokenizer library, and the range coder on rows that the tests make up."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from folders import sf_dir
from repeatlens.llm import range_coder, token_files
from repeatlens.llm.byte_pairs import tokenizer_path

# Made-up texts with what real ones seldom have: nothing, special tokens, other scripts, letters that change when lower-cased or composed.
ODD = [
    (5, None), (3, ""), (9, " \t\n\x0b\x0c\r "), (1, "Don't STOP 'S 's x'S"), (2, "a<|endoftext|>b <|startoftext|> C"), (2, "ΣΑΣ İstanbul ẞ K ſ"),
    (4, "é ́e ạ́ ﬁ ½²³ Ⅷ"), (7, "a\x00b\x1cc\x1dd\x85e\xa0f g​h　i"), (8, "漢字 かな 😀 é"), (10, "long " * 30000), (None, "no id"), (6, "x_y-1.5% ^ a^b ^^ ^"),
]


@pytest.fixture(scope="module", params=["odd rows", "odd", "sf0.001"])
def docs(request, spark):
    if request.param == "odd rows":  # with further columns whose names the files use themselves
        return spark.createDataFrame([(i, t, "x", 1) for i, t in ODD], "doc_id long, text string, data string, part int")
    return spark.read.parquet(f"{sf_dir(request.param)}/documents.parquet")


def test_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    rows = sorted(((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want, start = [], 0
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, zlib.crc32(ids.tobytes())))
        start += len(ids)
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json"), block_ids=1000)
    found = token_files.read_token_files(spark, folder).collect()
    assert [(r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in sorted(found, key=lambda r: r["start"])] == want


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("bound", [1, 2, 300, 49_408, range_coder.MAX_IDS])
@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 129, 5000, 300_000])
def test_blocks_come_back(n, bound):
    random = np.random.default_rng(n + bound)
    skewed = (bound * random.random(n) ** 8).astype(np.int64)
    for ids in (random.integers(0, bound, n), skewed, np.full(n, bound - 1), np.arange(n) % bound):
        assert np.array_equal(range_coder.decode_block(range_coder.encode_block(ids)), ids)


def test_repetition_is_coded_short_and_damage_is_found():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 700), 300)
    block = range_coder.encode_block(ids)
    assert len(block) < len(ids) / 2
    broken = bytearray(block)
    broken[len(block) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_block(bytes(broken))
    with pytest.raises(ValueError):
        range_coder.encode_block(np.array([range_coder.MAX_IDS]))
