"""Token files and edit-aware counts against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickpulse.llm import token_counts
from clickpulse.llm.encoding import PieceEncoder, tokenizer_json
from clickpulse.llm.token_files import read_token_files, with_checksum, write_token_files
from clickpulse.llm.words import WHITE_SPACE, hashed_words


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(n, seed=3):
    rng = random.Random(seed)
    parts = [*"abcS'.,12 \n\té̈ñß€“  x-=", "'s", "'re", "İ", "Σ", "≠", "<|endoftext|>", "\x1f", "漢"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_pieces_give_the_tokenizers_ids(path):
    tokenizer, encoder = Tokenizer.from_file(path), PieceEncoder(tokenizer_json(path))
    texts = [*odd_texts(3000), None, ""]
    ids, at = encoder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert encoder.count(pa.array(texts)).tolist() == np.diff(at).tolist()


def test_long_words_that_sums_confuse():
    # Thue-Morse words: as polynomials, both have the same value modulo 2**64 for any odd base.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    assert len(set(hashed_words(pa.array(words), WHITE_SPACE)[0].tolist())) == 2


def test_trees_count_special_tokens_as_the_tokenizer_does(spark, path):
    tokenizer = Tokenizer.from_file(path)
    texts = ["a <|startoftext|> b", "<|endoftext|>" * 3, "word " * 900 + "<|endoftext|> x <|endof", "text|> <|endoftext|>", *odd_texts(200)]
    edits = [(0, 0, "<|endof"), (0, 2, "text|>")]
    docs = spark.createDataFrame([(i, t, edits) for i, t in enumerate(texts)], "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    trees = token_counts.with_token_tree(docs, path)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert all(r.token_tree.tokens[1] == count(r.text) for r in trees.collect())
    for row in token_counts.recount_edited(trees, path).collect():
        assert row.token_tree.tokens[1] == count(row.text)


def test_byte_level_tokenizer_with_spaces_is_refused():
    with pytest.raises(ValueError):
        PieceEncoder(tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_token_files_round_trip(spark, path, scratch):
    tokenizer = Tokenizer.from_file(path)
    docs = [(i * 7 % 101, t, "s", 5) for i, t in enumerate(odd_texts(90))] + [(500, None, None, None), (500, "x y", "s", 1), (None, "z", "s", 1)]
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string, source string, ids int"), f"{scratch}/t", path, files=4)
    tokens = read_token_files(spark, f"{scratch}/t")
    rows = tokens.orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((d[0] for d in docs), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    expected = {(i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for i, t, _, _ in docs}
    assert {(r.doc_id, *r["ids"]) for r in rows} == expected
    sums = {r.start: r.ids_crc32 for r in with_checksum(tokens).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows}
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", path)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_edited_counts_equal_full_counts(path, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_BYTES", 16)
    encoder, rng = PieceEncoder(tokenizer_json(path)), random.Random(2)
    text = lambda n: "".join(rng.choice("abcS'., \n é12") for _ in range(n))
    for _ in range(500):
        before = text(rng.randint(0, 120))
        tree = next(token_counts._stretches(encoder, pa.array([before])))
        places = sorted(rng.randint(0, len(before) + 2) for _ in range(4))
        after, changed = token_counts.apply_edits(before, tree, [(*places[:2], text(4)), (*places[2:], text(3))])
        for leaf in changed:
            first, size = tree.first_char(leaf), tree.chars[tree.width + leaf]
            tree.set(leaf, size, int(encoder.count(pa.array([after[first : first + size]]))[0]))
        assert (tree.chars[1], tree.tokens[1]) == (len(after), int(encoder.count(pa.array([after]))[0]))


def test_recount_of_odd_rows(spark, path):
    rows = [(1, "one two", [(0, 3, "three"), (7, 7, None)]), (2, None, None), (3, None, [(0, 0, "new")]), (4, "", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    out = token_counts.recount_edited(token_counts.with_token_tree(docs, path), path).orderBy("doc_id").collect()
    assert [(r.text, r.token_tree.tokens[1]) for r in out] == [("three two", 2), (None, 0), ("new", 1), ("", 0)]
