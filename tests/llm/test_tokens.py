"""Token operators against the tokenizers library, on texts invented for the tests."""

import json

import numpy as np
import pytest
from tokenizers import Tokenizer

from chargeline.llm import pieces
from chargeline.llm.bpe import BYTE_TOKENIZER, BytePairEncoder, decode_ids, encode_texts
from chargeline.llm.packing import TierPacker, pack_documents, step_groups
from chargeline.llm.token_archive import read_token_archives, write_token_archives
from chargeline.llm.token_counts import LongestMatch, count_tokens
from chargeline.llm.tokenizer import LETTERS, MARKS, PLAIN_WORD, WORD_TOKENIZER, read_tokenizer, word_encoder

TEXTS = [None, "", " ", "One text, and ONE more.\n\nIt's 12 o'clock!", "a  b\t\tc \x85 d\x1ce   ", "été ΑΣ Σ 日本語 ́x",
         "<|endoftext|>tail<|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaaaaa", "the same text", "the same text", "word " * 3000, "x" * 5000]
DOCS = [(i * 3, t) for i, t in enumerate(TEXTS)]
EDGES = "doc_id long, text string, tokens string"  # a column with the name of an output


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in DOCS], EDGES).repartition(3)


def library(name, texts=TEXTS):
    return [e.ids for e in Tokenizer.from_str(read_tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    definition = read_tokenizer(WORD_TOKENIZER)
    for block, keep in ((pieces.BLOCK_CHARS, 1000), (40, 3)):
        monkeypatch.setattr(pieces, "BLOCK_CHARS", block)
        words, pairs = word_encoder.__wrapped__(definition), BytePairEncoder(read_tokenizer(BYTE_TOKENIZER))
        words.slots.keep = pairs.pieces.slots.keep = keep
        assert [i.tolist() for i in words.ids(TEXTS)] == library(WORD_TOKENIZER)
        assert [i.tolist() for i in pairs.encode(TEXTS)] == library(BYTE_TOKENIZER)


@pytest.mark.parametrize("cut", [None, "[a-m]+"])
def test_plain_words_get_the_ids_of_the_whole_tokenizer(cut):
    definition = json.loads(read_tokenizer(WORD_TOKENIZER))
    if cut:  # a tokenizer that cuts within words
        definition["pre_tokenizer"]["pretokenizers"].insert(0, {"type": "Split", "pattern": {"Regex": cut}, "behavior": "Isolated", "invert": False})
    definition, rng = json.dumps(definition), np.random.default_rng(1)
    plain = ["".join(rng.choice(list(LETTERS), n)) + m for n in range(1, 12) for m in ["", *MARKS]]
    other = ["", "don't", "J\u030c", "a\u0301.", "x..", "(x)", "12.", "ªº", "Σ", "İ", "a\tb", "a.b"]
    assert all(map(PLAIN_WORD.fullmatch, plain)) and not any(map(PLAIN_WORD.fullmatch, other))
    words = [w for pair in zip(plain, other * 6, strict=False) for w in pair]
    expected = [e.ids for e in Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)]
    assert list(word_encoder.__wrapped__(definition).encode(words)) == expected


def test_bpe_round_trip(spark, docs):
    definition = read_tokenizer(BYTE_TOKENIZER)
    encoded = encode_texts(docs, definition)
    assert {r.doc_id: r.ids for r in encoded.collect()} == dict(zip([i for i, _ in DOCS], library(BYTE_TOKENIZER), strict=True))
    assert {r.doc_id: r.text for r in decode_ids(encoded, definition).collect()} == {i: t or "" for i, t in DOCS}
    assert encode_texts(docs.limit(0), definition).count() == 0


def test_token_archives(spark, docs, scratch):
    write_token_archives(docs, scratch + "/all", read_tokenizer(WORD_TOKENIZER), end_id=2)
    start, want = 0, []
    for (doc_id, _), ids in zip(DOCS, library(WORD_TOKENIZER), strict=True):
        want.append((doc_id, start, len(ids) + 1, [*ids, 2]))
        start += len(ids) + 1
    read = lambda only=None: sorted((r.doc_id, r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) for r in read_token_archives(spark, scratch + "/all", only).collect())
    assert read() == want
    assert read([9, 12, 1000]) == [w for w in want if w[0] in (9, 12)]
    write_token_archives(docs.limit(0), scratch + "/none", read_tokenizer(WORD_TOKENIZER), end_id=2)
    assert read_token_archives(spark, scratch + "/none").count() == 0


def test_packing_places_every_id_once(spark, docs):
    rows = pack_documents(docs, read_tokenizer(WORD_TOKENIZER), end_id=1).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length and len(whole.setdefault(r.doc_id, [])) == r.start
        whole[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append(r)
    assert whole == {i: [*ids, 1] for (i, _), ids in zip(DOCS, library(WORD_TOKENIZER), strict=True)}
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        size = sum(r.length for r in parts)
        assert size == parts[0].sequence_tokens <= 2048 and size & (size - 1) == 0


def test_gaps_are_filled_and_steps_balanced():
    packer = TierPacker()
    for doc, length in enumerate([1500, 1500, 1800, 500, 300, 700, 100, 60, 40] * 20):
        assert not list(packer.route(doc, length))
    windows = list(packer.windows())
    assert all(sum(p.length for p in w) in packer.tiers for w in windows)
    assert sum(packer.tokens.values()) < 2048
    steps = step_groups(windows, per_step=8)
    assert max(map(steps.count, set(steps))) <= 8


def test_greedy_word_pieces(spark, docs):
    vocabulary = [b"a", b"ab", b"bcd", b"c", b"abcde", b"d"]

    def brute(word):
        pieces = 0
        while word:
            n = max((len(v) for v in vocabulary if word.startswith(v)), default=0)
            if not n:
                return 1
            word, pieces = word[n:], pieces + 1
        return pieces

    match, rng = LongestMatch(vocabulary), np.random.default_rng(1)
    for n in rng.integers(0, 12, 500):
        word = bytes(rng.choice(list(b"abcde"), n).tolist())
        assert match.count(word) == brute(word)
    counts = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, read_tokenizer(BYTE_TOKENIZER)).collect()}
    assert counts[0] == counts[3] == counts[6] == (0, 0) and counts[24] == counts[27] == (3, 3)
    assert len(counts) == len(DOCS)
