"""Compare the transducers with the sentencepiece library on a public model and on synthetic models."""

import os
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.pieces.decoder import Decoder
from flagfall.llm.pieces.grammars import UnigramGrammar
from flagfall.llm.pieces.model import Algorithm, PieceType, PieceModel
from flagfall.llm.pieces.tokenizer import DEFAULT_MODEL, Tokenizer
from flagfall.llm.pieces.transducer import Encoder
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)

FRAGMENTS = st.sampled_from(
    [*" \n\r▁é語😀Ёс", "  ", "<s>", "the", "ing", "aaa", "123", "=="]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=25).map("".join)


class CompiledModel:
    """A model loaded both as transducers and as a reference SentencePieceProcessor."""

    def __init__(self, model_proto):
        model = PieceModel.parse(model_proto)
        self.encoder = Encoder(model)
        self.decoder = Decoder(model)
        self.unigrams = UnigramGrammar(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

    def breaks_a_tie_apart(self, text):
        """Return whether the encoders pick different paths of equal weight. Library tie-breaking depends on rounding."""
        paths = self.encoder.encode([text])[0].as_py(), self.library.encode(text)
        weight, library_weight = (
            self.unigrams.weights(None, np.array(path, int)).sum() for path in paths
        )
        return (
            paths[0] != paths[1]
            and len(set(map(self.library.decode, paths))) == 1
            and weight == pytest.approx(library_weight)
        )

    def assert_agree_on(self, texts):
        encoded = self.encoder.encode(texts).to_pylist()
        assert encoded == self.library.encode(texts, num_threads=1)
        assert [self.decoder.decode(np.array(ids, int)) for ids in encoded] == list(
            map(self.library.decode, encoded)
        )


def encode_proto_field(field_number, value):
    """Serialise a single protocol buffer field."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_random_model(
    seed,
    algorithm,
    byte_fallback=False,
    dummy_prefix=True,
    collapse_spaces=True,
    normaliser=b"",
    more=(),
):
    """Serialise a model of random pieces with frequent score ties. Odd seeds also produce pieces that span words."""
    generator = TextGenerator(seed)
    candidates = {
        "".join(generator.choices("abc▁", k=generator.randint(2, 4))) for _ in range(90)
    }
    texts = [
        *"abc▁",
        *sorted(text for text in candidates if seed % 2 or "▁" not in text.lstrip("▁")),
    ]
    pieces = [("<unk>", 0.0, PieceType.UNKNOWN), ("<s>", 0.0, PieceType.CONTROL), *more]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -float(generator.randint(1, 12)), PieceType.NORMAL) for text in texts
    ]
    piece_fields = [
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + encode_proto_field(2, score)
            + encode_proto_field(3, kind),
        )
        for text, score, kind in pieces
    ]
    trainer_spec = encode_proto_field(3, algorithm) + encode_proto_field(
        35, byte_fallback
    )
    whitespace_spec = encode_proto_field(3, dummy_prefix) + encode_proto_field(
        4, collapse_spaces
    )
    return b"".join(
        [
            *piece_fields,
            encode_proto_field(2, trainer_spec),
            encode_proto_field(3, normaliser + whitespace_spec),
        ]
    )


@pytest.fixture(scope="module")
def public():
    return CompiledModel(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_public_model_matches_sentencepiece(public, texts):
    public.assert_agree_on(texts)


def test_long_unbroken_runs_match_sentencepiece(public):
    public.assert_agree_on(
        [
            "a" * 20_000,
            " " * 5_000,
            "".join(TextGenerator(1).words(20_000)),
            *(" " * n for n in range(40)),
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(3, 300) | st.integers(259, 31_999) | st.just(0), max_size=12)
)
def test_decoding_arbitrary_ids_matches_sentencepiece(public, ids):
    assert public.decoder.decode(np.array([1, *ids, 2])) == public.library.decode(
        [1, *ids, 2]
    )


@pytest.mark.parametrize("algorithm", [Algorithm.UNIGRAM, Algorithm.BPE])
def test_random_models_match_sentencepiece(algorithm):
    generator = TextGenerator(2)
    texts = [
        "".join(generator.choices("aaabbcc  ▁é", k=generator.randrange(30)))
        for _ in range(300)
    ]
    for seed, *options in product(
        range(4), [False, True], [False, True], [False, True]
    ):
        CompiledModel(make_random_model(seed, algorithm, *options)).assert_agree_on(
            texts
        )


def test_applies_character_map_before_encoding():
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", escape_whitespaces=True
    )
    compiled = CompiledModel(
        make_random_model(
            0,
            Algorithm.UNIGRAM,
            True,
            normaliser=normaliser.serialized_normalizer_spec(),
        )
    )
    compiled.assert_agree_on(["ＡＢｃ\tﬁ  e\u0301\x01 ½\u3000ｶﾞ😀\n", "\x01"])


@pytest.mark.parametrize("algorithm", [Algorithm.UNIGRAM, Algorithm.BPE])
def test_user_defined_pieces_match_sentencepiece(algorithm):
    user_symbols = ["<sep>", "<sep>a", "p>b<", "abcab", "\n", "Ａ!", "▁▁▁▁▁", "▁<x>"]
    user_pieces = [(text, 0.0, PieceType.USER_DEFINED) for text in user_symbols]
    generator = TextGenerator(4)
    fragments = [*"aabbcc   éＡ", *user_symbols, "<se", "b<", "<x>"]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(16)))
        for _ in range(300)
    ]
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", escape_whitespaces=True
    )
    for seed, *options in product(
        range(2), *[[False, True]] * 3, [b"", normaliser.serialized_normalizer_spec()]
    ):
        compiled = CompiledModel(
            make_random_model(seed, algorithm, *options, more=user_pieces)
        )
        comparable_texts = [
            text
            for text in texts
            if algorithm == Algorithm.BPE or not compiled.breaks_a_tie_apart(text)
        ]
        compiled.assert_agree_on(comparable_texts)
        assert len(comparable_texts) > 0.9 * len(texts)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(
            make_random_model(
                0, Algorithm.BPE, more=[("<a b>", 0.0, PieceType.USER_DEFINED)]
            )
        )
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(
            make_random_model(0, Algorithm.BPE, more=[("abcab", 0.0, PieceType.UNUSED)])
        )
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(b'{"version": "1.0"}')


def test_edge_case_rows_round_trip(spark, public):
    texts = [
        None,
        "",
        " ",
        "<s> twice",
        "<s> twice",
        "\x00\ufeff😀",
        TextGenerator(3).prose(100_000),
        "▁",
    ]
    tokenizer = Tokenizer(spark)
    encoded = tokenizer.encode(with_clashing_columns(make_documents(spark, texts)))
    rows = sorted(encoded.collect())
    assert rows[0] == (0, None, None, None)
    assert [row.token_ids for row in rows[1:]] == public.library.encode(texts[1:])
    assert [row.lossless for row in rows[1:]] == [True] * 6 + [False]
    assert [row.text for row in sorted(tokenizer.decode(encoded).collect())] == [
        *texts[:-1],
        " ",
    ]
    assert tokenizer.encode(make_documents(spark, [])).isEmpty()
    with pytest.raises(Exception, match="only the ids"):
        tokenizer.decode(
            table(spark, "doc_id long, token_ids array<int>", [(1, [None, 32_000])])
        ).collect()


def test_sample_token_ids_match_sentencepiece(spark, sample, public):
    expected = {
        doc["doc_id"]: public.library.encode(doc["text"])
        for doc in read_sample_rows(sample, "documents")
    }
    rows = queries.tokenized_documents(spark, sample).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)
