"""Tests for subword sampling, checked against exhaustive path enumeration, and for lossless round trips."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from supplylake.frames import create_local_dataframe
from supplylake.llm.jobs import resolve_tokenizer_path
from supplylake.llm.piece_lattice import PieceLattice
from supplylake.llm.pieces import decode_pieces, encode_pieces
from tests.compare import assert_rows_equal
from tests.llm import prose


def test_paths_are_sampled_in_proportion_to_their_probability():
    piece_probs = {
        " ": 0.2,
        "a": 0.1,
        "b": 0.1,
        "ab": 0.3,
        " a": 0.05,
        "ba": 0.15,
        "bab": 0.1,
    }
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in piece_probs
    ]
    lattice = PieceLattice(
        vocabulary, np.log([1e-9] * 256 + list(piece_probs.values())), list(range(256))
    )

    def enumerate_paths(suffix: str) -> list[tuple]:
        paths = [
            (piece, *path)
            for piece in piece_probs
            if suffix.startswith(piece)
            for path in enumerate_paths(suffix[len(piece) :])
        ]
        return paths if suffix else [()]

    weights = {
        path: math.prod(map(piece_probs.get, path)) ** 0.7
        for path in enumerate_paths(" abab ab")
    }
    samples = lattice.sample(
        pa.array(["abab ab"] * 40_000), np.arange(40_000), alpha=0.7
    ).to_pylist()
    counts = Counter(
        tuple(vocabulary[piece_id].decode() for piece_id in ids) for ids in samples
    )
    assert counts.keys() == weights.keys()
    for path, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(counts[path] - expected) < 4.5 * expected**0.5


def test_round_trip_is_lossless_with_both_decoders(documents):
    rng = random.Random(13)
    texts = [
        "",
        " ",
        "  two  spaces ",
        "\n\t\r\x00",
        "<s></s><unk><0x41>",
        "a▁b",
        "ﬁ①e\u0301",
        "😀𠜎 中文",
        "z" * 3000,
    ]
    texts += [
        " " * 100,
        prose.text(rng, 50_000),
        "".join(chr(rng.randrange(1, 0x2500)) for _ in range(2000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, None)]
    encoded_df = encode_pieces(documents(rows, "ids", "seed"), resolve_tokenizer_path())
    decoded_rows = decode_pieces(encoded_df, resolve_tokenizer_path()).collect()

    assert {row.doc_id: row.text for row in decoded_rows} == dict(rows)
    assert all(
        row.lossless and row.n_pieces == len(row.ids or ()) for row in decoded_rows
    )
    reference_tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path())
    assert all(
        reference_tokenizer.decode(row.ids) == row.text
        for row in decoded_rows
        if row.ids is not None
    )


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(documents):
    text = prose.text(random.Random(14), 80)

    def sample_ids(rows, seed: int = 0) -> list[list[int]]:
        encoded_df = encode_pieces(documents(rows), resolve_tokenizer_path(), seed=seed)
        return [row.ids for row in encoded_df.orderBy("doc_id").collect()]

    first, duplicate, other, *_ = sample_ids(
        [(9, "filler " * 99), (1, text), (1, text), (2, text), (8, text[:50])]
    )
    assert [first] == [duplicate] == sample_ids([(1, text)])
    assert first != other and [first] != sample_ids([(1, text)], seed=1)


def test_decoding_skips_control_and_invalid_ids(spark):
    letter_id, lead_byte_id = (3 + byte for byte in b"A\xc3")
    rows = [([1, letter_id, None, -4, 10**6, 2], "old"), ([lead_byte_id], "old")]
    encoded_df = create_local_dataframe(spark, rows, "ids ARRAY<INT>, text STRING")
    assert_rows_equal(
        decode_pieces(encoded_df, resolve_tokenizer_path()).select("text"),
        [("A",), ("\ufffd",)],
    )


def test_empty_input_returns_no_rows(documents):
    assert (
        decode_pieces(
            encode_pieces(documents([]), resolve_tokenizer_path()),
            resolve_tokenizer_path(),
        ).collect()
        == []
    )
