import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from roadband.llm.piece_encoding import (
    PieceEncoder,
    decode_ids,
    decode_pieces,
    encode_pieces,
)
from roadband.llm.piece_model import DEFAULT_MODEL, PieceType, load_piece_model
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, prose, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def search():
    return PieceEncoder(load_piece_model())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\tae=-.<s>0é的😀"), min_size=1, max_size=6))
def test_encoding_arbitrary_text_matches_sentencepiece(search, library, texts):
    assert search.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_random_piece_sequences_matches_sentencepiece(search, library):
    rng = random.Random(5)
    texts = [library.decode(rng.choices(range(259, 32_000), k=6)) for _ in range(5000)]
    assert search.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 31_999) | st.integers(3, 300), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(library, ids):
    assert decode_ids(load_piece_model(), pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids)
    ]


def write_synthetic_model(path: Path, model_type: int, **normaliser_options) -> str:
    """Write an untrained SentencePiece model with random scores and no byte fallback, and return its path."""
    rng, proto = random.Random(6), ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.normalizer_spec.MergeFrom(
        type(proto.normalizer_spec)(name="identity", **normaliser_options)
    )
    proto.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    multi_char_pieces = {
        "".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(90)
    }
    for piece in [*"abc▁", *sorted(multi_char_pieces)]:
        proto.pieces.add(piece=piece, score=-rng.randint(1 << 10, 1 << 14) / 1024)
    path.write_bytes(proto.SerializeToString())
    return str(path)


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("squeezes", [True, False])
def test_encoding_with_synthetic_models_matches_sentencepiece(
    tmp_path, model_type, squeezes
):
    path = write_synthetic_model(
        tmp_path / "model",
        model_type,
        remove_extra_whitespaces=squeezes,
        add_dummy_prefix=squeezes,
    )
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("aabbcc  z", k=rng.randint(0, 25))) for _ in range(1000)
    ]
    actual = PieceEncoder(load_piece_model(path)).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=path).encode(texts)


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_character_map_normalisation_matches_sentencepiece(tmp_path, rules):
    spec = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    ).normalizer_spec
    path = write_synthetic_model(
        tmp_path / "model",
        TrainerSpec.UNIGRAM,
        precompiled_charsmap=spec.precompiled_charsmap,
    )
    rng = random.Random(17)
    characters = "abcAＡｂ℀ﬃ¨ｶﾞ각\u1100\u1161\u0301\u0323 \t\n\u00a0\u200b\x00\x01▁"
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    model = load_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    normalised = [
        text.replace(" ", "▁")
        for text in model.normaliser.apply(pa.array(texts)).to_pylist()
    ]
    assert normalised == reference.normalize(texts)
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == reference.encode(
        texts
    )


def test_breaks_segmentation_ties_by_longest_last_piece(tmp_path):
    proto = ModelProto()
    proto.normalizer_spec.add_dummy_prefix = False
    proto.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    for piece in ("a", "b", "c", "▁", "ab", "bc"):
        proto.pieces.add(piece=piece, score=-1)
    (tmp_path / "model").write_bytes(proto.SerializeToString())
    assert PieceEncoder(load_piece_model(f"{tmp_path}/model")).encode(
        pa.array(["abc"])
    ).to_pylist() == [[1, 6]]


def test_rejects_word_level_model(tmp_path):
    with pytest.raises(ValueError, match="not supported"):
        load_piece_model(write_synthetic_model(tmp_path / "model", TrainerSpec.WORD))


def test_round_trips_edge_case_rows(spark, library):
    model = load_piece_model()
    texts = [
        None,
        "",
        " ",
        "<s> twice",
        "<s> twice",
        prose(random.Random(8), 100_000, "cc"),
        "ab" * 3000,
    ]
    encoded_df = encode_pieces(table(spark, [(None, text) for text in texts]), model)
    result = decode_pieces(encoded_df, model, text_column="decoded").cache()
    expected = [
        (text, None if text is None else library.encode(text), text) for text in texts
    ]
    assert_rows_equal(result.select("text", "ids", "decoded"), expected)
    assert_extra_columns_unchanged(result)
    assert rows(decode_pieces(encode_pieces(table(spark, []), model), model)) == []


def test_verify_flags_round_trip_failures(spark):
    docs_df = table(
        spark,
        [(1, "a b"), (2, None), (3, "a▁b")],
        "doc_id bigint, text string, Round_Trip string",
    )
    verified_df = encode_pieces(docs_df, load_piece_model(), verify=True)
    assert rows(verified_df.select("doc_id", "round_trip")) == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_decodes_null_control_and_out_of_range_ids(library):
    hello_ids = library.encode("hello")
    id_lists = pa.array(
        [None, [], [1, None, *hello_ids, 2], [-5], [10**6]], pa.list_(pa.int32())
    )
    assert decode_ids(load_piece_model(), id_lists) == [
        None,
        "",
        "hello",
        *[library.decode([0])] * 2,
    ]
