"""Byte-level BPE backed by a SentencePiece model built directly from the merge ranks.

SentencePiece merges the adjacent pair whose combined piece has the highest score. Mapping each
byte to one character and scoring each piece by its negative rank makes this equivalent to
byte-level BPE. No training is required.
"""

import base64
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillhouse.functions.columns import column
from tillhouse.llm.arrays import (
    segment_offsets,
    to_flat_bytes,
    from_flat_bytes,
    to_list_array,
    slice_by_size,
)
from tillhouse.llm.frames import Shared, make_arrow_udf, text_or_empty

# Pre-tokenizer pattern of common byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes map to the 256 code points starting here, none of which SentencePiece treats specially.
_FIRST_CODE_POINT = 0x100
# The next code point appears in no merge, so it can separate pre-tokens encoded in a single call.
_SEPARATOR_CODE_POINT = _FIRST_CODE_POINT + 256
_CHARS_PER_CALL = 256
_BYTES_PER_CHUNK = 1 << 21


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded piece and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def build_sentencepiece_model(pieces: Sequence[bytes]) -> bytes:
    """Build a serialised BPE model whose ids are indices into `pieces`, given in rank order."""
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    for rank, piece in enumerate(pieces):
        model.pieces.add(
            piece="".join(chr(_FIRST_CODE_POINT + byte) for byte in piece), score=-rank
        )
    model.pieces.add(piece=chr(_SEPARATOR_CODE_POINT), score=-len(pieces))
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class Tokenizer:
    """Converts Arrow arrays of text to and from token ids. Create one with `build_tokenizer`."""

    def __init__(
        self, pieces: pa.Array, ids: np.ndarray, model: bytes, pattern: str
    ) -> None:
        self._pieces = pieces
        self._ids = ids
        self._model = model
        self._pattern = regex.compile(pattern)
        self._places = np.full(ids[-1] + 2, -1, np.int32)
        self._places[ids] = np.arange(len(ids))

    @cached_property
    def _merger(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. BPE runs once per distinct pre-token in a chunk."""
        encoded = []
        for chunk in slice_by_size(to_flat_bytes(texts)[1], _BYTES_PER_CHUNK):
            matches = [self._pattern.findall(text) for text in texts[chunk].to_pylist()]
            pre_tokens = pa.array(matches, pa.list_(pa.string()))
            distinct = pre_tokens.values.dictionary_encode()
            piece_indices = self._merged(distinct.dictionary.cast(pa.binary())).take(
                distinct.indices
            )
            ids = self._ids[piece_indices.values.to_numpy()]
            encoded.append(
                pa.ListArray.from_arrays(
                    piece_indices.offsets.take(pre_tokens.offsets), ids
                )
            )
        return pa.concat_arrays(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        piece_indices = self._places[ids.clip(-1, len(self._places) - 1)]
        pieces = self._pieces.take(pa.array(piece_indices, mask=piece_indices < 0))
        data, sizes = to_flat_bytes(pieces.fill_null("�".encode()))
        list_offsets = segment_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return from_flat_bytes(data, np.diff(segment_offsets(sizes)[list_offsets]))

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        data, sizes = to_flat_bytes(pre_tokens)
        code_points = np.insert(
            data.astype("<u2") + _FIRST_CODE_POINT,
            np.cumsum(sizes),
            _SEPARATOR_CODE_POINT,
        )
        text = code_points.tobytes().decode("utf-16-le")
        offsets = segment_offsets(sizes + 1)
        merged = []
        for chunk in slice_by_size(sizes + 1, _CHARS_PER_CALL):
            merged += self._merger.encode(
                text[offsets[chunk.start] : offsets[chunk.stop]]
            )
        piece_indices = np.array(merged, np.int32)
        is_separator = piece_indices == len(self._pieces)
        merged_lists = to_list_array(
            piece_indices[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )
        # A pre-token found in the vocabulary is one token, even if no merge sequence produces it.
        vocab_indices = pc.index_in(pre_tokens, self._pieces)
        singleton_lists = to_list_array(
            vocab_indices.fill_null(0), np.ones(len(vocab_indices), np.int32)
        )
        selection = np.arange(len(vocab_indices)) + len(
            vocab_indices
        ) * vocab_indices.is_valid().to_numpy(False)
        return pa.concat_arrays([merged_lists, singleton_lists]).take(selection)


def build_tokenizer(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a tokenizer that uses the ranks as token ids. All 256 bytes must have a rank."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    pieces = sorted(ranks, key=ranks.get)
    ids = np.array([ranks[piece] for piece in pieces], np.int32)
    return Tokenizer(
        pa.array(pieces, pa.binary()), ids, build_sentencepiece_model(pieces), pattern
    )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column encoding each full text, without a shuffle.

    Null or empty text produces no ids, and special token names are treated as plain text. Rows are
    encoded independently, including duplicates. Other columns pass through, but an existing
    `token_ids` is overwritten. Empty input returns an empty DataFrame. Invalid UTF-8 is read as
    the replacement character.
    """
    broadcast_tokenizer = Shared(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.encode(texts)

    # Mark as nondeterministic, or Spark re-encodes for every Python UDF that consumes the ids.
    encode_udf = make_arrow_udf(
        docs.sparkSession, encode, "array<int>"
    ).asNondeterministic()
    return docs.withColumn(
        "token_ids", encode_udf(make_valid_utf8(text_or_empty(text_col)))
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the bytes of each id list, which may end mid-character.

    A null list decodes to empty bytes, and a null or unknown id to the replacement character.
    """
    broadcast_tokenizer = Shared(df.sparkSession, tokenizer)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(id_lists)

    decoded = make_arrow_udf(df.sparkSession, decode, "binary")(column(ids_col))
    return df.withColumn("decoded", decoded)
