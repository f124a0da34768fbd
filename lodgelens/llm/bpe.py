"""Encode and decode DataFrames of text with a byte-level BPE vocabulary.

The output matches the tokenizers library, which only handles normalization and pre-tokenization
here. Encoding uses the backtracking encoder, and decoding uses an offset table into the token bytes.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lodgelens.llm.backtracking import BacktrackingEncoder
from lodgelens.llm.batches import (
    make_arrow_udf,
    from_buffer,
    to_list_array,
    lengths_to_offsets,
    share,
    to_struct_array,
    to_buffer,
    to_list,
)
from lodgelens.llm.columns import sanitize_text, with_struct_fields
from lodgelens.llm.vocabularies import (
    PACKED_ID_DTYPE,
    PieceCache,
    split_before_delimiters,
    encode_pieces,
    pack,
    get_safe_delimiters,
    tokens_to_bytes,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class TextEncoder:
    """Encodes texts as packed ids using the vocabulary and merges of a `.json` tokenizer file."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_config(config)
        self.openers = get_safe_delimiters(config)
        # The cache is not in a reference cycle, so a worker frees it as soon as it drops the encoder.
        self.memo = PieceCache(_PieceEncoder(tokenizer, config))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        return encode_pieces(split_before_delimiters(texts, self.openers), self.memo)


class _PieceEncoder:
    """Splits each piece of text into special tokens and words, and packs their token ids."""

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        model = config["model"]
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.words = BacktrackingEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, pieces: list[str]) -> list[bytes]:
        normalize = (
            self.normalizer.normalize_str if self.normalizer is not None else str
        )
        pre_tokenize = self.splitter.pre_tokenize_str
        encode_word = self.words.encode
        packed = []
        for piece in pieces:
            ids = []
            for part in self.specials.split(piece):
                if part in self.special_ids:
                    ids.append(self.special_ids[part])
                else:
                    for word, _ in pre_tokenize(normalize(part)):
                        ids += encode_word(word)
            packed.append(pack(ids))
        return packed


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or any(
            byte + suffix not in model["vocab"]
            for byte in ByteLevel.alphabet()
            for suffix in suffixes
        )
    ):
        raise ValueError("The tokenizer must be a byte-level BPE with all 256 bytes.")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model[option]]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {sorted(set(unsupported))}")


class TextDecoder:
    """Decodes token ids to text. Token i is stored between offsets i and i + 1 of one buffer."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.unknown = max(tokenizer.get_vocab().values()) + 1
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.unknown + 1)
        ]
        # Without a decoder, the raw token strings are joined with spaces.
        self.separator = b" " if tokenizer.decoder is None else b""
        if self.separator:
            token_bytes = [
                token.encode() + self.separator if token else b"" for token in tokens
            ]
        elif type(tokenizer.decoder).__name__ == "ByteLevel":
            token_bytes = tokens_to_bytes(tokens)
        else:
            raise ValueError(f"Unsupported decoder: {tokenizer.decoder}")
        self.table = from_buffer(
            b"".join(token_bytes),
            lengths_to_offsets(list(map(len, token_bytes))),
            pa.binary(),
        )

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode each row of packed or unpacked token ids to text."""
        if pa.types.is_list(ids.type):
            row_offsets = lengths_to_offsets(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            )
            flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        else:
            data, offsets = to_buffer(ids.fill_null(b""))
            flat_ids = np.frombuffer(data, PACKED_ID_DTYPE)
            row_offsets = offsets // PACKED_ID_DTYPE.itemsize
        data, offsets = to_buffer(self.table.take(np.minimum(flat_ids, self.unknown)))
        texts = to_list(from_buffer(data, offsets[row_offsets], pa.binary()))
        decoded = [
            text.removesuffix(self.separator).decode(errors="replace") for text in texts
        ]
        return pa.array(decoded, pa.string())


def encode_texts(
    documents: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Tokenize `text` without truncation, adding or overwriting `ids` and `n_tokens`.

    `ids` is an integer array or, if `packed`, a binary value of little-endian unsigned 32-bit
    integers. Special tokens in the text map to their ids, but none are inserted, so a null or empty
    text has no ids. Runtime is linear in text length, even for a single long word. Rows are encoded
    independently without a shuffle: duplicates are preserved and empty input produces empty output.
    """
    encoder = share(documents.sparkSession, TextEncoder(tokenizer_path))

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.value.encode(texts)
        data, offsets = to_buffer(ids)
        row_offsets = offsets // PACKED_ID_DTYPE.itemsize
        if not packed:
            ids = to_list_array(
                np.frombuffer(data, PACKED_ID_DTYPE).astype(np.int32), row_offsets
            )
        return to_struct_array(ids=ids, n_tokens=np.diff(row_offsets))

    return_type = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_struct_fields(
        documents, make_arrow_udf(encode, return_type)(sanitize_text())
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed or unpacked `ids` to text, adding or overwriting the `decoded` column.

    Special tokens are included in the output. Null and out-of-vocabulary ids are skipped, a null or
    empty list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD. Each input row
    produces exactly one output row, including long and duplicate rows.
    """
    decoder = share(encoded_df.sparkSession, TextDecoder(tokenizer_path))
    decode_udf = make_arrow_udf(
        lambda ids: to_struct_array(decoded=decoder.value.decode(ids)), "decoded string"
    )
    return with_struct_fields(encoded_df, decode_udf(col("ids")))


def round_trip_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add packed `ids`, `n_tokens` and `decoded`, equivalent to `encode_texts` then `decode_ids`.

    Chaining those two uses two Python workers per task, which swap roles between tasks and lose
    their word caches each time. This function does both steps in a single worker.
    """
    codec = TextEncoder(tokenizer_path), TextDecoder(tokenizer_path)
    broadcast_codec = share(documents.sparkSession, codec)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode(texts)
        n_tokens = (
            pc.binary_length(ids).to_numpy().astype(np.int64)
            // PACKED_ID_DTYPE.itemsize
        )
        return to_struct_array(ids=ids, n_tokens=n_tokens, decoded=decoder.decode(ids))

    return_type = "ids binary, n_tokens long, decoded string"
    return with_struct_fields(
        documents, make_arrow_udf(round_trip, return_type)(sanitize_text())
    )
