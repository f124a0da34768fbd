"""Tokenizer files, and the places at which a text can be cut without changing its tokens.

Nearly all pieces between such cuts recur, so the operators encode a piece once and remember it.
Ids travel *packed*: as one binary value of little-endian unsigned 32-bit integers per text.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgelens.llm.batches import from_buffer, to_buffer, to_list
from lodgelens.llm.words import TokenizedTexts

PACKED_ID_DTYPE = np.dtype("<u4")

# What a Python worker remembers; about 200 bytes for each piece.
REMEMBERED_PIECES = 680_000
MAX_CACHED_PIECE_LENGTH = 48

# The pattern of vocabularies with word ends. None of its matches holds white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose result for a word doesn't depend on the words around it.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]
_PIECE_SPACE = "▁"
# Cutting these marks off their words leaves far fewer different pieces.
_PUNCTUATION_MARKS = ".,"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def pack(ids: Sequence[int]) -> bytes:
    """Token ids in packed form."""
    return struct.pack(f"<{len(ids)}I", *ids)


def tokens_to_bytes(tokens: Sequence[str]) -> list[bytes]:
    """What the tokens of a byte-level vocabulary stand for.

    Such a vocabulary spells the visible Latin-1 bytes as themselves, and the others in their order
    as the characters from U+0100 on. A token with any other character stands for its own UTF-8.
    """
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_of = {chr(byte): byte for byte in range(256) if byte not in hidden}
    byte_of |= {chr(0x100 + number): byte for number, byte in enumerate(hidden)}
    return [
        (
            bytes(map(byte_of.get, token))
            if byte_of.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]


def split_before_delimiters(texts: pa.Array, openers: bytes) -> TokenizedTexts:
    """Cut texts before each of the ASCII `openers` that doesn't follow white space.

    An opener that is a punctuation mark must moreover follow an ASCII letter.
    """
    data, offsets = to_buffer(texts)
    is_opener = bytes(byte in openers for byte in range(256))
    is_cut = np.frombuffer(data.translate(is_opener) + b"\0", bool).copy()
    places = np.flatnonzero(is_cut)
    preceding = np.ndarray(len(data) + 1, ">u4", bytes(4) + data, strides=(1,))[places]
    for width in (1, 2, 3):
        blanks = [
            int.from_bytes(blank) for blank in _WHITESPACE_BYTES if len(blank) == width
        ]
        is_cut[places[np.isin(preceding & (256**width - 1), blanks)]] = False
    is_mark = np.frombuffer(data, np.uint8)[places] > ord(" ")
    is_cut[places[is_mark & ~_IS_ASCII_LETTER[preceding & 255]]] = False
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return TokenizedTexts(
        from_buffer(data, cuts, pa.string()), np.searchsorted(cuts, offsets), cuts[:-1]
    )


def get_safe_delimiters(config: dict) -> bytes:
    """The openers at which a `.json` tokenizer always ends a token; none if that is unknown."""

    def steps(stage: dict | None, members: str) -> list[dict]:
        return stage.get(members, [stage]) if stage else []

    def splits_words(step: dict) -> bool:
        return step.get("pattern") == {"Regex": _WORD_PATTERN} and step["invert"]

    splitters = steps(config["pre_tokenizer"], "pretokenizers")
    byte_level = [step for step in splitters if step["type"] == "ByteLevel"]
    safe = (
        all(
            step in _LOCAL_NORMALIZERS
            for step in steps(config["normalizer"], "normalizers")
        )
        and all(step in byte_level or splits_words(step) for step in splitters)
        and any(step.get("use_regex") or splits_words(step) for step in splitters[:1])
        and not any(step["add_prefix_space"] for step in byte_level)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(rf"[\s{_PUNCTUATION_MARKS}]", token["content"])
            for token in config["added_tokens"]
        )
    )
    return f" \t\n\r{_PUNCTUATION_MARKS}".encode() if safe else b""


class PieceCache:
    """Calls `compute` only for the pieces that it doesn't remember.

    When full it forgets the newer half: frequent pieces are met early, so they are the old ones.
    """

    def __init__(self, compute: Callable[[list[str]], list]) -> None:
        self.compute = compute
        self.known: dict[str, object] = {}

    def __call__(self, pieces: list[str]) -> list:
        known = self.known
        if len(known) > REMEMBERED_PIECES:
            for _ in range(len(known) - REMEMBERED_PIECES // 2):
                known.popitem()
        results = list(map(known.get, pieces))
        missing = [number for number, result in enumerate(results) if result is None]
        for number, result in zip(
            missing, self.compute([pieces[number] for number in missing])
        ):
            results[number] = result
            if len(pieces[number]) <= MAX_CACHED_PIECE_LENGTH:
                known[pieces[number]] = result
        return results


def encode_pieces(pieces: TokenizedTexts, memo: PieceCache) -> pa.BinaryArray:
    """The packed ids of each text, put together from the packed ids of its pieces."""
    coded = pieces.values.dictionary_encode()
    distinct = pa.array(memo(to_list(coded.dictionary)), pa.binary())
    data, offsets = to_buffer(distinct.take(coded.indices))
    return from_buffer(data, offsets[pieces.bounds], pa.binary())


class JsonTokenizer:
    """A `.json` file as the tokenizers library applies it, without added or dropped ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.openers = get_safe_delimiters(json.loads(self.tokenizer.to_str()))

    def cut(self, texts: pa.Array) -> TokenizedTexts:
        """The pieces of the texts that can be encoded one by one."""
        return split_before_delimiters(texts, self.openers)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece."""
        # A task owns one core, whereas the library would start a thread for each of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def vocabulary_strings(self) -> list[str]:
        """The pieces that might be single tokens, going by how the vocabulary spells them."""
        word_end = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = [token.removesuffix(word_end) for token in self.tokenizer.get_vocab()]
        words = {
            token.decode(errors="ignore").lstrip(" ")
            for token in tokens_to_bytes(tokens)
        }
        return sorted(words | {" " + word for word in words})


class PieceTokenizer:
    """A `.model` file as the sentencepiece library applies it, without begin or end ids."""

    def __init__(self, path: str) -> None:
        model = Path(path).read_bytes()
        self.normalizer = SentencePieceProcessor(model_proto=model)
        # Pieces come normalized. A later field of a protocol buffer overrides an earlier one, and
        # these bytes spell normalizer_spec {precompiled_charsmap: "", add_dummy_prefix: false,
        # remove_extra_whitespaces: false}.
        self.merger = SentencePieceProcessor(
            model_proto=model + b"\x1a\x06\x12\0\x18\0\x20\0"
        )
        # No merge crosses a place that no token of the vocabulary spans.
        tokens = self.vocabulary_strings()
        spanning = {" ": "[^ ] "} | {
            mark: f"[A-Za-z][{mark}]" for mark in _PUNCTUATION_MARKS
        }
        self.openers = bytes(
            ord(opener)
            for opener, pattern in spanning.items()
            if opener in tokens and not any(map(re.compile(pattern).search, tokens))
        )

    def cut(self, texts: pa.Array) -> TokenizedTexts:
        """The normalized pieces of the texts that can be encoded one by one."""
        normalized = pa.array(
            map(self.normalizer.normalize, to_list(texts)), pa.string()
        )
        return split_before_delimiters(
            pc.replace_substring(normalized, _PIECE_SPACE, " "), self.openers
        )

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece."""
        return self.merger.encode(pieces, num_threads=1) if pieces else []

    def vocabulary_strings(self) -> list[str]:
        """The pieces that might be single tokens, going by how the vocabulary spells them."""
        tokens = self.merger.id_to_piece(list(range(self.merger.get_piece_size())))
        return [token.replace(_PIECE_SPACE, " ") for token in tokens]


def load_tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    """The tokenizer in a `.json` or `.model` file."""
    return PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
