"""Word-level encoding for ``tokenizers`` tokenizers whose token IDs are unaffected by splitting on words."""

import json
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vitalshift.llm.merging import (
    MAX_SHORT_PIECE_BYTES,
    MergeTable,
    encode_remaining_pieces,
)
from vitalshift.llm.text import (
    NUM_CODE_POINTS,
    UNICODE_WHITE_SPACE,
    WHITE_SPACE,
    TextBlock,
)

# Serialized normalizer and pre-tokenizer configs of the two families known to support word-level
# encoding: byte-level BPE, and lowercased BPE with an end-of-word suffix.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_TOKENIZER_CONFIGS = [
    (None, {**_BYTE_LEVEL_CONFIG, "use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                },
                {**_BYTE_LEVEL_CONFIG, "use_regex": False},
            ],
        },
    ),
]

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = rf"\A ?[{_LATIN_LETTERS}]+\z"

# There is a boundary between two characters if the first one's allowed flags include the second one's flag.
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
_BOUNDARY_FLAGS = bytes(
    _BEFORE_SPACE * (chr(byte) in WHITE_SPACE)
    | _BEFORE_PUNCTUATION * (chr(byte) in string.punctuation)
    for byte in range(256)
)


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether splitting text at ``find_word_boundaries`` is known to preserve this tokenizer's output."""
    config = json.loads(tokenizer_json)
    return (
        (config["normalizer"], config["pre_tokenizer"]) in _SUPPORTED_TOKENIZER_CONFIGS
        and all(token["special"] for token in config["added_tokens"])
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        and all(
            token in config["model"]["vocab"]
            for tokens in _get_byte_tokens(config["model"])
            for token in tokens
        )
    )


def find_word_boundaries(block: TextBlock) -> np.ndarray:
    """Return byte offsets of text bounds, whitespace starts, and ASCII punctuation after a Latin-1 letter or digit.

    Other letters are excluded because some normalize to a combining mark that is grouped with the punctuation.
    """
    allowed_flags = np.full(NUM_CODE_POINTS, _BEFORE_SPACE, np.uint8)
    allowed_flags[list(map(ord, _LATIN_LETTERS + string.digits))] |= _BEFORE_PUNCTUATION
    allowed_flags[UNICODE_WHITE_SPACE] = 0
    is_boundary = np.zeros(len(block.data) + 1, bool)
    is_boundary[1:-1] = (
        block.classify(allowed_flags)[:-1]
        & np.frombuffer(block.data.translate(_BOUNDARY_FLAGS), np.uint8)[1:]
    )
    is_boundary[block.bounds] = True
    return np.flatnonzero(is_boundary)


def make_piece_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.BinaryArray], pa.ListArray]:
    """Build a function that encodes the pieces of text between word boundaries as token IDs.

    Calling the tokenizer for one word costs several times more than its BPE merges. Plain Latin words, which
    need lowercasing at most, are therefore encoded in bulk with the merge table. The rest fall back to the tokenizer.
    """
    model_config = json.loads(tokenizer.to_str())["model"]
    vocab = model_config["vocab"]
    merges = [
        (vocab[left], vocab[right], vocab[left + right], rank)
        for rank, (left, right) in enumerate(model_config["merges"])
    ]
    merge_table = MergeTable(
        merges,
        *(
            [vocab[token] for token in tokens]
            for tokens in _get_byte_tokens(model_config)
        ),
    )

    def encode(pieces: pa.BinaryArray) -> pa.ListArray:
        texts = pieces.cast(pa.string())
        is_short = pc.binary_length(texts).to_numpy() <= MAX_SHORT_PIECE_BYTES
        is_plain_word = is_short & pc.match_substring_regex(
            texts, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = texts.filter(is_plain_word)
        if tokenizer.normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        encoded_words = merge_table.merge(
            words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return encode_remaining_pieces(
            encoded_words,
            is_plain_word,
            texts,
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        )

    return encode


def _get_byte_tokens(model_config: dict) -> list[list[str]]:
    """Return the word-internal and end-of-word tokens for every byte value."""
    return [
        [chr(code_point) + suffix for code_point in _BYTE_TO_CODEPOINT]
        for suffix in ("", model_config.get("end_of_word_suffix") or "")
    ]
