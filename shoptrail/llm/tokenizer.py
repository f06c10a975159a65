"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library."""

import codecs
import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.arrays import TOKEN_ID_DTYPE, to_binary_array, lengths_to_offsets
from shoptrail.llm.pieces import PieceCache, PieceSplitter, read_vocabulary


def special_tokens(definition: dict) -> dict[bytes, int]:
    """Map added tokens to their ids. Each encodes as a single token wherever it appears."""
    added_tokens = definition["added_tokens"]
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(
            "added tokens that depend on their neighbours are not supported"
        )
    return {token["content"].encode(): token["id"] for token in added_tokens}


class DocumentTokenizer:
    """Encode like ``Tokenizer.encode(text, add_special_tokens=False)`` and append ``end_id``.

    Results are cached, so the BPE model runs once per distinct piece rather than per occurrence.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = read_vocabulary(path).decode()
        definition = json.loads(self._definition)
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            definition["normalizer"]
            or expected.items() - (definition["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._specials = special_tokens(definition)
        self._splitter = PieceSplitter(self._specials)
        self.end_id = end_id
        ids = [*definition["model"]["vocab"].values(), *self._specials.values(), end_id]
        self.size = max(ids) + 1

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        pieces = self._splitter.matches(texts)
        ids, offsets = pieces.joined(self._memo(pieces.values), TOKEN_ID_DTYPE)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def __getstate__(self) -> dict:
        """Exclude the cache from pickling so that each worker builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_memo"}

    @cached_property
    def _memo(self) -> PieceCache:
        tokenize = Tokenizer.from_str(self._definition).model.tokenize
        special_ids = self._specials
        alphabet = _byte_alphabet()

        def encode_pieces(pieces: list[bytes]) -> pa.Array:
            ids, lengths = [], []
            for piece in pieces:
                if piece in special_ids:
                    piece_ids = [special_ids[piece]]
                else:
                    byte_level_text, _ = codecs.charmap_decode(
                        piece, "strict", alphabet
                    )
                    piece_ids = [token.id for token in tokenize(byte_level_text)]
                ids += piece_ids
                lengths.append(len(piece_ids))
            return to_binary_array(
                np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
            )

        return PieceCache(encode_pieces, pa.large_binary())


def _byte_alphabet() -> str:
    """Map each byte to a character: itself if printable, else the next unused one above U+00FF."""
    characters = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in characters if ord(character) > 0xFF)
    )
    return "".join(
        chr(byte) if chr(byte) in characters else next(substitutes)
        for byte in range(256)
    )
