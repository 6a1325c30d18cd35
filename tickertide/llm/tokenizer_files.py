"""Two kinds of tokenizer files, read so that every token's bytes are known."""

from __future__ import annotations

import json

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# How byte-level vocabularies cut a text before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG = 100_000  # characters; the faster encoder can run out of stack on longer runs of white space


def _byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Printable ones stand for themselves, all others for characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class ByteLevelTokenizer:
    """Byte-level BPE from a JSON file whose ids follow the order of its merges.

    Special tokens are not recognised in texts.  ``token_bytes`` lists the bytes of each id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, bytes_of = stored["model"]["vocab"], _byte_characters()
        special = {token["content"] for token in stored["added_tokens"]}
        ranks = {bytes(bytes_of[c] for c in token): n for token, n in vocabulary.items() if token not in special}
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, n in ranks.items():
            self.token_bytes[n] = token
        self._fast = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._path, self._thorough = path, None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._long(text) if len(text) > _LONG else np.array(self._fast.encode_ordinary(text), np.int64) for text in texts]

    def _long(self, text: str) -> np.ndarray:
        if self._thorough is None:
            self._thorough = tokenizers.Tokenizer.from_file(self._path)
            self._thorough.encode_special_tokens = True
        return np.array(self._thorough.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokenizer:
    """Pieces with byte fallback from a model file; it puts a space before each text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [self._bytes(n) for n in range(self._model.get_piece_size())]

    def _bytes(self, n: int) -> bytes:
        piece = self._model.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(n) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]
