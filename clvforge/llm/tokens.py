"""Token ids of whole texts, equal to those of the ``tokenizers`` library.

Vocabularies are read from the library's JSON files. The merges themselves run
in ``tiktoken``, which needs a fraction of the time; the tests hold the ids
against the library's own.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

#: Texts are encoded in batches of about so many characters.
BATCH_CHARS = 2_000_000
#: Pieces whose ids a worker remembers, at about 200 bytes each.
MAX_PIECES = 500_000
#: The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordVocabulary:
    """A BPE vocabulary of single words: white space is dropped, case folded, word ends are marked."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        self.suffix = stored["model"]["end_of_word_suffix"]
        self.ids: dict[str, int] = dict(stored["model"]["vocab"])
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in stored["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pattern = next(p["pattern"]["Regex"] for p in stored["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._word = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._bytes = byte_alphabet()

    def spelled(self, token: str) -> tuple[bytes, bool]:
        """The bytes of a token, and whether it ends a word."""
        ends = token.endswith(self.suffix)
        return bytes(self._bytes[c] for c in (token[: -len(self.suffix)] if ends else token)), ends

    def words(self, text: str) -> list[str]:
        """The words that the merges work on; special tokens stand as they are, as ``(id,)``."""
        if "<|" in text and (parts := self._special.split(text))[1:]:
            return [w for p in parts for w in ([(self.special[p],)] if p in self.special else self.words(p))]
        if text.isascii():
            return self._word.findall(text.lower())
        return self._word.findall("".join(c.lower() for c in unicodedata.normalize("NFC", text)))


class RememberedPieces:
    """Ids of texts whose words never cross a space, encoding each piece once while it is remembered."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], max_pieces: int = MAX_PIECES):
        self.encode_pieces, self.max_pieces = encode_pieces, max_pieces
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids per text; a null text counts as empty."""
        out, batch, size = [], [], 0
        for text in texts:
            batch.append((text or "").replace("\n", " ").split(" "))
            size += len(text or "")
            if size > BATCH_CHARS:
                out += self._encode(batch)
                batch, size = [], 0
        return out + self._encode(batch)

    def _encode(self, cut: list[list[str]]) -> list[bytes]:
        pieces = set().union(*cut)
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > self.max_pieces:
            self.known.clear()
            new = pieces
        new = list(new)
        self.known.update(zip(new, self.encode_pieces(new), strict=True))
        return [b"".join(map(self.known.__getitem__, p)) for p in cut]


class WordMerges:
    """Ids of pieces by a word vocabulary, merged by ``tiktoken``.

    A zero byte marks the end of a word there, so "a" + end is an ordinary merge.
    """

    END = "\0"

    def __init__(self, vocabulary: WordVocabulary):
        import tiktoken

        self.vocabulary = vocabulary
        end = self.END.encode()
        ids = {bytes_ + end * ends: i for (bytes_, ends), i in ((vocabulary.spelled(t), i) for t, i in vocabulary.ids.items())}
        order = [bytes([b]) for b in range(256)] + [bytes([b]) + end for b in range(1, 256)]
        first = len(vocabulary.ids) - len(vocabulary.merges)
        order += [t for t, i in sorted(ids.items(), key=lambda x: x[1]) if i >= first]
        self.to_id = np.array([ids.get(t, -1) for t in order], np.int64)
        self.ends_word = np.array([t.endswith(end) for t in order])
        ranks = {t: i for i, t in enumerate(order)}
        self.engine = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        words = [self.vocabulary.words(p) for p in pieces]
        # Pieces with special tokens or zero bytes are spelled out one by one.
        odd = {i for i, p in enumerate(pieces) if "<|" in p or self.END in p}
        plain = [[] if i in odd else w for i, w in enumerate(words)]
        joined = "".join([w + self.END for ws in plain for w in ws])
        ranks = np.array(self.engine.encode_ordinary(joined), np.int64)
        ids = self.to_id[ranks].astype("<u4").tobytes()
        word_ends = np.concatenate([[0], np.flatnonzero(self.ends_word[ranks]) + 1]) * 4
        ends = word_ends[np.cumsum([len(w) for w in plain])] if plain else []
        out, start = [], 0
        for end in map(int, ends):
            out.append(ids[start:end])
            start = end
        for i in odd:
            out[i] = b"".join(self._odd_word(w) for w in words[i])
        return out

    def _odd_word(self, word) -> bytes:
        if isinstance(word, tuple):
            return np.array(word, "<u4").tobytes()
        from clvforge.llm.bpe import BacktrackingMerges

        return BacktrackingMerges.for_vocabulary(self.vocabulary).encode_word(word)


@lru_cache(maxsize=1)
def word_ids(path: str) -> RememberedPieces:
    """Encoder of one worker process, kept between tasks."""
    return RememberedPieces(WordMerges(WordVocabulary(path)).encode_pieces)


class ByteLevelIds:
    """Ids of texts by a byte-level vocabulary; special tokens in a text get their own ids."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.engine = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(self.engine.encode(text or "", allowed_special="all"), "<u4")


@lru_cache(maxsize=1)
def byte_level_ids(path: str) -> ByteLevelIds:
    """Encoder of one worker process, kept between tasks."""
    return ByteLevelIds(path)
