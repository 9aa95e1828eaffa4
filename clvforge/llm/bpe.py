"""BPE encoding by backtracking over longest matches, and decoding by an offset table.

Applying merges one by one costs more than linear time in a word's length.
Here an Aho-Corasick automaton finds, in one pass, the longest token that
starts at each place. Tokens are then laid side by side from the left: two
neighbours are compatible when no merge would have joined across their border
before they were complete. If the longest token does not fit its neighbour,
the next shorter one is tried, and with none left the last token is taken back.
Every place is given up at most once, so the work stays linear and the result
is the one exact merge sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.common import as_text
from clvforge.llm.tokens import RememberedPieces, WordVocabulary

#: Pairs whose compatibility a worker remembers.
MAX_PAIRS = 1_000_000


class BacktrackingMerges:
    """Exact BPE of words for a vocabulary whose ids are in merge order.

    A word is written with one character per byte; the last is shifted by 256
    to mark the word's end, as the vocabulary has separate tokens for it.
    """

    def __init__(self, vocabulary: WordVocabulary):
        import ahocorasick

        self.vocabulary = vocabulary
        ids = vocabulary.ids
        self.joined = {(ids[a], ids[b]): ids[a + b] for a, b in vocabulary.merges}
        self.parts = {c: pair for pair, c in self.joined.items()}
        self.length = {}
        spelled = {}
        for token, i in ids.items():
            if i in self.parts and not self._meet(*self.parts[i], i):
                continue  # other merges come first, so BPE never makes this token
            raw, ends = vocabulary.spelled(token)
            text = raw.decode("latin-1")
            spelled[text[:-1] + chr(ord(text[-1]) + 256) if ends else text] = i
            self.length[i] = len(text)
        self.automaton = ahocorasick.Automaton()
        for text, i in spelled.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        #: The longest token that is a proper prefix of each token.
        self.shorter = {}
        for text, i in spelled.items():
            self.shorter[i] = next((spelled[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in spelled), None)
        self.compatible: dict[tuple[int, int], bool] = {}

    @staticmethod
    @lru_cache(maxsize=1)
    def for_vocabulary(vocabulary: WordVocabulary) -> "BacktrackingMerges":
        return BacktrackingMerges(vocabulary)

    def _meet(self, a: int, b: int, before: float) -> bool:
        """Whether two tokens can stand side by side until the merge ``before``.

        Their merges are undone, latest first. If at some point the two parts at
        the border have a merge of their own that comes before the one just
        undone, BPE would have joined them instead.
        """
        while True:
            across = self.joined.get((a, b))
            if across is not None and across < before:
                return False
            split_a, split_b = self.parts.get(a), self.parts.get(b)
            if split_a is None and split_b is None:
                return True
            # Of two equal merges, the left one is made first.
            if split_b is None or split_a is not None and a > b:
                a, before = split_a[1], a
            else:
                b, before = split_b[0], b + 1

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE can leave these two tokens side by side; remembered by pair."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= MAX_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self._meet(left, right, float("inf"))
        return known

    def encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        text = text[:-1] + chr(ord(text[-1]) + 256)
        length, fits, shorter = self.length, self.fits, self.shorter
        longest = [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - length[token]] = token  # longer ones end later
        open_ = [True] * (len(text) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            last = out[-1] if out else None
            while token is not None and not (open_[at + length[token]] and (last is None or fits(last, token))):
                token = shorter[token]
            if token is not None:
                out.append(token)
                at += length[token]
                token = longest[at]
            else:
                open_[at] = False
                token = out.pop()
                at -= length[token]
        return np.array(out, "<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [
            b"".join([np.array(w, "<u4").tobytes() if isinstance(w, tuple) else self.encode_word(w) for w in words])
            for words in map(self.vocabulary.words, pieces)
        ]


class OffsetDecoder:
    """Text of token ids, from one byte string of all tokens and the offset of each in it.

    Follows the library for vocabularies without a decoder: tokens as they are
    written in the vocabulary, with a space between them.
    """

    def __init__(self, vocabulary: WordVocabulary):
        by_id = {i: t for t, i in (vocabulary.ids | vocabulary.special).items()}
        written = [(by_id[i] + " ").encode() if i in by_id else b"" for i in range(max(by_id) + 1)]
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(w) for w in written])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The decoded text in UTF-8."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.bytes[places][:-1].tobytes()


@lru_cache(maxsize=1)
def _coder(path: str) -> tuple[RememberedPieces, OffsetDecoder]:
    vocabulary = WordVocabulary(path)
    return RememberedPieces(BacktrackingMerges(vocabulary).encode_pieces), OffsetDecoder(vocabulary)


def round_trip_digests(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every whole text: id, n_tokens and the sha256 of ids and decoded text.

    Ids are hashed as little-endian 32-bit integers. A null text counts as
    empty and has no tokens. One row comes out per row, repeated ones and those
    with a null id too. An empty table gives an empty table.
    """

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _coder(vocabulary_path)
        for part in parts:
            rows = []
            for at in range(0, len(part), 500):
                for raw in encoder.encode(part["text"].iloc[at : at + 500].tolist()):
                    text = decoder.decode(np.frombuffer(raw, "<u4").astype(np.int64))
                    rows.append((len(raw) // 4, hashlib.sha256(raw).hexdigest(), hashlib.sha256(text).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            found.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield found

    id_type = docs.select(id_column).schema[0].dataType
    rows = docs.select(as_text(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    found = rows.mapInPandas(digest, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))
