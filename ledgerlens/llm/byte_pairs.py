"""Encoding text into the tokens of a byte-level byte-pair vocabulary, and back.

Every merge makes a token of the vocabulary. Two neighbouring bytes that stand together in no
token are therefore never merged across, and the text can be cut between them for certain.
The fragments between such cuts are short and repeat often: each is encoded on its own, once
per worker, and a text's tokens are those of its fragments in order.

Words are found as the vocabulary file says, by its own splitting rule. White space never
follows other characters inside a word, so a text is first cut there, and only pieces that a
worker has not met before are split any further.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.tables import per_text, quoted, with_fields

REMEMBERED_PIECES = 300_000         # per worker, before it starts anew
# Longer pieces are encoded anew each time: they seldom repeat and would fill the memory.
LONG_PIECE = 64
NO_RANK = np.int64(1) << 30         # above all ranks
NO_MERGE = NO_RANK << 32

# White space as Unicode defines it, which Python's own class exceeds by four characters.
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                          0x202F, 0x205F, 0x3000]))


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable ones for themselves,
    the others in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, splitter = content["model"], content["pre_tokenizer"] or {}
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                   "byte_fallback", "ignore_merges")
        if (model["type"] != "BPE" or any(model.get(o) for o in options) or content["normalizer"]
                or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or not splitter.get("use_regex", True)):
            raise ValueError("not a plain byte-level vocabulary")
        added = {t["content"]: t for t in content["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added.values()):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(map(letters.__getitem__, token))

        self.ids = {raw(token): i for token, i in model["vocab"].items() if token not in added}
        self.raw = {i: token for token, i in self.ids.items()}
        self.raw.update((t["id"], name.encode()) for name, t in added.items())
        # together[a, b]: byte a is followed by byte b inside some token.
        self.together = np.zeros((256, 256), bool)
        for token in self.ids:
            codes = np.frombuffer(token, np.uint8)
            self.together[codes[:-1], codes[1:]] = True
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.size = max(self.raw) + 1
        merges = [[self.ids[raw(part)] for part in (m if isinstance(m, list) else m.split(" "))]
                  for m in model["merges"]]
        joined = [self.ids[self.raw[a] + self.raw[b]] for a, b in merges]
        pairs = np.array([a * self.size + b for a, b in merges])
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], NO_MERGE)
        self.pair_ranks = np.append(order, NO_RANK)
        self.pair_ids = np.append(np.array(joined)[order], -1)
        self.merges = {tuple(m): (rank, i) for rank, (m, i) in enumerate(zip(merges, joined))}
        self.added_ids = {name: np.array([t["id"]], np.uint32).tobytes() for name, t in added.items()}
        names = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self.added = re.compile(f"({names})") if added else None
        self.cut = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.known: dict[str, bytes] = {}

    def _find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of neighbouring tokens (``NO_RANK``: none) and the token it makes."""
        keys = a * self.size + b
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.pair_ranks[at], NO_RANK), self.pair_ids[at]

    def merge_fragments(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Token ids of many fragments; -1 where a byte belongs to the token before it.

        ``codes`` holds the bytes of all fragments and ``starts`` where each begins. In every
        round each fragment merges its best pair, the leftmost among equals.
        """
        n = len(codes)
        place = np.arange(n)
        tokens = np.append(self.byte_ids[codes], -1)
        fragment_ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
        # Neighbours of each token; the place n stands for none.
        right = np.where(place + 1 < fragment_ends, place + 1, n)
        left = np.full(n + 1, n)
        left[right] = place
        right = np.append(right, n)

        def agenda(at: np.ndarray) -> np.ndarray:
            """What to merge at each place, in order of rank and place."""
            ranks = np.full(len(at), NO_RANK)
            inner = right[at] < n
            ranks[inner] = self._find(tokens[at[inner]], tokens[right[at[inner]]])[0]
            return (ranks << 32) | at

        waiting = agenda(place)
        while True:
            best = np.minimum.reduceat(waiting, starts)
            at = best[best < NO_RANK << 32] & 0xFFFFFFFF
            if not len(at):
                return tokens[:n]
            gone = right[at]
            tokens[at] = self._find(tokens[at], tokens[gone])[1]
            tokens[gone] = -1
            waiting[gone] = NO_MERGE
            right[at] = after = right[gone]
            left[after] = at
            before = left[at]
            waiting[at] = agenda(at)
            before = before[before < n]
            waiting[before] = agenda(before)

    def merge_long(self, codes: np.ndarray) -> np.ndarray:
        """``merge_fragments`` for one fragment of any length, in time that grows evenly."""
        tokens, size, find = self.byte_ids[codes].tolist(), len(codes), self.merges.get
        agenda = [(pair[0], i) for i in range(size - 1) if (pair := find((tokens[i], tokens[i + 1])))]
        heapq.heapify(agenda)
        right, left = list(range(1, size + 1)), list(range(-1, size - 1))
        while agenda:
            rank, i = heapq.heappop(agenda)
            j = right[i]
            pair = find((tokens[i], tokens[j])) if j < size else None
            # Skip pairs that an earlier merge has taken apart.
            if not pair or pair[0] != rank:
                continue
            tokens[i], tokens[j] = pair[1], -1
            right[i] = after = right[j]
            if after < size:
                left[after] = i
            for a, b in ((left[i], i), (i, after)):
                if a >= 0 and b < size and (pair := find((tokens[a], tokens[b]))):
                    heapq.heappush(agenda, (pair[0], a))
        return np.array(tokens)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of pieces, whose concatenation must have the same words as they have."""
        text = "".join(pieces)
        codes = np.frombuffer(text.encode(), np.uint8)
        # Fragments begin where words do and between bytes that no token holds together.
        begins = np.append(True, ~self.together[codes[:-1], codes[1:]])
        begins[np.cumsum([len(word) for word, _ in self.words(text)])[:-1]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(codes)))
        long = sizes > LONG_PIECE
        tokens = np.empty(len(codes), np.int64)
        for start, size in zip(starts[long].tolist(), sizes[long].tolist()):
            tokens[start:start + size] = self.merge_long(codes[start:start + size])
        short = np.repeat(~long, sizes)
        if short.any():
            sizes = sizes[~long]
            tokens[short] = self.merge_fragments(codes[short], np.cumsum(sizes) - sizes)
        stay = tokens >= 0
        ends = np.cumsum([len(piece.encode()) for piece in pieces]) - 1
        ends = (4 * np.cumsum(stay)[ends]).tolist()
        ids = tokens[stay].astype(np.uint32).tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, as little-endian 32-bit integers.

        Names of added tokens in a text become those tokens.
        """
        known = self.known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        split = [[part if n % 2 else self.cut.findall(part)
                  for n, part in enumerate(self.added.split(text) if self.added else [text])]
                 for text in texts]
        fresh = {piece for parts in split for pieces in parts[::2] for piece in pieces
                 if piece not in known}
        # White space ahead of a piece keeps its words apart from those of the piece before.
        joint = [p for p in fresh if p[0] in SPACE and p[-1] not in SPACE]
        if joint:
            known.update(zip(joint, self.encode_pieces(joint)))
        for piece in fresh:
            if piece not in known:
                known[piece] = self.encode_pieces([piece])[0]
        found = [b"".join([self.added_ids[part] if n % 2 else b"".join(map(known.__getitem__, part))
                           for n, part in enumerate(parts)]) for parts in split]
        for piece in fresh:
            if len(piece) > LONG_PIECE:
                del known[piece]
        return found

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        tokens = np.frombuffer(ids, np.uint32).tolist()
        return b"".join(map(self.raw.__getitem__, tokens)).decode("utf-8", "replace")


class _Shared:
    """The vocabulary file's text; each worker builds its codec once and keeps it."""

    def __init__(self, definition: str):
        self.definition = definition
        self._codec: BytePairCodec | None = None

    def codec(self) -> BytePairCodec:
        if self._codec is None:
            self._codec = BytePairCodec(self.definition)
        return self._codec


def encode_byte_pairs(docs: DataFrame, vocabulary_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``packed_ids`` and ``decoded`` of the whole text.

    ``packed_ids`` holds the token ids as little-endian 32-bit integers, the form in which
    training shards store them; ``decoded`` is the text that they stand for.
    ``vocabulary_file`` is the JSON file of a byte-level vocabulary; it is read on the driver
    and sent to the tasks. Null counts as an empty text, which has no tokens. Columns of
    ``docs`` with one of the three names are replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(_Shared(f.read()))
    kind = pa.struct([("n_tokens", pa.int64()), ("packed_ids", pa.binary()), ("decoded", pa.string())])

    def make() -> Callable[[list[str]], pa.Array]:
        codec = shared.value.codec()

        def run(texts: list[str]) -> pa.Array:
            ids = codec.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(map(codec.decode, ids), pa.string())], fields=list(kind))

        return run

    found = per_text(make, kind, "n_tokens bigint, packed_ids binary, decoded string")
    return with_fields(docs, found(F.col(quoted(text_col))), ["n_tokens", "packed_ids", "decoded"])
