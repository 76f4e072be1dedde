"""Encoding text into the pieces of a merge-type sentencepiece vocabulary, and back.

A text starts as single characters. An agenda holds every adjacent pair whose joined text
is a piece, best score first and leftmost first among equals; the top pair merges, which
puts the pairs with its new neighbours on the agenda, until none is left. Characters that
are no piece become byte pieces.

No piece spans certain borders between characters (before a word's blank, say), so merges
on both sides never meet. Texts are cut there, and each distinct chunk is encoded once per
worker. The new chunks of an Arrow batch are worked off together, each with its own agenda,
and checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import per_text, quoted, with_fields

BLANK = "▁"                    # stands for a blank inside pieces
REMEMBERED_CHUNKS = 400_000         # per worker, before it starts anew
# Chunks up to this length are encoded many at a time and remembered.
SHORT_CHUNK = 48
NO_MERGE = np.int64(1) << 62


def _chunk_pattern(pieces: list[str]) -> re.Pattern:
    """A pattern that cuts text only where no piece could span the cut.

    Characters that are neighbours in some piece belong to one class. A chunk is a run of
    blanks followed by a run of characters of a single class.
    """
    parent: dict[str, str] = {}

    def root(c: str) -> str:
        parent.setdefault(c, c)
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for piece in pieces:
        inner = piece.lstrip(BLANK)
        if BLANK in inner:
            return re.compile(r"(?s).+")        # pieces span blanks: never cut
        for a, b in zip(inner, inner[1:]):
            parent[root(a)] = root(b)
    classes: dict[str, list[str]] = {}
    for c in list(parent):
        classes.setdefault(root(c), []).append(c)
    runs = ["[" + "".join(map(re.escape, sorted(c))) + "]+"
            for c in sorted(classes.values(), key=lambda c: (-len(c), c[0]))]
    return re.compile(f"(?s){BLANK}*(?:{'|'.join([*runs, f'[^{BLANK}]'])})|{BLANK}+")


class PieceCodec:
    """Encoder and decoder for one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.vocab_size())
        plain = [i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        # Equal scores share a rank, so that the leftmost of them merges first.
        scores = {i: lib.get_score(i) for i in plain}
        place = {s: n for n, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: place[scores[i]] for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = lib.unk_id()
        self.has_bytes = lib.is_byte(self.byte_ids[0])
        self.cut = _chunk_pattern(list(self.ids))
        self.raw = [lib.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        for b, i in enumerate(self.byte_ids if self.has_bytes else []):
            self.raw[i] = bytes([b])
        for i in ids:
            if lib.is_control(i):
                self.raw[i] = b""
        self.raw[self.unknown] = " ⁇ ".encode()
        self.known: dict[str, bytes] = {}
        self.decodes = np.zeros(len(self.raw), bool)
        self._pair_tables()

    def _pair_tables(self) -> None:
        """Arrays for merging many chunks at once: ids of characters, and all pairs of
        pieces that join to a piece, by the two ids, with that piece's rank and id."""
        self.char_ids = np.full(0x110000, -1, np.int32)
        pairs = {}
        for piece, merged in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = merged
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * len(self.raw) + b] = (self.ranks[piece], merged)
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys = np.append(keys, NO_MERGE)
        self.pair_ranks = np.array([*(pairs[k][0] for k in keys.tolist()), 0], np.int64)
        self.pair_ids = np.array([*(pairs[k][1] for k in keys.tolist()), -1], np.int32)

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each pair in the pair tables, and whether it is there."""
        key = a.astype(np.int64) * len(self.raw) + b
        at = np.searchsorted(self.pair_keys, key)
        return at, self.pair_keys[at] == key

    def merge_many(self, chunks: list[str]) -> list[bytes]:
        """Ids (as bytes) of chunks whose characters are all pieces, worked off together.

        In each round every chunk merges the top pair of its agenda.
        """
        symbols = self.char_ids[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
        sizes = np.array(list(map(len, chunks)))
        owner = np.repeat(np.arange(len(chunks)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []

        def agenda(at: np.ndarray) -> np.ndarray:
            """Rank of the pair that starts at each position; ``NO_MERGE`` if there is none."""
            follow = np.minimum(at + 1, len(symbols) - 1)
            found, there = self._pairs(symbols[at], symbols[follow])
            there &= (owner[at] == owner[follow]) & (follow > at)
            return np.where(there, self.pair_ranks[found], NO_MERGE >> 32)

        ranks = agenda(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat((ranks << 32) + np.arange(len(ranks)), starts)
            over = best >= NO_MERGE
            if over.any():
                # These chunks have nothing left to merge: set them aside.
                ended = np.repeat(over, np.diff(np.append(starts, len(symbols))))
                done.append((owner[ended], symbols[ended]))
                stay = ~ended
                place = np.cumsum(stay) - 1
                symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
                at = place[best[~over] & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            if not len(at):
                break
            found, _ = self._pairs(symbols[at], symbols[at + 1])
            symbols[at] = self.pair_ids[found]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, owner, ranks = symbols[stay], owner[stay], ranks[stay]
            at = at - np.arange(len(at))        # one symbol went from each chunk before
            touched = np.concatenate([at, at[at > 0] - 1])
            ranks[touched] = agenda(touched)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(chunks)))
        raw = symbols[order].astype(np.int32).tobytes()
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge(self, chunk: str) -> list[str]:
        """The pieces of a chunk, by merging adjacent symbols in order of score."""
        symbols = list(chunk)
        size = len(symbols)
        rank = self.ranks.get
        agenda = [r * size + i for i in range(size - 1)
                  if (r := rank(symbols[i] + symbols[i + 1])) is not None]
        if not agenda:
            return symbols
        heapq.heapify(agenda)
        right, left = list(range(1, size + 1)), list(range(-1, size - 1))
        while agenda:
            r, i = divmod(heapq.heappop(agenda), size)
            j = right[i]
            # Skip pairs that an earlier merge has taken apart.
            if not symbols[i] or j >= size or rank(symbols[i] + symbols[j]) != r:
                continue
            symbols[i] = joined = symbols[i] + symbols[j]
            symbols[j] = ""
            right[i] = after = right[j]
            if after < size:
                left[after] = i
                if (r := rank(joined + symbols[after])) is not None:
                    heapq.heappush(agenda, r * size + i)
            before = left[i]
            if before >= 0 and (r := rank(symbols[before] + joined)) is not None:
                heapq.heappush(agenda, r * size + before)
        return [s for s in symbols if s]

    def chunk_ids(self, chunk: str) -> list[int]:
        found = []
        for symbol in self.merge(chunk):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            elif self.has_bytes:
                found += [self.byte_ids[b] for b in symbol.encode()]
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return found

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text. Raises if the library encodes any new chunk otherwise."""
        known = self.known
        if len(known) > REMEMBERED_CHUNKS:
            known.clear()
        split = [self.cut.findall(self.library.normalize(t)) for t in texts]
        fresh = list(set().union(*split) - known.keys())
        together = [c for c in fresh if len(c) <= SHORT_CHUNK
                    and all(map(self.ids.__contains__, c))]
        if together:
            known.update(zip(together, self.merge_many(together)))
        alone = [c for c in fresh if c not in known]
        for chunk in alone:
            known[chunk] = np.array(self.chunk_ids(chunk), np.int32).tobytes()
        self._check(fresh)
        out = [np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32)
               for chunks in split]
        for chunk in alone:
            if len(chunk) > SHORT_CHUNK:
                del known[chunk]
        return out

    def _check(self, chunks: list[str]) -> None:
        """Compare new chunks with the library, in both directions.

        The library puts a blank before every text, so chunks that start with one are given
        without it, and others behind a line break, which no piece spans.
        """
        lead = np.array(self.chunk_ids(BLANK) + self.chunk_ids("\n"), np.int32).tobytes()
        asked = [c[1:].replace(BLANK, " ") if c[0] == BLANK else "\n" + c for c in chunks]
        expected = self.library.encode(asked, num_threads=1)
        for chunk, text, want in zip(chunks, asked, expected):
            own = self.known[chunk] if chunk[0] == BLANK else lead + self.known[chunk]
            if text and array("i", want).tobytes() != own:
                raise ValueError(f"encoding of {chunk!r} differs from the library's")
        # Decoding joins what each id stands for, so an id is checked when it first occurs.
        used = np.unique(np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32))
        new = used[~self.decodes[used]].tolist()
        if self.decode(new) != self.library.decode(new):
            raise ValueError("decoding of a batch differs from the library's")
        self.decodes[new] = True

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the blank that encoding puts first."""
        raw = b"".join(map(self.raw.__getitem__, ids))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` of the whole text and ``decoded``, those ids as text again.

    ``model_file`` is a merge-type vocabulary that leaves text as it is; it is read on the
    driver and sent to the tasks. Null counts as an empty text, which has no pieces.
    """
    with open(model_file, "rb") as f:
        codec = _Shared(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    kind = pa.struct([("piece_ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def make() -> Callable[[list[str]], pa.Array]:
        codec = shared.value.codec()

        def run(texts: list[str]) -> pa.Array:
            ids = codec.encode_batch(texts)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            decoded = pa.array([codec.decode(i.tolist()) for i in ids], pa.string())
            return pa.StructArray.from_arrays([lists, decoded], fields=list(kind))

        return run

    found = per_text(make, kind, "piece_ids array<int>, decoded string")
    return with_fields(docs, found(F.col(quoted(text_col))), ["piece_ids", "decoded"])


class _Shared:
    """The model file's bytes; each worker builds its codec once and keeps it."""

    def __init__(self, model: bytes):
        self.model = model
        self._codec: PieceCodec | None = None

    def codec(self) -> PieceCodec:
        if self._codec is None:
            self._codec = PieceCodec(self.model)
        return self._codec
