"""Byte-pair encoding as a streaming transducer, and its decoder.

Reads the file of a public tokenizer: byte-level merges with a word-end mark,
after lower-casing and splitting into words. Text is taken in pieces that end where
a word must end, as no token can cross there. Words are looked up in a bounded cache.

A word too long to hold is encoded as it streams by. What a merge does depends
on characters to its right only if they could merge first, which takes a merge of
higher priority, and so on down the list. Following these chains through the merge
list once gives the number of characters after which a token can't change any
more. The encoder holds that many, emits the tokens before them, and goes on from
there. Beside the text and its ids, memory stays constant, whatever the length of the
text; a word is held once more as bytes.

The decoder turns ids into bytes and bytes into text, also piece by piece. Its
state is the unfinished character at the end of a piece.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE_CHARS = 16_384
# Before these characters a word always ends: blanks, digits, and marks that follow a letter. Only letters count
# that stay single letters in lower case and normal form.
WORD_END = regex.compile(r"[ \t\n\r0-9]|(?<=[a-z一-鿿ぁ-ゖァ-ヺ])[.,;:!?、。！，？]")
LONG_WORD = 64  # symbols; longer words stream and are not cached
CACHED_WORDS = 400_000


@functools.cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """Symbols after a token's end that decide for good whether it stays as it is.

    ``merges`` are (left, right, result) by priority, ``lengths`` the symbols
    in each token. ``reach[t]`` is how far beyond its end one must look to know
    that t is there and still whole when the merge at hand has its turn.
    """
    reach = dict.fromkeys(lengths, 0)
    for left, right, result in merges:
        beyond_left, beyond_right = reach[left], reach[right]
        inner = beyond_left - lengths[right]
        reach[result] = max(reach[result], beyond_right, inner)
        reach[left] = max(beyond_left, lengths[right] + beyond_right)
        reach[right] = max(reach[right], inner)
    return max(reach.values(), default=0)


class Merges:
    """A merge list that encodes sequences of symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]], lengths: dict[int, int]):
        # Priority and result in one number: the least is the next merge.
        self.rank = {(a, b): rank << 32 | new for rank, (a, b, new) in reversed(list(enumerate(merges)))}
        self.lengths = lengths
        self.lookahead = sufficient_lookahead(merges, lengths)

    def encode(self, ids: list[int]) -> list[int]:
        """All merges, highest priority first, leftmost first among equals."""
        get, none = self.rank.get, 1 << 62
        found = [get(pair, none) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != none:
            at = found.index(best)
            new = ids[at] = best & 0xFFFFFFFF
            del ids[at + 1], found[at]
            if at:
                found[at - 1] = get((ids[at - 1], new), none)
            if at < len(found):
                found[at] = get((new, ids[at + 1]), none)
        return ids

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The same tokens as :meth:`encode`, holding a few times the lookahead at most."""
        held: list[int] = []
        limit = max(LONG_WORD, 2 * self.lookahead)
        for symbol in symbols:
            held.append(symbol)
            if len(held) > limit:
                end = done = 0
                for token in self.encode(held.copy()):
                    end += self.lengths[token]
                    if end + self.lookahead > len(held):
                        break
                    done = end
                    yield token
                del held[:done]
                limit = max(limit, 2 * len(held))
        yield from self.encode(held)


class Tokenizer:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        lengths = {i: len(t.removesuffix(end)) for t, i in vocab.items()}
        self.merges = Merges([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], lengths)
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + end] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
        byte_of = {c: b for b, c in enumerate(letters)}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.bytes = [self.names[i] if t in self.special else
                      bytes(byte_of[c] for c in t.removesuffix(end)) + b" " * t.endswith(end)
                      for i in range(len(self.names)) for t in [names.get(i, "")]]
        self.cache: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        raw = word.encode()
        if len(raw) > LONG_WORD:
            symbols = map(self.inner.__getitem__, memoryview(raw)[:-1])
            return np.fromiter(self.merges.stream(itertools.chain(symbols, [self.final[raw[-1]]])), "<u4").tobytes()
        ids = self.merges.encode([*[self.inner[b] for b in raw[:-1]], self.final[raw[-1]]])
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        found = self.cache[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian unsigned 32-bit integers, piece by piece."""
        get = self.cache.get
        for piece in _pieces(text):
            for part in self.special_pattern.split(piece) if "<|" in piece else [piece]:
                if part in self.special:
                    yield np.array([self.special[part]], "<u4").tobytes()
                    continue
                # Letters are lowered one by one: a sigma that ends a word is no exception.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                yield b"".join([get(w) or self._word(w) for w in self.words.findall(lowered)])

    def decode(self, ids: bytes, named: bool = False) -> Iterator[str]:
        """Text, piece by piece.

        Words are followed by a blank. With ``named``, tokens are written as the
        vocabulary spells them, a blank between them: the tokenizers library does
        so for files that, like this one, declare no decoder.
        """
        table, between = (self.names, b" ") if named else (self.bytes, b"")
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        for start in range(0, len(numbers), PIECE_CHARS):
            piece = between.join(map(table.__getitem__, numbers[start:start + PIECE_CHARS].tolist()))
            yield machine.decode(between * bool(start) + piece)
        yield machine.decode(b"", final=True)


def _pieces(text: str) -> Iterator[str]:
    """``text`` cut where words end, each piece a little longer than ``PIECE_CHARS``."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := WORD_END.search(text, start + PIECE_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load(path: str) -> Tokenizer:
    with open(path, encoding="utf-8") as f:
        return Tokenizer(json.load(f))


class SentTokenizer:
    """A tokenizer file that is read here and sent to the workers, which need no copy of their own."""

    built: dict[str, Tokenizer] = {}  # one tokenizer, with its cache, per Python worker and file

    def __init__(self, folder: str | None):
        with open(tokenizer_path(folder), encoding="utf-8") as f:
            spec = f.read()
        self.name = hashlib.sha256(spec.encode()).hexdigest()
        self.spec = SparkSession.getActiveSession().sparkContext.broadcast(spec)

    def get(self) -> Tokenizer:
        if self.name not in self.built:
            self.built[self.name] = Tokenizer(json.loads(self.spec.value))
        return self.built[self.name]


def encode(text: Column, folder: str | None = None) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit integers. Null text has none, as empty text."""
    sent = SentTokenizer(folder)

    @F.arrow_udf("binary")
    def encode_text(texts: pa.Array) -> pa.Array:
        tokenizer = sent.get()
        return pa.array([b"".join(tokenizer.encode(t.as_py() or "")) for t in texts], pa.binary())

    return encode_text(text)


def decode(ids: Column, folder: str | None = None, named: bool = False) -> Column:
    """The text of ids that :func:`encode` made; for ``named`` see :meth:`Tokenizer.decode`. Null gives empty text."""
    sent = SentTokenizer(folder)

    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        tokenizer = sent.get()
        return pa.array(["".join(tokenizer.decode(r.as_py() or b"", named)) for r in rows], pa.string())

    return decode_ids(ids)


def round_trip(text: Column, folder: str | None = None, named: bool = False) -> Column:
    """A struct (ids, text): what :func:`encode` makes of a text, and what :func:`decode` makes of that.

    One function for both, as Spark would encode twice for chained ones.
    """
    sent = SentTokenizer(folder)

    @F.arrow_udf("struct<ids: binary, text: string>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        tokenizer = sent.get()
        ids = [b"".join(tokenizer.encode(t.as_py() or "")) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(("".join(tokenizer.decode(i, named)) for i in ids), pa.string())],
            ["ids", "text"])

    return there_and_back(text)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, source, n_tokens, ids) for every row, repeated rows included."""
    ids = docs.select("doc_id", "source", encode(F.col("text"), folder).alias("ids"))
    return ids.select("doc_id", "source", _count(F.col("ids")), "ids")


def _count(ids: Column) -> Column:
    return F.shiftright(F.octet_length(ids), 2).cast("long").alias("n_tokens")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), named=True).alias("made"))
    return docs.select("doc_id", _count(F.col("made.ids")), F.sha2("made.ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("made.text").cast("binary"), 256).alias("decoded_sha256"))
