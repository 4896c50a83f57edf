"""Exact byte-level BPE encoding and decoding of whole texts.

Encoding never replays merges over a text.  An Aho-Corasick automaton gives the
longest vocabulary matches of a word; a row of tokens is the BPE result exactly
when every adjacent pair is *compatible* (the two tokens' joined bytes encode
to that pair), so the matches are checked against a table of pairs and a
failing one is shortened, or the token before it is, marking dead ends so that
no position is tried twice.  Decoding copies byte ranges through an offset
table of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.llm.held import held
from reelframe.llm.words import EXACT_BYTE_CODES, SMALL_BLOCK, range_hashes, text_blocks

#: How byte-level vocabularies split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: Entries a worker remembers of words and of pairs before it starts anew.
REMEMBERED = 150_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


SPACE, OTHER_SPACE, LETTER, NUMBER, OTHER = range(5)


def _character_kinds() -> np.ndarray:
    """The kind of every code point, as WORD_PATTERN tells them apart."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype("<u4").tobytes().decode("utf-32-le")
    for kind, name in ((OTHER_SPACE, "White_Space"), (LETTER, "L"), (NUMBER, "N")):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[np.frombuffer(run.group().encode("utf-32-le"), "<u4")] = kind
    kinds[ord(" ")] = SPACE
    return kinds


def split_words(codes: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of WORD_PATTERN begin in texts of code points laid end to end.

    A word is a run of one kind.  Of white space before a run, the last
    character is set apart, and joins the run if it is a blank.  An apostrophe
    that begins a word takes one of seven endings with it.
    """
    n = len(codes)
    kind = kinds[codes]
    first = np.zeros(n + 3, bool)
    first[offsets] = True
    space = kind <= OTHER_SPACE
    run = np.where(space, OTHER_SPACE, kind)
    begins = first.copy()
    begins[1:n] |= run[1:] != run[:-1]
    after = np.flatnonzero(begins[1:n] & ~first[1:n] & ~space[1:] & space[:-1]) + 1
    begins[after - 1] = True
    begins[after] = kind[after - 1] != SPACE
    quotes = np.flatnonzero((codes == ord("'")) & begins[:n])
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quotes + 1]
    pair = np.isin(one.astype(np.int64) << 21 | two, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quotes + 1] & ~first[quotes + 2]
    for found, length in ((quotes[short], 2), (quotes[pair], 3)):
        begins[found + 1] = False
        begins[found + length] = True
    return np.flatnonzero(begins[:n])


class Vocabulary:
    """A byte-level BPE vocabulary in the tokenizers JSON format.

    Every token must be what its own bytes encode to, as in trained vocabularies.
    Bytes are held as Latin-1 strings, one character a byte.
    """

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        letters = _byte_letters()
        spell = lambda token: bytes(letters[c] for c in token).decode("latin-1")
        self.ids = {spell(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        once = {token: token for token in self.ids}
        self.ranks = {(once[spell(a)], once[spell(b)]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = {once["".join(pair)]: (rank, pair) for pair, rank in self.ranks.items()}
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = regex.compile(WORD_PATTERN)
        self.kinds = _character_kinds()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.matches = ahocorasick.Automaton()
        for token in self.ids:
            self.matches.add_word(token, token)
        self.matches.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int, int]]] = {}
        self.known: dict[str, bytes] = {}
        spelled = {i: t.encode("latin-1") for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def _edge(self, token: str, side: int) -> list[tuple[str, int, int]]:
        """The pieces that stand at one edge of a token while its merges run, each with the ranks at which it appears and goes."""
        found = self.edges.get((token, side))
        if found is None:
            found, gone = [], len(self.ranks)
            while token:
                born, parts = self.made.get(token, (-1, ("", "")))
                found.append((token, born, gone))
                token, gone = parts[side], born
            self.edges[token or found[0][0], side] = found
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.

        A crossing pair merges if both pieces are there before either goes into
        another merge; of two equal pairs the left one merges first.
        """
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[left, right] = not any(
                (rank := self.ranks.get((a, b))) is not None and (when := max(rank, born_a, born_b)) < gone_a and when <= gone_b
                for a, born_a, gone_a in self._edge(left, 1)
                for b, born_b, gone_b in self._edge(right, 0)
            )
        return found

    def tokens(self, word: str) -> list[str]:
        """Tokens of one word by longest matches, shortened where a pair is not compatible."""
        out = [token for _, token in self.matches.iter_long(word)]
        if all(map(self.compatible, out, out[1:])):
            return out
        out, at, dead = [], 0, set()
        token = self._longest(word, 0, len(word))
        while at < len(word):
            while token and (at + len(token) in dead or out and not self.compatible(out[-1], token)):
                token = self._longest(word, at, at + len(token) - 1)
            if token:
                out.append(token)
                at += len(token)
                token = self._longest(word, at, len(word))
            else:
                dead.add(at)
                token = out.pop()
                at -= len(token)
        return out

    def _longest(self, word: str, start: int, end: int) -> str:
        """The longest token that word[start:end] begins with; '' for none."""
        return next((token for _, token in self.matches.iter_long(word, start, end)), "") if end > start else ""

    def word_ids(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = b"".join(map(self.packed.__getitem__, self.tokens(word.decode("latin-1"))))
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of one text, packed as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.specials else [text]
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else b"".join(self.word_ids(w.encode()) for w in self.words.findall(part))
            for part in parts
        )

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts laid end to end, and their offsets; each distinct word is encoded once.

        A special token's text must not occur in them.
        """
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        at = np.flatnonzero((data & 0xC0) != 0x80)
        codes = data if len(at) == len(data) else np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        starts = at[split_words(codes, np.searchsorted(at, offsets), self.kinds)]
        ends = np.append(starts[1:], len(data))
        _, example, which = np.unique(range_hashes(EXACT_BYTE_CODES[data], starts, ends), return_index=True, return_inverse=True)
        ids = [self.word_ids(raw[a:b]) for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        begin = (np.cumsum(lengths) - lengths)[which]
        out = np.concatenate([[0], np.cumsum(lengths[which])])
        packed = np.frombuffer(b"".join(ids), "<u4")
        return packed[np.arange(out[-1]) + np.repeat(begin - out[:-1], lengths[which])], out[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of rows of ids laid end to end; bytes that are no UTF-8 become the replacement character."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], lengths)].tobytes()
        bounds = ends[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


    def digest(self, packed: pa.BinaryScalar) -> str:
        """SHA-256 of the text that packed ids decode to."""
        ids = np.frombuffer(packed.as_buffer(), "<u4")
        return hashlib.sha256(self.decode(ids, np.array([0, len(ids)]))[0].encode()).hexdigest()


def _vocabulary(file_text: str) -> Vocabulary:
    return held(("vocabulary", hashlib.sha256(file_text.encode()).digest()), lambda: Vocabulary(file_text))


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, vocabulary: str, column: str = "text", into: str = "token_ids", digest: str | None = None) -> DataFrame:
    """Every row with its whole text's token ids, packed as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids.  ``digest`` names a further column for
    the SHA-256 of the text that the ids decode to.  Columns already named as the
    results are replaced; all others are kept.
    """
    added = [into] + ([digest] if digest else [])
    kept = df.drop(*added)
    file = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(file.value)
        for rows, data, offsets in text_blocks(batches, column, SMALL_BLOCK):
            raw = data.tobytes()
            if vocab.specials and vocab.specials.search(raw.decode()):
                packed = pa.array([vocab.encode(raw[a:b].decode()) for a, b in zip(offsets, offsets[1:])], pa.binary())
            else:
                ids, bounds = vocab.encode_block(data, offsets)
                packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)])
            digests = [pa.array([vocab.digest(ids) for ids in packed], pa.string())] if digest else []
            yield pa.RecordBatch.from_arrays([*rows.columns, packed, *digests], names=[*rows.schema.names, *added])

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *map(T.StructField, added, [T.BinaryType(), T.StringType()])]))


def decode_tokens(df: DataFrame, vocabulary: str, column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Every row with the text that its packed token ids stand for; null ids give an empty text."""
    kept = df.drop(into)
    file = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(file.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                packed = [x or b"" for x in rows.column(column).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])]).astype(np.int64)
                texts = vocab.decode(np.frombuffer(b"".join(packed), "<u4"), offsets)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, into])

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField(into, T.StringType())]))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text, for each document."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary).drop("text")
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
