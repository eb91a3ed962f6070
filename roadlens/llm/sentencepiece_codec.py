"""SentencePiece encoding with source offsets, and decoding.

A BPE model file is read once on the driver and shipped to the tasks. Encoding
keeps track of where every piece came from:

1. The text is normalised through the model's compiled character map. At each
   position the longest source sequence that the map knows is replaced, and
   every byte written remembers the source bytes it stands for.
2. The normalised text is cut where no piece can reach across (before a space
   that follows something else), and the merges run inside each such word.
   Words repeat, so their pieces are remembered in a table of bounded size.
3. Each piece's bytes are projected back to a span of source bytes.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.remembered import Remembered
from roadlens.llm.tables import documents, read_file, text_slices

SPACE = "\u2581"
#: Words whose pieces are remembered; the table is emptied when full.
REMEMBERED = 300_000
#: Longest word, in characters, worth remembering.
LONGEST_REMEMBERED = 64
#: Stands for the number of pieces of a text that must be encoded whole.
WHOLE = -(1 << 40)
#: Rank of a pair that doesn't merge.
NEVER = 1 << 62
#: Piece types of a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class CharacterMap:
    """The compiled character map of a model: a double-array trie of source
    sequences, followed by their zero-terminated replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known sequence at ``at``."""
        if not self.units:
            return None
        found, node = None, 0
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & ((1 << 31) | 0xFF) != text[end]:
                break
            node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
            if (unit >> 8) & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(0, start)]
        return found


def normalise(text: bytes, characters: CharacterMap) -> tuple[bytes, np.ndarray]:
    """The text after the character map, and for each of its bytes the source
    offset it stands for, with the source's length at the end."""
    if not characters.units:
        return text, np.arange(len(text) + 1, dtype=np.int32)
    out, source, at = bytearray(), [], 0
    while at < len(text):
        known = characters.longest(text, at)
        if known:
            length, new = known
        else:  # one code point stays as it is
            length = next((n for n in (1, 2, 3) if at + n >= len(text) or text[at + n] & 0xC0 != 0x80), 4)
            new = text[at : at + length]
        out += new
        source += [at] * len(new)
        at += length
    return bytes(out), np.array([*source, at], dtype=np.int32)


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


class Codec:
    """Encoder and decoder of one BPE model with byte pieces."""

    def __init__(self, data: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        model = pb.ModelProto.FromString(data)
        spec, trainer = model.normalizer_spec, model.trainer_spec
        kinds = [piece.type for piece in model.pieces]
        normal = {piece.piece: i for i, piece in enumerate(model.pieces) if piece.type == NORMAL}
        if (
            trainer.model_type != pb.TrainerSpec.BPE
            or kinds.count(BYTE) != 256
            or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}
            or trainer.treat_whitespace_as_suffix
            or not spec.escape_whitespaces
            or any(SPACE in piece.lstrip(SPACE) for piece in normal)
        ):
            raise ValueError("needs a BPE model with byte pieces, spaces as prefixes and no pieces across words")
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.dummy_prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        names = {piece.piece: i for i, piece in enumerate(model.pieces)}
        self.begin, self.end = names[trainer.bos_piece], names[trainer.eos_piece]
        self.ids = normal
        self.ranks = {piece: -model.pieces[i].score for piece, i in normal.items()}
        self.byte_ids = [names[f"<0x{value:02X}>"] for value in range(256)]
        self.surfaces = [piece.piece.replace(SPACE, " ").encode() if piece.type == NORMAL else b"" for piece in model.pieces]
        self.surfaces[kinds.index(UNKNOWN)] = trainer.unk_surface.encode()
        for value, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([value])
        self.silent = {i for i, kind in enumerate(kinds) if kind == CONTROL}
        self.spaced = {i for piece, i in normal.items() if piece.startswith(SPACE)}
        # Characters of no longer piece never merge, so they end a word.
        merging = re.escape("".join(sorted({c for piece in normal if len(piece) > 1 for c in piece} - {SPACE})))
        self.words = re.compile(f"{SPACE}*[{merging}]+|{SPACE}+|[^{merging}{SPACE}]")
        self.remembered: dict[str, bytes] = {}

    def _merged(self, word: str) -> list[str]:
        """The word's symbols after all merges: the best-ranked pair first,
        the leftmost of equals."""
        symbols, rank = list(word), self.ranks.get
        ranks = [rank(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            symbols[i] += symbols.pop(i + 1)
            ranks.pop(i)
            if i < len(ranks):
                ranks[i] = rank(symbols[i] + symbols[i + 1], NEVER)
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + symbols[i], NEVER)
        return symbols

    def _merged_long(self, word: str) -> list[str]:
        """:meth:`_merged` with a queue, whose time hardly grows faster than
        the word."""
        symbols: list[str] = list(word)
        ranks, n = self.ranks, len(symbols)
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(ranks[a + b], i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = following[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue  # one of the two has merged otherwise
            symbols[i], symbols[j] = left + right, ""
            k = following[i] = following[j]
            if k < n:
                before[k] = i
                if (both := symbols[i] + symbols[k]) in ranks:
                    heapq.heappush(queue, (ranks[both], i, symbols[i], symbols[k]))
            h = before[i]
            if h >= 0 and (both := symbols[h] + symbols[i]) in ranks:
                heapq.heappush(queue, (ranks[both], h, symbols[h], symbols[i]))
        return [symbol for symbol in symbols if symbol]

    def _word(self, word: str) -> bytes:
        """Id and byte length of each of a word's pieces, as packed integers."""
        short = len(word) <= LONGEST_REMEMBERED
        pieces = array("i")
        for symbol in self._merged(word) if short else self._merged_long(word):
            if (known := self.ids.get(symbol)) is not None:
                pieces.extend((known, len(symbol.encode())))
            else:
                for value in symbol.encode():
                    pieces.extend((self.byte_ids[value], 1))
        found = pieces.tobytes()
        if short:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[word] = found
        return found

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of a UTF-8 text, without begin and end, and the source
        offset at which each piece starts, closed by the last one's end."""
        plain, source = normalise(text, self.characters)
        if self.trim:  # leading, trailing and repeated spaces go
            while plain.endswith((b" ", SPACE.encode())):
                plain = plain.removesuffix(b" ").removesuffix(SPACE.encode())
                source = np.append(source[: len(plain)], source[-1])
            codes = np.frombuffer(plain, np.uint8)
            space = codes == 32
            keep = ~(space & np.concatenate(([True], space[:-1])))
            plain, source = codes[keep].tobytes(), source[np.append(np.flatnonzero(keep), len(plain))]
        if not plain:
            return np.empty(0, np.int32), np.zeros(1, np.int32)
        escaped = plain.decode().replace(" ", SPACE)
        # A space is one source byte but three in its escaped form.
        source = np.repeat(source, np.append(np.where(np.frombuffer(plain, np.uint8) == 32, 3, 1), 1))
        if self.dummy_prefix:
            escaped, source = SPACE + escaped, np.concatenate((source[[0, 0, 0]], source))
        known, word = self.remembered.get, self._word
        pieces = np.frombuffer(b"".join([known(w) or word(w) for w in self.words.findall(escaped)]), np.int32)
        ends = np.cumsum(pieces[1::2])
        return pieces[::2], source[np.concatenate(([0], ends))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids. Control pieces are silent, the first piece
        loses the space that encoding put before it, and bytes that form no
        character become U+FFFD each."""
        ids = list(ids)
        leading = 0
        if self.dummy_prefix or self.trim:
            for i in ids:
                leading += i in self.spaced
                if i not in self.silent and not (self.trim and self.surfaces[i] == b" "):
                    break
        if self.silent.isdisjoint(ids[1:-1]):
            runs = [ids]
        else:  # a control piece also ends a run of bytes
            runs = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        codecs.register_error("each_byte", _replace_each_byte)
        texts = (b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        return "".join(texts)[leading:]


class TokenCounter:
    """Numbers of pieces of texts, where neither ids nor offsets are needed.

    No piece reaches across words, so their numbers add up. The public library
    encodes the words not remembered."""

    def __init__(self, data: bytes):
        import sentencepiece

        self.plain = not Codec(data).characters.units  # also checks the model
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.remembered = Remembered(self.count_words)

    def count_words(self, words: list[str]) -> list[int]:
        """Pieces of each word. Spaces in a row, or signs that stand for them, can
        share a piece, so what lies between them has no number of its own."""
        counts = map(len, self.library.encode(words, num_threads=1))
        return [n if word and SPACE not in word else WHOLE for word, n in zip(words, counts, strict=True)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Pieces with begin and end of each text; a null text counts as empty."""
        texts = texts.fill_null("")
        if self.plain:
            words = pc.split_pattern(texts, " ")
            distinct = words.flatten().dictionary_encode()
            numbers = np.array(self.remembered.values(distinct.dictionary.to_pylist()), np.int64)
            found = np.add.reduceat(numbers[distinct.indices.to_numpy()], words.offsets.to_numpy()[:-1])
        else:
            found = np.full(len(texts), WHOLE)
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = len(self.library.encode(texts[i].as_py()))
        return found + 2


def token_counts(spark: SparkSession, text: Column, model_file: str) -> Column:
    """:meth:`TokenCounter.count` of a text column."""
    shared = spark.sparkContext.broadcast(TokenCounter(read_file(spark, model_file)))

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        counts = [shared.value.count(part.column("text")) for part in text_slices(iter([batch]), "text")]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return of_batch(text)


def load_codec(spark: SparkSession, model_file: str):
    """The model's :class:`Codec` as a broadcast variable. Workers keep it, and
    the words it has seen, from task to task."""
    return spark.sparkContext.broadcast(Codec(read_file(spark, model_file)))


#: What :func:`encode_texts` can return for a text, by column name.
OUTPUTS = {
    "token_ids": "array<int>",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
    "n_tokens": "bigint",
}


def encode_texts(
    docs: DataFrame,
    codec,
    outputs: tuple[str, ...] = ("token_ids", "token_starts", "token_ends"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id and the ``outputs`` asked for.

    ``token_ids`` are the text's piece ids with the begin and end pieces, and
    ``token_starts`` and ``token_ends`` the UTF-8 byte span of the source that
    each stands for. ``packed_ids`` holds the same ids as little-endian
    unsigned 32-bit integers, the form that training loaders map into memory,
    ``decoded`` the text decoded from them and ``n_tokens`` their number. A
    null text counts as empty and gives the begin and end pieces alone.
    """
    def lists(arrays: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(arrays).astype(np.int32))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec.value
        for part in text_slices(batches, "text"):
            encoded = [model.encode(text.as_py() or b"") for text in part.column("text").cast(pa.binary())]
            ids = [np.concatenate(([model.begin], pieces, [model.end])).astype("<u4") for pieces, _ in encoded]
            make = {
                "token_ids": lambda: lists(ids),
                "token_starts": lambda: lists([np.concatenate(([0], offsets)) for _, offsets in encoded]),
                "token_ends": lambda: lists([np.concatenate(([0], offsets[1:], offsets[-1:])) for _, offsets in encoded]),
                "packed_ids": lambda: pa.array((x.tobytes() for x in ids), pa.binary()),
                "decoded": lambda: pa.array((model.decode(x.tolist()) for x in ids), pa.string()),
                "n_tokens": lambda: pa.array(map(len, ids), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([part.column("id"), *(make[name]() for name in outputs)], names=["id", *outputs])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = "".join(f", {name} {OUTPUTS[name]}" for name in outputs)
    found = slim.mapInArrow(encode_batches, f"id {slim.schema['id'].dataType.simpleString()}{columns}")
    return found.withColumnRenamed("id", id_col)


def sentencepiece_query(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every
    document. The model defaults to ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``."""
    codec = load_codec(spark, model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encode_texts(documents(spark, folder), codec, ("n_tokens", "packed_ids", "decoded")).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
