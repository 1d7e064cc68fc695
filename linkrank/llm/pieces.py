"""SentencePiece BPE encoding and decoding, vectorized over all words in a batch."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linkrank.llm.batches import (
    Batches,
    to_binary_array,
    to_code_points,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    slice_batches,
)
from linkrank.llm.columns import doc_id, select_id_and_text

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A word needs one iteration per merge, so words longer than this are encoded in chunks and then joined.
PART_SYMBOLS = 128

# Decoding uses bytes that never occur in UTF-8 as sentinels for an invalid byte, a word boundary and a control token.
BAD_BYTE = b"\xf8"
MARK_BYTE = b"\xf9"
CONTROL_BYTE = b"\xfa"
# Maps Python's surrogate escapes for undecodable bytes to their replacements.
ESCAPES = {
    0xDC00 + byte: "" if byte == CONTROL_BYTE[0] else "\N{REPLACEMENT CHARACTER}"
    for byte in range(128, 256)
}

# Test inputs that detect models that normalize, trim or drop characters.
PROBE_TEXTS = [
    "",
    " ",
    "  a  b ",
    "A\tb\n",
    "\N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}",
    "\U0010fffd",
]


class PieceModel:
    """An array-backed BPE vocabulary with byte fallback. The word boundary marker is stored as a space.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(
        self,
        pieces: dict[str, int],
        scores: np.ndarray,
        byte_ids: np.ndarray,
        surfaces: list[bytes],
    ):
        self._size = len(surfaces)
        self._byte_ids = byte_ids
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spellings = {symbol: piece for piece, symbol in pieces.items()}
        # The highest score has rank 0. A final sentinel rank marks pairs that cannot be merged.
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], self._size)
        char_ids = {
            ord(piece): symbol for piece, symbol in pieces.items() if len(piece) == 1
        }
        self._letters = np.full(max(char_ids) + 2, -1, np.int32)
        self._letters[list(char_ids)] = list(char_ids.values())
        merges = sorted(
            (pieces[piece[:split]] << 32 | pieces[piece[split:]], symbol)
            for piece, symbol in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self._pairs, self._merged = np.array([*merges, (2**62, self._size)]).T.copy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct word is encoded once."""
        spaced = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(spaced, ""), spaced, pc.binary_replace_slice(spaced, 0, 0, " ")
            )
        )
        is_space = data == ord(" ")
        starts_word = np.zeros(len(data) + 1, bool)
        starts_word[1:-1] = is_space[1:] & ~is_space[:-1]
        starts_word[offsets] = True
        bounds = np.flatnonzero(starts_word)
        words = to_binary_array(data, bounds).view(pa.string()).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._spell_out(*self._encode_words(words.dictionary)).take(words.indices)
        )
        return to_list_array(ids, word_offsets[np.searchsorted(bounds, offsets)])

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_lists(lists)
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids).fill_null(b""))
        texts = []
        for start, stop in pairwise(piece_offsets[offsets].tolist()):
            raw = (
                data[start:stop]
                .tobytes()
                .lstrip(CONTROL_BYTE)
                .removeprefix(MARK_BYTE)
                .replace(MARK_BYTE, b" ")
            )
            try:
                texts.append(raw.decode())
            except UnicodeDecodeError:
                texts.append(raw.decode(errors="surrogateescape").translate(ESCAPES))
        return pa.array(texts, pa.string())

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        char_ids = self._letters.take(code_points, mode="clip").astype(np.int64)
        return np.where(char_ids < 0, code_points + self._size, char_ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols of all words, with per-word offsets."""
        code_points, lengths = to_code_points(words)
        chunk_counts = -(-lengths // PART_SYMBOLS)
        remaining = (
            np.repeat(lengths, chunk_counts)
            - expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * PART_SYMBOLS
        )
        symbols, offsets = self._merge(
            self._symbols(code_points), np.minimum(remaining, PART_SYMBOLS)
        )
        first_chunks = lengths_to_offsets(chunk_counts)
        symbol_counts = np.diff(offsets[first_chunks])
        segments = []
        cursor = 0
        for word_index in np.flatnonzero(chunk_counts > 1):
            bounds = offsets[
                first_chunks[word_index] : first_chunks[word_index + 1] + 1
            ]
            word_symbols = self._join(
                [symbols[start:stop].tolist() for start, stop in pairwise(bounds)]
            )
            segments += [symbols[cursor : bounds[0]], word_symbols]
            symbol_counts[word_index], cursor = len(word_symbols), bounds[-1]
        return np.concatenate([*segments, symbols[cursor:]]), lengths_to_offsets(
            symbol_counts
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges to concatenated words and return their symbols and offsets.

        Each iteration merges the leftmost best-ranked pair of every word, found with a single segmented
        minimum. The arrays are then compacted and finished words are dropped from them.
        """
        bounds = lengths_to_offsets(lengths)
        positions = np.arange(len(symbols))
        result = np.full(len(symbols), -1)
        merged = np.empty_like(symbols)
        stale = positions
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            pairs = symbols[stale] << 32 | symbols.take(stale + 1, mode="clip")
            pair_indices = np.searchsorted(self._pairs, pairs)
            merged[stale] = np.where(
                self._pairs[pair_indices] == pairs,
                self._merged[pair_indices],
                self._size,
            )
            merged[offsets[1:] - 1] = self._size

            best = np.minimum.reduceat(
                self._ranks[merged] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            can_merge = best >> 32 < self._size
            merge_indices = best[can_merge] & 0xFFFFFFFF
            keep_mask = np.repeat(can_merge, lengths)
            result[positions[~keep_mask]] = symbols[~keep_mask]
            symbols[merge_indices], keep_mask[merge_indices + 1] = (
                merged[merge_indices],
                False,
            )

            active = np.flatnonzero(keep_mask)
            symbols = symbols[active]
            positions = positions[active]
            merged = merged[active]
            lengths = lengths[can_merge] - 1
            merge_indices += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            stale = np.concatenate([merge_indices - 1, merge_indices])
        return result[result >= 0], lengths_to_offsets(result >= 0)[bounds]

    def _join(self, parts: list[list[int]]) -> list[int]:
        """Combine separately encoded chunks into the encoding of the full word.

        A symbol sequence is a text's encoding if and only if every adjacent pair is the encoding of its
        own text. Each chunk boundary is therefore re-encoded in a growing window until both ends are unchanged.
        """
        word_symbols, cache = parts[0], {}
        for part in parts[1:]:
            radius = 2
            while True:
                before, after = word_symbols[-radius:], part[:radius]
                text = "".join(
                    self._spellings.get(symbol) or chr(symbol - self._size)
                    for symbol in before + after
                )
                if text not in cache:
                    code_points, lengths = to_code_points(pa.array([text]))
                    cache[text] = self._merge(self._symbols(code_points), lengths)[
                        0
                    ].tolist()
                merged = cache[text]
                if (radius >= len(word_symbols) or merged[0] == before[0]) and (
                    radius >= len(part) or merged[-1] == after[-1]
                ):
                    break
                radius *= 4
            word_symbols[-radius:] = merged + part[radius:]
        return word_symbols

    def _spell_out(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Convert symbols to lists of token ids, using UTF-8 byte fallback for out-of-vocabulary characters."""
        code_points = symbols - self._size
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        utf8_bytes = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(widths)[offsets])


def load_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. The file is only needed on the driver.

    It must be a BPE model with byte fallback that does not normalize text, prepends a word boundary
    marker and never merges across words. Any other model raises ``ValueError``.
    """
    processor = SentencePieceProcessor(model_file=path)
    pieces, byte_ids, surfaces = {}, {}, []
    for symbol, piece in enumerate(
        processor.id_to_piece(list(range(processor.get_piece_size())))
    ):
        if processor.is_byte(symbol):
            byte_ids[int(piece[1:-1], 16)] = symbol
            surfaces.append(min(bytes.fromhex(piece[3:-1]), BAD_BYTE))
        elif processor.is_control(symbol) or processor.is_unknown(symbol):
            surfaces.append(processor.decode([symbol]).encode() or CONTROL_BYTE)
        else:
            pieces[piece.replace(WORD_BOUNDARY_MARKER, " ")] = symbol
            surfaces.append(
                piece.encode().replace(WORD_BOUNDARY_MARKER.encode(), MARK_BYTE)
            )
    respects_word_boundaries = not any(" " in piece.lstrip(" ") for piece in pieces)
    if (
        len(byte_ids) == 256
        and respects_word_boundaries
        and set("".join(pieces)) <= pieces.keys()
    ):
        scores = np.array(processor.get_score(list(range(len(surfaces)))))
        model = PieceModel(
            pieces, scores, np.array([byte_ids[byte] for byte in range(256)]), surfaces
        )
        probes = [*PROBE_TEXTS, "\n".join(pieces)]
        if model.encode(pa.array(probes)).to_pylist() == processor.encode(
            probes, num_threads=1
        ):
            return model
    raise ValueError(f"{path} is not a plain BPE model with byte fallback")


def encode_texts(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Return ``(doc_id, ids)`` for each input row, with the same token ids as the SentencePiece library.

    No BOS or EOS token is added. ``with_decoded`` also decodes the ids into a ``decoded`` column in the
    same pass. Null or empty text produces no ids, and texts and words are never truncated. When scores
    tie, the leftmost pair merges first. Duplicate rows and null ids are preserved, and extra columns
    are ignored.
    """

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", model.decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    schema = "doc_id long, ids array<int>"
    return select_id_and_text(docs).mapInArrow(
        encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

    Null lists, null ids and control ids produce no text. An out-of-vocabulary id raises an error.
    """

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    token_ids = encoded.select(doc_id(), F.col("ids").cast("array<int>").alias("ids"))
    return token_ids.mapInArrow(decode, "doc_id long, text string")
