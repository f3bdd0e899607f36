"""SentencePiece BPE encoding and decoding, implemented as vectorised merge rounds over flat symbol arrays.

The sentencepiece package is only used to load the model file. Tokenization on the executors runs in numpy.
"""

import os
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import lengths_to_offsets, concat_ranges
from loadwright.llm.batches import (
    CHUNK_BYTES,
    build_binary_array,
    flatten_bytes,
    flatten_code_points,
    flatten_lists,
    build_list_array,
    map_chunks,
    iter_chunk_slices,
)
from loadwright.llm.frames import prepare_for_python_udf, sanitize_text

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# A word needs one round per merge, so words with more symbols than this use a heap instead.
LONG_WORD_THRESHOLD = 256
# Measured in bytes of text. Larger batches benefit more from word deduplication.
ENCODE_BATCH_SIZE = 2**20
# Detects unsupported models: with normalisation or without byte fallback, sentencepiece encodes this differently.
PROBE_TEXT = "  Ｆine ﬁles,\tcafé  \U0010fffd\n"


class SentencePieceModel:
    """A BPE tokenizer with byte fallback. Spaces may only appear at the start of a piece."""

    def __init__(
        self,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        special_tokens: dict[int, str],
        eos_id: int,
    ):
        """`pieces` maps text to (id, score). `special_tokens` maps control and unknown ids to their decoded text."""
        self._end_id = eos_id
        self._size = len(pieces) + len(byte_ids) + len(special_tokens)
        self._byte_ids = np.array(byte_ids)
        char_to_id = {
            ord(text): token_id
            for text, (token_id, _) in pieces.items()
            if len(text) == 1
        }
        self._characters, self._character_ids = pd.Index(list(char_to_id)), np.array(
            [*char_to_id.values(), self._size]
        )
        merges = {
            self._pair(pieces[text[:split]][0], pieces[text[split:]][0]): piece
            for text, piece in pieces.items()
            for split in range(1, len(text))
            if text[:split] in pieces and text[split:] in pieces
        }
        merged_ids, scores = zip(*merges.values())
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(merged_ids)
        # Pairs with no merge rule get index -1, which selects the last rank (lowest priority).
        self._ranks = np.append(
            np.unique(-np.array(scores), return_inverse=True)[1], len(scores)
        )

        id_to_bytes = {
            token_id: text.encode() for text, (token_id, _) in pieces.items()
        }
        self._opens_word = np.array(
            [
                id_to_bytes.get(token_id, b"").startswith(b" ")
                for token_id in range(self._size)
            ]
        )
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        id_to_bytes |= {
            token_id: text.encode() for token_id, text in special_tokens.items()
        }
        self._surfaces = pa.array(
            [id_to_bytes[token_id] for token_id in range(self._size)], pa.large_binary()
        )

    def encode(self, texts: pa.Array, add_end: bool = False) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct word is encoded only once."""
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.string()), ""
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_space = data == ord(" ")
        is_word_start = np.append(is_space, True) & ~np.append(False, is_space)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_words(words.dictionary.view(pa.large_string())).take(
                words.indices
            )
        )
        offsets = id_offsets[np.searchsorted(word_offsets, offsets)]
        if add_end:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return build_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Control tokens are dropped and each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        # A multi-byte character cannot span a control token.
        data, after_control = (
            np.append(data, np.uint8(0)),
            byte_offsets[:-1][np.diff(byte_offsets) == 0],
        )
        data[after_control[data[after_control] & 0xC0 == 0x80]] = 0xFF
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        first_nonempty = (
            np.searchsorted(byte_offsets, starts[starts < ends], "right") - 1
        )
        starts[starts < ends] += self._opens_word[ids[first_nonempty]]
        return pa.array(
            [
                _decode_utf8(data[start:end].tobytes())
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )

    def _pair(self, left, right):
        return left * (self._size + 1) + right

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(self._pair(left, right))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = flatten_code_points(words)
        symbols = self._character_ids[
            self._characters.get_indexer(code_points.astype(np.int64))
        ]
        lengths = np.diff(offsets)
        is_short = lengths <= LONG_WORD_THRESHOLD
        self._merge_in_rounds(
            symbols,
            concat_ranges(offsets[:-1][is_short], lengths[is_short]),
            lengths[is_short],
        )
        for word_idx in np.flatnonzero(~is_short):
            self._merge_by_heap(symbols[offsets[word_idx] : offsets[word_idx + 1]])

        # Expand to byte positions: emit each piece at its first byte, and use byte fallback for unknown characters.
        data, byte_offsets = flatten_bytes(words)
        is_lead_byte = data & 0xC0 != 0x80
        symbols = symbols[np.cumsum(is_lead_byte) - 1]
        ids = np.where(
            symbols == self._size,
            self._byte_ids[data],
            np.where(is_lead_byte, symbols, -1),
        )
        return build_list_array(
            ids[ids >= 0].astype(np.int32), lengths_to_offsets(ids >= 0)[byte_offsets]
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the words at `positions`. The right symbol of each merged pair is set to -1."""
        merges = self._merge_of(symbols[positions], symbols[np.roll(positions, -1)])
        merges[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            # Select the pair with the smallest rank in each word, taking the leftmost on ties.
            best = (
                np.minimum.reduceat(
                    self._ranks[merges] << 32 | np.arange(len(positions)), starts
                )
                & 0xFFFFFFFF
            )
            can_merge = merges[best] >= 0
            is_active = np.repeat(can_merge, lengths)
            best = best[can_merge]
            starts = starts[can_merge]
            lengths = lengths[can_merge]
            symbols[positions[best]], symbols[positions[best + 1]] = (
                self._merged[merges[best]],
                -1,
            )
            merges[best], is_active[best + 1] = -1, False
            left = best[best > starts]
            right = best[best + 2 < starts + lengths]
            merges[left - 1] = self._merge_of(
                symbols[positions[left - 1]], symbols[positions[left]]
            )
            merges[right] = self._merge_of(
                symbols[positions[right]], symbols[positions[right + 2]]
            )
            positions = positions[is_active]
            merges = merges[is_active]
            lengths = lengths - 1

    def _merge_by_heap(self, symbols: np.ndarray) -> None:
        """Apply BPE merges in place to a single long word using a priority queue."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def get_merge_candidates(left: int, right: int) -> list[tuple]:
            pair = (
                self._pair(symbols[left], symbols[right])
                if 0 <= left and right < len(symbols)
                else -1
            )
            if pair not in self._pairs:
                return []
            merge_idx = self._pairs.get_loc(pair)
            return [
                (
                    int(self._ranks[merge_idx]),
                    left,
                    right,
                    next_pos[right],
                    self._merged[merge_idx],
                )
            ]

        heap = [
            entry
            for pair in pairwise(range(len(symbols)))
            for entry in get_merge_candidates(*pair)
        ]
        heapify(heap)
        while heap:
            _, left, right, end, merged_id = heappop(heap)
            if (
                symbols[left] >= 0
                and next_pos[left] == right
                and next_pos[right] == end
            ):
                symbols[left], symbols[right], next_pos[left], prev_pos[end] = (
                    merged_id,
                    -1,
                    end,
                    left,
                )
                for entry in get_merge_candidates(
                    prev_pos[left], left
                ) + get_merge_candidates(left, end):
                    heappush(heap, entry)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def read_model(path: str | None = None) -> SentencePieceModel:
    """Load a SentencePiece .model file. Defaults to DEFAULT_MODEL in the $TOKENIZER_DIR directory."""
    sp = sentencepiece.SentencePieceProcessor(
        model_file=path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    token_ids = range(sp.get_piece_size())
    special_tokens = {
        i: sp.decode([i]) for i in token_ids if sp.is_control(i) or sp.is_unknown(i)
    }
    pieces = {
        sp.id_to_piece(token_id).replace(SPACE_MARK, " "): (
            token_id,
            sp.get_score(token_id),
        )
        for token_id in token_ids
        if token_id not in special_tokens and not sp.is_byte(token_id)
    }
    byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if all(map(sp.is_byte, byte_ids)) and not any(
        " " in text.lstrip(" ") for text in pieces
    ):
        model = SentencePieceModel(pieces, byte_ids, special_tokens, sp.eos_id())
        if model.encode(pa.array([PROBE_TEXT])).to_pylist() == [sp.encode(PROBE_TEXT)]:
            return model
    raise ValueError(
        "only byte-pair models with byte fallback, without normalisation or pieces across words, are read"
    )


def encode_texts(
    docs: DataFrame, model: SentencePieceModel, add_end: bool = True
) -> DataFrame:
    """Add an `ids` column matching sentencepiece's encoding of the full text, with the EOS id appended if `add_end`.

    Null text is treated as empty and yields only the EOS id. Rows are encoded independently, without a shuffle.
    Empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            lambda chunk: model.encode(chunk, add_end), texts, ENCODE_BATCH_SIZE
        )

    return prepare_for_python_udf(docs).withColumn("ids", encode_udf(sanitize_text()))


def decode_ids(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null lists count as empty; null or out-of-vocabulary ids raise an error."""

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(id_lists.value_lengths().to_numpy(), CHUNK_BYTES)
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(model.decode(id_lists[chunk]) for chunk in chunks),
            ]
        )

    return df.withColumn(
        "decoded", decode_udf(F.coalesce("ids", F.array().cast("array<int>")))
    )


def encode_and_decode(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_ids` in a single Python UDF."""

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, add_end=True)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(round_trip_chunk, texts, ENCODE_BATCH_SIZE)

    result_df = prepare_for_python_udf(docs).withColumn(
        "ids", round_trip_udf(sanitize_text())
    )
    return result_df.withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )
