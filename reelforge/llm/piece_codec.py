"""SentencePiece BPE encoding that uses backtracking instead of applying merges to the whole text.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
re-encoding the pair's concatenated text yields the same two pieces. The encoder greedily takes the longest
piece compatible with the previous one, and backtracks when there is none. A bitset of failed positions
keeps the running time linear in the length of the text.
"""

import re
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from reelforge.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets

_SPACE_MARKER = "▁"
_NO_MERGE = float("-inf")
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")

# Per-worker cache limits. Eviction affects performance only, not results.
_PAIR_CACHE_SIZE = 2**18
_CHUNK_CACHE_SIZE = 2**18
_MAX_CACHED_CHUNK_BYTES = 32

# Detects unsupported models: those that normalise text or aren't BPE encode this string differently.
_VALIDATION_TEXT = "  Ｔhe ﬁrst  Étude\tof unbelievably tokenised 2024 ☃\U0001f9ff\n "


class PieceCodec:
    """Encoder and decoder for a serialised SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._begin = processor.bos_id()
        self._end = processor.eos_id()
        self._texts = [
            processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in range(len(processor))
        ]
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if (
            not all(map(processor.is_byte, self._byte_ids))
            or min(self._begin, self._end) < 0
        ):
            raise ValueError("the model needs byte fallback and begin and end pieces")
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        for piece_id in range(len(processor)):
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                special_surfaces[piece_id] = processor.decode([piece_id]).encode()
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(self._texts)
            if piece_id not in special_surfaces
        }
        self._scores = {
            text: processor.get_score(piece_id) for text, piece_id in vocab.items()
        }
        self._index_pieces(
            {
                text: piece_id
                for text, piece_id in vocab.items()
                if self._merge(text) == [text]
            }
        )
        self._index_surfaces(special_surfaces)
        self._known_pairs: dict[int, bool] = {}
        self._known_chunks: dict[bytes, bytes] = {}
        if self.encode(pa.array([_VALIDATION_TEXT]))[0].as_py() != processor.encode(
            _VALIDATION_TEXT, add_bos=True, add_eos=True
        ):
            raise ValueError(
                "only merge-type models that don't normalise text are supported"
            )

    def _index_pieces(self, vocab: dict[str, int]) -> None:
        """Build the Aho-Corasick automaton, the longest-proper-prefix table and the table of splittable byte pairs."""
        self._automaton = ahocorasick.Automaton()
        self._lengths = list(map(len, self._texts))
        self._shorter = [None] * len(self._texts)
        internal_byte_pairs = set()
        for text, piece_id in vocab.items():
            self._automaton.add_word(text, (len(text) - 1, piece_id))
            self._shorter[piece_id] = next(
                (
                    vocab[text[:n]]
                    for n in range(len(text) - 1, 0, -1)
                    if text[:n] in vocab
                ),
                None,
            )
            internal_byte_pairs.update(pairwise(text.encode()))
        self._automaton.make_automaton()
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = separable[tuple(zip(*internal_byte_pairs))] = False
        self._separable = separable.ravel()

    def _index_surfaces(self, special_surfaces: dict[int, bytes]) -> None:
        """Build the decoding table: the surface forms of all ids, followed by their start-of-text variants."""
        surfaces = [
            special_surfaces.get(piece_id, text.encode())
            for piece_id, text in enumerate(self._texts)
        ]
        initial_surfaces = [
            special_surfaces.get(piece_id, text.removeprefix(" ").encode())
            for piece_id, text in enumerate(self._texts)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in surfaces])

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, taking the highest-scoring pair first and the leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _compatible(self, left: int, right: int) -> bool:
        """Check whether re-encoding the concatenated text of two pieces yields the same two pieces."""
        key = left * len(self._texts) + right
        is_compatible = self._known_pairs.get(key)
        if is_compatible is None:
            if len(self._known_pairs) >= _PAIR_CACHE_SIZE:
                self._known_pairs.clear()
            pair = [self._texts[left], self._texts[right]]
            is_compatible = self._known_pairs[key] = (
                self._merge(pair[0] + pair[1]) == pair
            )
        return is_compatible

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Return the unique compatible sequence of pieces, given the longest matching piece at each position."""
        lengths = self._lengths
        prefix_ids = self._shorter
        is_compatible = self._compatible
        failed_positions = bytearray(len(longest_matches) // 8 + 1)
        pieces = []
        position = 0
        piece = longest_matches[0]
        while True:
            stop = position + lengths[piece]
            if not failed_positions[stop >> 3] >> (stop & 7) & 1 and (
                not pieces or is_compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                if stop == len(longest_matches):
                    return pieces
                position, piece = stop, longest_matches[stop]
                continue
            while (piece := prefix_ids[piece]) is None:
                failed_positions[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= lengths[piece]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        """Encode a chunk whose boundaries no piece crosses as packed ids, with byte fallback for unknown characters."""
        text = _decode_utf8(chunk)
        longest_matches = [None] * len(text)
        for end_index, (distance_to_start, piece) in self._automaton.iter(text):
            longest_matches[end_index - distance_to_start] = piece
        longest_matches.append(None)
        ids, position = [], 0
        while position < len(text):
            next_unknown = longest_matches.index(None, position)
            if next_unknown > position:
                ids += self._backtrack(longest_matches[position:next_unknown])
            if next_unknown < len(text):
                ids += [self._byte_ids[byte] for byte in text[next_unknown].encode()]
            position = next_unknown + 1
        packed = array("i", ids).tobytes()
        if len(chunk) <= _MAX_CACHED_CHUNK_BYTES:
            self._known_chunks[chunk] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, adding BOS and EOS. Each distinct chunk is encoded only once."""
        if len(self._known_chunks) > _CHUNK_CACHE_SIZE:
            self._known_chunks.clear()
        data, offsets = flatten_bytes(
            pc.replace_substring(texts.cast(pa.large_binary()), _SPACE_MARKER, " ")
        )
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
        get_cached = self._known_chunks.get
        encoded = [
            get_cached(chunk) or self._encode_chunk(chunk)
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed, packed_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        ids = packed.view(np.int32)
        list_offsets = (
            packed_offsets[np.searchsorted(chunk_offsets, offsets)] // ids.itemsize
        )
        ids = np.insert(
            ids,
            np.repeat(list_offsets, 2)[1:-1],
            np.tile([self._begin, self._end], len(texts)),
        )
        return pa.ListArray.from_arrays(
            list_offsets + 2 * np.arange(len(list_offsets)), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, removing the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self._end).to_numpy().astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._texts):
            raise ValueError(f"ids must lie between 0 and {len(self._texts) - 1}")
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, list_offsets[:-1])
        ]
        ids[first_visible[first_visible < list_offsets[1:]]] += len(self._texts)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        return pa.array(
            map(_decode_utf8, unflatten_bytes(data, offsets[list_offsets]).to_pylist()),
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub("�", data.decode(errors="surrogateescape"))
