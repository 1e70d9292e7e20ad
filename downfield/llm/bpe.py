"""Byte-level BPE encoding and decoding using the token ranks of a published vocabulary.

The encoder does not replay merges. A token sequence is the BPE encoding if and only if every
adjacent pair is compatible, meaning that encoding the pair's bytes alone yields the same two
tokens. The encoder therefore takes the longest matching token that is compatible with the previous
one, and backtracks if there is none. Each position is abandoned at most once, so encoding runs in
linear time.
"""

import base64
import math
from array import array
from collections.abc import Callable, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from downfield.llm.splitting import SPLIT_PATTERN, split_text
from downfield.llm.words import null_to_empty
from downfield.llm.workers import apply_batch_udf, broadcast_factory

_MEMO_ENTRIES = 650_000
_MAX_CACHED_PIECE_CHARS = 64


class Tokenizer:
    """Builds encode and decode column expressions for a vocabulary broadcast to the executors.

    Rows are processed independently, so row ids, other columns and duplicates do not affect the
    result. The letter and number classes in the split pattern follow Unicode 16.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not capture groups")
        latin1_ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        encoder_args = (latin1_ranks, recover_merges(latin1_ranks), pattern)
        self._encoder = broadcast_factory(
            spark, lambda args: Encoder(*args), encoder_args
        )
        self._tokens = broadcast_factory(spark, _tokens_by_id, dict(ranks))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        return cls(spark, read_ranks(path), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no special-token handling. Null gives an empty array."""
        get_encoder = self._encoder

        def bpe_encode(texts: pa.Array) -> pa.Array:
            return _encode_batch(get_encoder(), texts)

        return apply_batch_udf(bpe_encode, "array<int>", null_to_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, or null if the array is null or any id is null or unknown."""
        get_tokens = self._tokens

        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(get_tokens(), id_lists)

        return apply_batch_udf(bpe_decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of `ids` and `decoded` bytes, using one Python worker instead of two."""
        get_encoder = self._encoder
        get_tokens = self._tokens

        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = _encode_batch(get_encoder(), texts)
            return pa.StructArray.from_arrays(
                [ids, _decode_batch(get_tokens(), ids)], ["ids", "decoded"]
            )

        return apply_batch_udf(
            bpe_round_trip, "ids array<int>, decoded binary", null_to_empty(text)
        )


def _encode_batch(encoder: "Encoder", texts: pa.Array) -> pa.ListArray:
    return pa.array(list(map(encoder.encode, texts.to_pylist())), pa.list_(pa.int32()))


def _decode_batch(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten()
    is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = np.append(0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum())
    token_bytes = tokens.take(pc.if_else(is_in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a vocabulary file on the driver's local filesystem."""
    fields = Path(path).read_bytes().split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(list(map(tokens.get, range(max(tokens) + 1))), pa.binary())


def recover_merges(ranks: Mapping[str, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token id to the pair it is merged from, omitting unreachable tokens.

    Tokens are represented as Latin-1 strings, one character per byte.
    """
    if missing := [byte for byte in range(256) if chr(byte) not in ranks]:
        raise ValueError(f"The vocabulary has no token for the byte {missing[0]}")
    merges = {}
    for token, rank in ranks.items():
        parts, max_merge_rank = list(token), -1
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == math.inf:
                break
            pos = pair_ranks.index(min_rank)
            max_merge_rank = max(max_merge_rank, min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            if max_merge_rank > rank:
                raise ValueError(
                    f"Token {rank} ranks before token {max_merge_rank}, which is part of it"
                )
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class Encoder:
    """Backtracking BPE encoder, built in each Python worker."""

    def __init__(
        self, ranks: dict[str, int], merges: dict[int, tuple[int, int]], pattern: str
    ):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        reachable = {
            token: rank
            for token, rank in ranks.items()
            if rank in merges or len(token) == 1
        }
        ids = range(max(ranks.values()) + 1)
        self._spellings = list(
            map({rank: token for token, rank in reachable.items()}.get, ids)
        )
        self._merges = list(map(merges.get, ids))
        self._reach = max(map(len, reachable))

        # Map each automaton state to a linked list of the tokens that are prefixes of it, longest
        # first. Each node is (token id, length, shorter matches).
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._matches = {"": None}
        for token in reachable:
            self._automaton.add_word(token)
            for end in range(1, len(token) + 1):
                if (prefix := token[:end]) not in self._matches:
                    shorter_matches = self._matches[prefix[:-1]]
                    token_id = reachable.get(prefix)
                    self._matches[prefix] = (
                        shorter_matches
                        if token_id is None
                        else (token_id, end, shorter_matches)
                    )
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}
        self._pieces = _PieceCache(self._backtrack)

    def encode(self, text: str) -> np.ndarray:
        """Pre-tokenize the text into pieces and return their concatenated token ids."""
        pieces = split_text(self._pattern, text)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)

    def _backtrack(self, piece: str) -> list[int]:
        """Encode one piece. A piece in the vocabulary maps to that token regardless of merges."""
        latin1_piece = piece.encode().decode("latin-1")
        if latin1_piece in self._ranks:
            return [self._ranks[latin1_piece]]
        longest_prefix = self._automaton.longest_prefix
        matches = self._matches
        pair_cache = self._compatible
        num_bytes = len(latin1_piece)
        vocab_size = len(self._spellings)
        ids = []
        match_stack = []
        dead_ends = set()
        pos = 0
        while pos < num_bytes:
            lookahead = latin1_piece[pos : pos + self._reach]
            match = matches[lookahead[: longest_prefix(lookahead)]]
            while True:
                while match is None:
                    # No valid token here, so backtrack to the previous token's shorter matches.
                    dead_ends.add(pos)
                    ids.pop()
                    _, length, match = match_stack.pop()
                    pos -= length
                token_id, length, shorter_matches = match
                if pos + length not in dead_ends:
                    is_compatible = (
                        pair_cache.get(ids[-1] * vocab_size + token_id) if ids else True
                    )
                    if is_compatible or (
                        is_compatible is None and self._learn_pair(ids[-1], token_id)
                    ):
                        break
                match = shorter_matches
            ids.append(token_id)
            match_stack.append(match)
            pos += length
        return ids

    def _learn_pair(self, left: int, right: int) -> bool:
        if len(self._compatible) >= _MEMO_ENTRIES:
            self._compatible.clear()
        is_compatible = self._compatible[left * len(self._spellings) + right] = (
            self._stay_apart(left, right)
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo two adjacent tokens' merges, latest first; return True if none would span both."""
        tokens = self._spellings
        merges = self._merges
        rank_limit = len(self._spellings)
        while self._ranks.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if merges[left] and (left > right or not merges[right]):
                rank_limit, left = left, merges[left][1]
            elif merges[right]:
                # When two merges have equal rank, the leftmost is applied first.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False


class _PieceCache(dict):
    """Bounded cache of packed token ids for short pieces."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._encode(piece)).tobytes()
        if len(self) >= _MEMO_ENTRIES:
            # Evict the newest half, since the earliest entries tend to be the most frequent.
            for _ in range(_MEMO_ENTRIES // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = packed_ids
        return packed_ids
