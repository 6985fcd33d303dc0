"""Byte-level BPE vocabularies loaded from rank files."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """Token byte sequences in merge order. A token's index is its ID."""

    pieces: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a file with a Base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.rpartition(b" ") for line in path.read_bytes().splitlines())
        pieces_by_rank = {int(rank): piece for piece, _, rank in lines}
        pieces = tuple(
            base64.b64decode(pieces_by_rank[rank]) for rank in sorted(pieces_by_rank)
        )
        single_bytes = {piece for piece in pieces if len(piece) == 1}
        if len(single_bytes) != 256 or max(pieces_by_rank) != len(pieces) - 1:
            raise ValueError(f"{path} must rank all 256 bytes, and leave no rank out")
        return cls(pieces)

    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces)}

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (merged, left, right) IDs for each multi-byte token by replaying earlier merges."""
        ranks = self.ranks()
        for rank, piece in enumerate(self.pieces):
            parts = [piece[i : i + 1] for i in range(len(piece))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank) for left, right in pairwise(parts)
                ]
                if min(pair_ranks) >= rank:
                    raise ValueError(f"token {rank} is no merge of two earlier tokens")
                i = pair_ranks.index(min(pair_ranks))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 2:
                yield rank, ranks[parts[0]], ranks[parts[1]]
