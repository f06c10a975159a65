"""Count byte-pair encoding (BPE) tokens without generating token ids.

Each word starts as a linked list of single symbols. A min-heap selects the lowest-ranked adjacent
pair until no merges remain. The token count is the number of symbols minus the number of merges.
"""

import json
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoptrail.llm import corpus
from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.pieces import PieceCache, PieceSplitter, read_vocabulary
from shoptrail.llm.tasks import Columns, map_slices
from shoptrail.llm.tokenizer import special_tokens

# BPE model options under which the token count is not simply symbols minus merges.
UNSUPPORTED_OPTIONS = [
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row. Both counts are 0 for null or empty text.

    ``tokenizer_file`` must define a ``tokenizers`` BPE model whose words end at whitespace. No
    special tokens are added, and any that appear in the text count as one token each.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            counter_bc.value(batch["text"]),
        )

    return map_slices(
        corpus.texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """A BPE token counter that uses ``tokenizers`` only for normalization and pre-tokenization."""

    def __init__(self, path: str) -> None:
        definition = json.loads(read_vocabulary(path))
        model = definition["model"]
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE tokenizer")
        pairs = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = ["".join(pair) for pair in pairs]
        self._word_end = model["end_of_word_suffix"] or ""
        self._symbols = {
            s for s in model["vocab"] if len(s.removesuffix(self._word_end)) == 1
        }
        self._specials = special_tokens(definition)
        self._splitter = PieceSplitter(self._specials)
        empty_model_overrides = {
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._front_end = json.dumps({**definition, **empty_model_overrides})

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunks = self._splitter.words(texts)
        return _sum_by_offsets(self._chunk_counts(chunks.values), chunks.first)

    def count_word(self, word: str) -> int:
        symbols = [
            s for s in (*word[:-1], word[-1] + self._word_end) if s in self._symbols
        ]
        num_tokens = num_symbols = len(symbols)
        # A single sentinel terminates both ends of the linked list, since index -1 wraps to it.
        symbols.append(None)
        next_idx = [*range(1, num_symbols + 1), num_symbols]
        prev_idx = [*range(-1, num_symbols)]
        get_rank = self._ranks.get
        ranks = [*map(get_rank, pairwise(symbols)), None]
        heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_idx[left]
            symbols[left], ranks[right] = self._merged[rank], None
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[right]] = left
            num_tokens -= 1
            for idx in (prev_idx[left], left):
                ranks[idx] = rank = get_rank((symbols[idx], symbols[next_idx[idx]]))
                if rank is not None:
                    heappush(heap, (rank, idx))
        return num_tokens

    @cached_property
    def _chunk_counts(self) -> PieceCache:
        """Cache counts by chunk and word, as chunks differing in case or punctuation share words."""
        tokenizer = Tokenizer.from_str(self._front_end)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        word_cache = PieceCache(
            lambda misses: [self.count_word(w.decode()) for w in misses], pa.int32()
        )

        def count_chunk_tokens(chunks: list[bytes]) -> np.ndarray:
            words, offsets = [], [0]
            for chunk in chunks:
                words += [word for word, _ in pre_tokenize(normalize(chunk.decode()))]
                offsets.append(len(words))
            counts = _sum_by_offsets(
                word_cache(pa.array(words, pa.large_binary())), offsets
            )
            return np.where([chunk in self._specials for chunk in chunks], 1, counts)

        return PieceCache(count_chunk_tokens, pa.int32())


def _sum_by_offsets(counts: pa.Array, offsets: np.ndarray | list[int]) -> np.ndarray:
    return np.diff(lengths_to_offsets(counts.to_numpy())[offsets])
