"""Plain Python reference implementations of the operators, for small inputs."""

import base64
import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from shoptrail.llm.pieces import PRETOKENIZE_PATTERN


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def library_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def remove_repeated_spans(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        is_repeated = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                is_repeated[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\x01+", is_repeated.tobytes())]
        result[doc_id] = spans, np.frombuffer(data, np.uint8)[~is_repeated].tobytes()
    return result


def simhash(text: str | None, shingle_size: int = 4) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    ]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), seed=42)
        for shingle in shingles
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component at the given Hamming radius."""
    ids = np.array(sorted(fingerprints))
    values = np.array([fingerprints[doc_id] % 2**64 for doc_id in ids], np.uint64)
    result: dict[int, int] = {}
    for root in range(len(ids)):
        stack = [root]
        while stack:
            if int(ids[node := stack.pop()]) not in result:
                result[int(ids[node])] = int(ids[root])
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[node]) <= radius
                ).tolist()
    return result
