"""A byte-level BPE vocabulary read from a rank file, for use inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tablecraft.llm.words import coded

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary splits text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space on both sides of a space: cutting there could change how a run of white space is split.
UNCUTTABLE = r"[\x09-\x0D\x{85}\p{Z}] (?:[\x09-\x0D\x{85}\p{Z}]|$)"


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or else the one that the environment variable ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; its next free id is the end-of-text token. Loaded once a process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_texts(encoding: tiktoken.Encoding, texts: pa.Array, special: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, one after another, and where each text's ids end.

    Texts are cut before each space and every distinct piece of the batch is
    encoded once; texts in which such a cut could change the result, or that
    hold the end-of-text string, are encoded whole. Unless ``special`` is set,
    that string is ordinary text and gives no reserved id.
    """
    whole = pc.or_(pc.match_substring_regex(texts, pattern=UNCUTTABLE), pc.match_substring(texts, pattern=END_OF_TEXT))
    allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
    pieces = coded(pc.split_pattern(pc.if_else(whole, "", texts), " "))
    # Every piece but a text's first has lost the space before it.
    first = np.zeros(len(pieces.codes), bool)
    first[np.concatenate([[0], pieces.ends[:-1]])] = True
    units, codes = np.unique(pieces.codes.astype(np.int64) * 2 + first, return_inverse=True)
    strings = pieces.vocabulary.to_pylist()
    encode = encoding.encode_ordinary
    found = [encode(strings[u >> 1] if u & 1 else " " + strings[u >> 1]) for u in units.tolist()]

    apart = {int(i): encoding.encode(texts[i].as_py(), **allowed) for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False))}
    if apart:
        codes = codes.copy()
        for i, ids in apart.items():  # such a text was emptied above, so it has exactly one piece
            codes[pieces.ends[i] - 1] = len(found)
            found.append(ids)

    sizes = np.fromiter(map(len, found), np.int64, len(found))
    pool = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    ids = pool[np.arange(total) + np.repeat(starts[codes] - (ends - lengths), lengths)]
    return ids, np.concatenate([[0], ends])[pieces.ends]
