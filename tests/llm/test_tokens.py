import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import tokenizers
from llm.rows import ODD_TEXTS, WORDS, documents, empty

from tablecraft.llm.packing import pack_histogram, pack_texts
from tablecraft.llm.tokencount import count_tokens, count_word, load_pieces


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_match_the_library(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    docs = documents(spark)
    expected = Counter((r.doc_id, len((r.text or "").encode()), n := len(model.encode(r.text or "")), n > 4096) for r in docs.collect())
    assert Counter(map(tuple, count_tokens(docs).collect())) == expected
    assert count_tokens(empty(spark)).collect() == []


def test_merging_matches_the_library_on_random_strings(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    model, ranks = sentencepiece.SentencePieceProcessor(model_file=path), load_pieces(path)
    rng = random.Random(5)
    for _ in range(3000):
        word = "".join(rng.choice("aabeehinorstt東é𝔘.,'") for _ in range(rng.randint(1, 24)))
        assert count_word("▁" + word, ranks) == len(model.encode(word)), word


def test_pieces_hold_every_id_once_and_sequences_have_no_gaps(spark, folder):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = documents(spark)
    pieces = pack_texts(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {key: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4") for key, text in texts.items()}
    covered = Counter()
    for p in pieces:
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own)
        assert p.ids_crc32 == crc32(own[p.start : p.start + p.length].tobytes())
        covered[p.doc_id] += p.length
    assert covered == {key: len(own) * (2 if key == 5 else 1) for key, own in ids.items()}  # row 5 occurs twice
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert pack_texts(empty(spark)).collect() == []


def test_packing_patterns_use_every_length_and_leave_little_room():
    rng = random.Random(1)
    lengths = Counter(min(2048, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    patterns = pack_histogram(lengths, 2048)
    used = Counter()
    for count, pattern in patterns:
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += count
    assert used == lengths
    total = sum(length * count for length, count in lengths.items())
    assert total > 0.98 * 2048 * sum(count for count, _ in patterns)
    assert pack_histogram({}, 2048) == []


def test_odd_texts_are_covered():
    assert None in ODD_TEXTS and "" in ODD_TEXTS and len(WORDS) > 10
