"""Token alignment against a plain comparison of ends, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import timeit
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ingestguard.llm.token_alignment import alignment_summary, common_ends


def test_common_ends_equal_the_intersection():
    rng = np.random.default_rng(5)
    for trial in range(300):
        n = int(rng.integers(1, 200))
        a, b = (np.flatnonzero(rng.random(n) < share) for share in rng.choice([0.1, 0.7, 0.97], 2))
        a, b = (np.union1d(x, [n]) for x in (a, b))
        both = np.intersect1d(a, b)
        found_a, found_b = common_ends(a, b)
        assert (a[found_a] == both).all() and (b[found_b] == both).all() and len(found_a) == len(both)
    assert len(common_ends(np.zeros(0), np.zeros(0))[0]) == 0


def test_ends_that_rarely_agree_cost_no_more():
    n = 600_000
    like, unlike = np.arange(0, n + 1, 3), np.append(np.arange(1, n, 4), n)

    def seconds(b: np.ndarray) -> float:
        return min(timeit.repeat(lambda: common_ends(like, b), number=1, repeat=5))

    assert seconds(unlike) < 3 * seconds(like)


def test_alignment_equals_a_plain_one(spark):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    words = ["the", "Unbelievable", "é", "漢字🙂", "don't", "<|endoftext|>", "<s>", "\n\n", "\t", "  ", "12345", "x" * 50,
             "Donaudampfschiff", "naïve,", "　", "\0", "(a)"]
    texts = [None, "", " ", "  ", " a ", "▁a", "b ▁ c", "x" * 9000, "á ﬁ"]
    texts += [rng.choice(["", " "]).join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[20]] * 3
    groups, links = [], Counter()
    for text in texts:
        sides = []
        if text:
            whole = f" {text}".encode()
            a, b = tokenizer.encode(f" {text}", add_special_tokens=False), model.encode(text)
            sizes_a = [e - s for s, e in byte_spans(tokenizer, a.ids)]
            pieces = [model.id_to_piece(i) for i in b]
            bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
            if b"".join(bytes_b) == whole and sum(sizes_a) == len(whole):
                ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum([len(p) for p in bytes_b]).tolist()
                last = (0, 0)
                for end in sorted(set(ends_a) & set(ends_b)):
                    at = ends_a.index(end) + 1, ends_b.index(end) + 1
                    sides.append((a.ids[last[0]:at[0]], b[last[1]:at[1]]))
                    last = at
        groups.append(sides)
        links.update((x[-1], y[-1]) for x, y in sides)
    best = {}
    for (_, y), n in links.items():
        best[y] = max(best.get(y, 0), n)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r for r in alignment_summary(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()}
    assert len(found) == len(texts) and sum(map(bool, groups)) > 100
    for i, sides in enumerate(groups):
        counts = [links[x[-1], y[-1]] for x, y in sides]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in side) for side in sides)
        assert tuple(found[i])[1:] == (
            sum(len(x) for x, _ in sides), sum(len(y) for _, y in sides), len(sides), len(sides),
            sum(n == best[y[-1]] for n, (_, y) in zip(counts, sides)), sum(counts),
            hashlib.sha256(text.encode()).hexdigest() if sides else ""), texts[i]
    assert alignment_summary(documents.limit(0), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def byte_spans(tokenizer: Tokenizer, ids: list[int]) -> list[tuple[int, int]]:
    """Byte-level vocabularies write every byte as one character."""
    ends = np.cumsum([len(tokenizer.id_to_token(i)) for i in ids]).tolist()
    return list(zip([0, *ends[:-1]], ends))
