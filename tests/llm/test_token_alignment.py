"""Token alignment against a plain comparison of byte ends, on small made-up texts."""

import collections
import hashlib
import os

import numpy as np
import pytest

from tickertide.llm.token_alignment import align_tokens, shared_ends, summarise_alignment
from tickertide.llm.tokenizer_files import ByteLevelTokenizer, PieceTokenizer

_TEXTS = [
    "The price of ACME rose, didn't it?",
    "The price of ACME rose, didn't it?",
    " leading and  double  spaces \n\n",
    "żółć ß 🙂🙂 漢字かな ​ x",
    "special strings: <|endoftext|> <s> </s> <unk> <0x0A>",
    "a piece's own mark ▁ is changed to a space",
    "x",
    " ",
    "\x00\t\r\n",
    "",
    None,
    " " * 150_000 + "after a long run of spaces",
    "1234567890" * 3000,
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _plain(tokens, token_bytes):
    """Byte ends of the tokens, mapped to how many tokens end by there."""
    ends, at = {}, 0
    for n, token in enumerate(tokens, 1):
        at += len(token_bytes[token])
        ends[at] = n
    return ends


def test_groups_counts_and_digests(spark, paths):
    one, two = ByteLevelTokenizer(paths[0]), PieceTokenizer(paths[1])
    rows = [*enumerate(_TEXTS), (3, _TEXTS[3]), (None, "x")]
    want, found = [], collections.Counter()
    for i, text in rows:
        text = text or ""
        a, b = ([int(n) for n in each.encode([lead + text])[0]] for each, lead in ((one, " "), (two, "")))
        if not text or b"".join(two.token_bytes[n] for n in b) != b" " + text.encode():
            a, b = [], []
        ends_a, ends_b = _plain(a, one.token_bytes), _plain(b, two.token_bytes)
        cuts = [(ends_a[at], ends_b[at]) for at in sorted(ends_a.keys() & ends_b.keys())]
        groups = [(a[m:p], b[n:q]) for (m, n), (p, q) in zip([(0, 0), *cuts], cuts)]
        links = [(x[-1], y[-1]) for x, y in groups]
        found.update(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want.append((i, len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest() if a else "", links))
    best = collections.Counter()
    for (_, b), n in found.items():
        best[b] = max(best[b], n)
    want = [(*row, len(links), sum(found[link] == best[link[1]] for link in links), sum(found[link] for link in links)) for *row, links in want]
    docs = spark.createDataFrame([(i, text, 0, "x") for i, text in rows], "doc_id long, text string, a int, n_a string").repartition(3)
    got = [tuple(row) for row in summarise_alignment(docs, *paths).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(row[1] == 0 for row in got) == 3  # null, empty and changed by a tokenizer
    assert summarise_alignment(docs.limit(0), *paths).count() == 0
    aligned = align_tokens(docs.where("doc_id = 6"), *paths).first()
    assert [len(aligned[side]) for side in "ab"] == [aligned[f"{side}_ends"][-1] for side in "ab"]


def test_shared_ends_are_the_intersection():
    random = np.random.default_rng(5)
    for _ in range(200):
        texts, ends_a, ends_b, base = [0], [], [], 0
        for _ in range(random.integers(1, 5)):
            size = int(random.integers(1, 60))
            if random.random() > 0.1:  # else the text has no tokens
                for ends in (ends_a, ends_b):
                    ends += sorted({*(base + random.integers(1, size + 1, random.integers(0, size + 1))), base + size})
                base += size
            texts.append(len(ends_a))
        ends_a, ends_b = np.array(ends_a, np.int64), np.array(ends_b, np.int64)
        assert ends_a[shared_ends(ends_a, ends_b, np.array(texts))].tolist() == np.intersect1d(ends_a, ends_b).tolist()
