"""Token counts, aligned tokens and collocations against plain versions, on made-up texts with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketstar.llm import collocations
from marketstar.llm.chunks import LONG_CHUNK, cut_chunks
from marketstar.llm.collocations import mine_collocations, stretches
from marketstar.llm.scratch import Scratch
from marketstar.llm.token_alignment import align_tokens, byte_characters, score_links
from marketstar.llm.token_counts import count_tokens
from marketstar.llm.words import mix

PARTS = [
    "a", "b", " ", " ", " ", "  ", "\n", "\t", "'s", "'", " 're", "é", "à", "　", "漢", "字", "。", "1", "2²", "²3", ",",
    "<|endoftext|>", "<|endo", "<s>", "word", "hello", "ing", "\x1c", "\x85", "\xa0", "😀", "́",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "  x", "a▁b", "\0x", "漢字。" * LONG_CHUNK, "a" * LONG_CHUNK * 2, "ab1<|endoftext|>" * 10_000]
    return odd + ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(800)]


def frame(spark, texts, copies=1):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] * copies
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_chunks_give_the_text_back(texts):
    array = pa.array([t or "" for t in texts], pa.large_string())
    raw = np.frombuffer(array.buffers()[2], dtype=np.uint8)
    chunks, text_of = cut_chunks(raw, np.frombuffer(array.buffers()[1], dtype=np.int64))
    joined = defaultdict(str)
    for chunk, i in zip(chunks.to_pylist(), text_of.tolist(), strict=True):
        joined[i] += chunk
    assert all(joined[i] == (t or "") for i, t in enumerate(texts))


def test_token_counts_are_those_of_whole_texts(spark, texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = count_tokens(frame(spark, texts, 2), context=20).collect()
    assert len(found) == 2 * len(texts)
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for row in found:
        n = expected[row.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((texts[row.doc_id] or "").encode()), n, n > 20)


def test_byte_characters_are_the_alphabet():
    assert byte_characters().keys() == set(ByteLevel.alphabet())


def plain_alignment(text, byte_level, pieces):
    """Tokens of both kinds up to each common end, and the pairs that end there; None if the bytes differ."""
    byte = byte_characters()
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes([byte[c] for c in byte_level.id_to_token(i)]) for i in a]
    bytes_b = [
        bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    ends_a, ends_b = (np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b))
    groups, links, at_a, at_b = [], Counter(), 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end, at_a) + 1, ends_b.index(end, at_b) + 1
        groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
        links[a[to_a - 1], b[to_b - 1]] += 1
        at_a, at_b = to_a, to_b
    return len(a), len(b), ";".join(groups), links


def test_aligned_tokens_match_a_plain_version(spark, texts):
    byte_level = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    expected = [plain_alignment(t or "", byte_level, pieces) or (0, 0, "", Counter()) for t in texts]
    assert expected[4][0] == 0 and expected[3][0] > 0
    rows = frame(spark, texts, 2)
    for row in align_tokens(rows).collect():
        links = Counter()
        for link in row.links:
            links[link.a, link.b] += link.n
        assert (row.n_a, row.n_b, row.groups, links) == expected[row.doc_id]
        assert row.n_groups == links.total()
    times = Counter()
    for *_, links in expected:
        times.update({pair: 2 * n for pair, n in links.items()})
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    with Scratch(spark) as scratch:
        scored = score_links(align_tokens(rows).drop("groups"), scratch).collect()
    assert len(scored) == 2 * len(texts)
    for row in scored:
        links = expected[row.doc_id][3]
        best = sum(n for pair, n in links.items() if times[pair] == most[pair[1]])
        assert (row.n_links, row.n_best, row.count_sum) == (links.total(), best, sum(n * times[p] for p, n in links.items()))


def pieces_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^ \t]+", piece) for piece in re.split("[.,;:!?\n-\r]", lower)]


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for words in pieces_of(text):
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            longer = [n for p, n in candidates.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if all(100 * n < 50 * a for n in longer):
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [None, 7])
def test_collocations_match_a_plain_version(spark, top):
    rng = random.Random(3)
    words = ["a", "B", "b", "of", "the", "É", "x-y", "new york", "in the", *[f"w{i}" for i in range(25)]]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n"]
    rows = [
        (rng.choice([None, "und", "en", "de"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 40))))
        for _ in range(700)
    ]
    rows += [("en", "a b the of " * 200), ("en", None), ("en", ""), ("fr", "once only"), (None, " ., \n")] + rows[:20]
    table = spark.createDataFrame(rows, "lang string, text string")
    with Scratch(spark) as scratch:
        found = sorted(map(tuple, mine_collocations(table, scratch, top=top).collect()))
    assert found and found == plain_collocations(rows, 10, top)


def test_collocations_of_nothing(spark):
    with Scratch(spark) as scratch:
        empty = spark.createDataFrame([], "lang string, text string")
        assert mine_collocations(empty, scratch).collect() == []


def test_crowded_tiles_count_like_sparse_ones(monkeypatch):
    """Pairs counted by direct address and as coordinates give the same numbers."""

    class Ranked(collocations.Ranks):
        def __init__(self, units):
            self.units = units
            self._order = np.argsort(units)
            self._sorted = units[self._order]

    units = mix(np.arange(1, 3001, dtype=np.uint64))
    rng = np.random.default_rng(1)
    left, right = (units[(rng.random(400_000) ** 3 * 3000).astype(int)] for _ in range(2))
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    filled = []
    for share in (1 / 8, 10.0):
        monkeypatch.setattr(collocations, "FILLED", share)
        counter = collocations.PairCounter(Ranked(units[:2500]), Ranked(units[:2500]))
        batches = [*counter.add(left, right), *counter.counts()]
        filled.append(len(batches))
        found = Counter()
        for batch in batches:
            a, b, n = (batch[c].to_numpy() for c in ("left", "right", "n"))
            for pair in zip(a.view(np.uint64).tolist(), b.view(np.uint64).tolist(), n.tolist(), strict=True):
                found[pair[:2]] += pair[2]
        assert found == expected
    assert filled[0] > filled[1] == 1


def test_long_texts_are_cut_without_losing_a_phrase(monkeypatch):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["ab", "c", "déf", "ghijklmnopq"]) + rng.choice([" ", " ", ", "]) for _ in range(n)) for n in (3000, 2, 500)]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 1, 1]), pa.array(texts)], ["key", "text"])

    def counted():
        found = Counter()
        for part in stretches(batch, 3):
            together = part.pieces[2:] == part.pieces[:-2]
            found.update(zip(*(part.units[k : len(part.units) - 2 + k][together].tolist() for k in range(3)), strict=True))
        return found

    whole = counted()
    monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    assert whole == counted()
    assert whole.total() == sum(max(0, len(words) - 2) for text in texts for words in pieces_of(text))
