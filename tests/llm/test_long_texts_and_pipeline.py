"""Texts longer than a slice, fixed patterns and phrases against plain versions, and the whole pipeline on odd rows."""

import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from marketstar.llm import decontaminate, licenses, personal_data, scratch, toxicity, warc
from marketstar.llm.words import pieces, shingles_of, slices, words_of


def test_a_long_text_has_the_same_words_in_pieces():
    rng = random.Random(1)
    text = "".join(rng.choices(["a", "Bc", "é", " ", "\n", "\t ", "word"], k=3000)).encode() + b"x" * 300 + b" end"
    raw, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    cut = [piece.tobytes() for piece, _ in pieces(raw, offsets, 100)]
    assert b"".join(cut) == text and len(cut) > 20
    assert [w for piece in cut for w in piece.split()] == text.split()
    hashes = [words_of(piece, bounds).hashes for piece, bounds in pieces(raw, offsets, 100)]
    assert np.concatenate(hashes).tolist() == words_of(raw, offsets).hashes.tolist()


def test_memory_for_the_words_of_a_long_text():
    text = pa.array([b"many plain words " * (1 << 20)], pa.large_binary())
    words_of(*next(slices(pa.array([b"warm up"])))[2:])
    tracemalloc.start()
    for _, _, raw, offsets in slices(text):
        shingles, _ = shingles_of(words_of(raw, offsets))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shingles) == 3 * (1 << 20) - 4
    assert peak < 20 * len(text[0].as_py())


def test_toxic_words_count_wherever_they_stand_in_a_long_text():
    text = (b"plain words " * 200_000) + b"zorkish"  # a made-up marker word
    whole, _ = toxicity.text_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    word, _ = toxicity.text_features(np.frombuffer(b"zorkish", np.uint8), np.array([0, 7]))
    assert set(word.tolist()) <= set(whole.tolist())


def plain_phrases(text: str) -> list[tuple[int, str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return sorted(
        (i, label)
        for phrase, label in licenses.NAMES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_licence_names_match_a_plain_search():
    rng = random.Random(2)
    parts = ["GNU", "general", "Public", "license", "apache", "cc", "by", "BY", "mit", "é", "7", "-", " ", " ", "\n", "nc"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice([" ", " ", "-", ""]) for _ in range(rng.randrange(30)))
        expected, scan = plain_phrases(text), licenses.Scan(text.encode())
        assert (sorted(scan.places), scan.names) == ([i for i, _ in expected], {label for _, label in expected})


def test_many_licence_tags_in_one_line_take_linear_time():
    def seconds(tags: int) -> float:
        text = b"SPDX-License-Identifier: MIT; " * tags + b"SPDX-License-Identifier: " + b"MIT OR " * tags + b"ISC"
        began = time.process_time()
        assert licenses.Scan(text).labels == {"mit", "isc"}
        return time.process_time() - began

    seconds(100)
    assert seconds(40_000) < 30 * seconds(4_000)


def plain_patterns(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns, one regular expression and its check after the other."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        if 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_patterns_match_a_plain_search():
    # All numbers and addresses are random and made up for the test.
    rng, model = random.Random(3), personal_data.train_field()
    parts = ["a@b.co", "10.0.", "255.", "4111 1111 1111 1111", "+1 (", "555)", "0", "7", "42", ".", "-", " ", "@", "é", "x", "%"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        fixed, _ = personal_data.find_spans(text, model)
        assert sorted((s.kind, s.start, s.end) for s in fixed) == sorted(plain_patterns(text))


def test_archives_give_back_every_payload(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "é" * 70_000, *["".join(rng.choices("ab<é\r\n", k=rng.randrange(4))) for _ in range(60)]]
    rows = [(i, f"http://h{i % 7}.example/{i}", t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.build_index(warc.write_archives(table, str(tmp_path)), str(tmp_path))
    found = warc.read_records(warc.find_captures(table, index, str(tmp_path)), str(tmp_path)).collect()
    payloads = [(t or "").encode() for t in texts]
    assert sorted(r.page_id for r in found) == list(range(len(texts)))
    for r in found:
        first, own = payloads.index(payloads[r.page_id]), payloads[r.page_id]
        assert r.payload_bytes == len(own)
        if r.page_id == first:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, own)
        else:
            assert (r.record_type, r.refers_to) == ("revisit", first)


def test_benchmark_in_several_passes(spark, monkeypatch):
    items = [(i, " ".join(f"i{i}w{k}" for k in range(12))) for i in range(20)]
    documents = spark.createDataFrame([(i, f"before it {t} after it") for i, t in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items * 2, "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BYTES_PER_PASS", 500)
    found = decontaminate.find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default: default)

        class sparkContext:
            master = "spark://host:7077"

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(Session)


def good_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to", "a"]) + f" word{rng.randrange(10**6)}" for _ in range(60)) + "."


def test_pipeline_on_odd_rows(spark, tmp_path):
    item, base = " ".join(f"question{i}" for i in range(12)), good_text(1)
    # The address is made up for the test.
    rows = [
        (1, base), (2, base + " more"), (3, good_text(2)), (3, good_text(2)), (4, f"{good_text(3)} {item} {good_text(4)}"),
        (5, f"{good_text(5)} write to ann.b@mail.example.com"), (6, None), (7, ""), (8, "# " * 200), (None, good_text(6)),
    ]
    documents = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, count string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, texts = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns, name
        texts[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {name: sorted((i for i, _ in kept), key=str) for name, kept in texts.items()}
    assert ids["quality"] == [1, 2, 3, 3, 4, 5, None]
    assert ids["near_duplicates"] == [1, 3, 4, 5, None]
    assert ids["benchmark_leaks"] == ids["personal_data"] == [1, 3, 5, None]
    assert "ann.b" not in dict(texts["personal_data"])[5] and dict(texts["personal_data"])[1] == base
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id for r in encoded), key=str) == [1, 3, 5, None]
    assert all(r.n_tokens == len(r.ids) // 4 > 60 for r in encoded)


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
