"""Operators on documents against plain versions of themselves, on small rows built here."""

from __future__ import annotations

import os
import random
import re
import zlib
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkworks.llm import decontamination, line_dedup, packing, quality, sharding, simhash, token_files
from sparkworks.llm.tokenizing import encoder_for
from sparkworks.session import checkpoint_root

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up words: long, short, repeated and blank texts, control strings and none at all.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "One  two\n three", "x" * 3000, "é ñ 中文 😀 'tis don't", "<|endoftext|> </s>",
             "tab\tand space .  end ", "same text here"] + ["same text here"] * 2
SCHEMA = "doc_id long, text string, id string, tokens int"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary):03d}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one very long text, and columns whose names the operators use themselves."""
    texts = [*ODD_TEXTS, words(random.Random(1), 20_000), *[words(random.Random(n), 3 * n) for n in range(2, 60)]]
    rows = [(7 * n, text, "other", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@cache
def library_tokenizer(plain=False):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def plain_ids(text, end, plain=False):
    return np.array([*library_tokenizer(plain).encode(text or "", add_special_tokens=False).ids, end], dtype="<u4").tobytes()


def test_word_by_word_encoding_equals_whole_texts():
    rng, encoder = random.Random(4), encoder_for(TOKENIZER)
    plain = encoder_for(TOKENIZER, plain=True)
    parts = ["<|endoftext|>", "a", "b", " ", "  ", "\n", "\t", "é", "1", "'s", "'", ",", "|", "don't", "²", "中", " ", "​", "😀", "\x1c", "́"]
    for text in ("".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)):
        assert encoder.encode(text) == plain_ids(text, 0)[:-4], repr(text)
        assert plain.encode(text) == plain_ids(text, 0, plain=True)[:-4], repr(text)


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", TOKENIZER, end_id=2)
    start = 0
    read = {r["id"]: r for r in token_files.read_token_files(spark, f"{tmp_path}/t").collect()}
    for row in docs.orderBy("doc_id").collect():
        expected = plain_ids(row["text"], 2)
        got = read.pop(row["doc_id"])
        assert (got["start"], got["n_tokens"], bytes(got["tokens"])) == (start, len(expected) // 4, expected)
        start += len(expected) // 4
    assert not read
    some = token_files.read_token_files(spark, f"{tmp_path}/t", ids=[7, 70, 1]).collect()
    assert {r["id"] for r in some} == {7, 70}
    token_files.write_token_files(empty, f"{tmp_path}/e", TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


def test_packing_covers_each_id_once(docs, empty):
    pieces = packing.pack_documents(docs, TOKENIZER, end_id=0).collect()
    by_doc, by_window = {}, {}
    for p in pieces:
        by_doc.setdefault(p["id"], []).append(p)
        by_window.setdefault(p["sequence_id"], []).append(p)
    for row in docs.collect():
        own = sorted(by_doc[row["doc_id"]], key=lambda p: p["start"])
        assert b"".join(bytes(p["tokens"]) for p in own) == plain_ids(row["text"], 0)
        assert [p["start"] for p in own] == list(np.cumsum([0, *(p["length"] for p in own)]))[:-1]
    for window in by_window.values():
        window.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in window] == list(np.cumsum([0, *(p["length"] for p in window)]))[:-1]
        assert sum(p["length"] for p in window) <= packing.WINDOW_TOKENS
    assert packing.pack_documents(empty, TOKENIZER, end_id=0).count() == 0


def test_differencing_evens_out_windows():
    rng = random.Random(2)
    lengths = [rng.randrange(1, 257) for _ in range(600)]
    filled = np.bincount(packing.fitting_windows(lengths, 1024), lengths)
    assert filled.max() <= 1024 and filled.sum() == sum(lengths) and 1 - filled.mean() / 1024 < 0.03


def plain_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[k:k + 3]) for k in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, docs, empty):
    rng = random.Random(6)
    base = words(rng, 900)
    near = [(10_000 + k, base.replace(" w1", " v1", k), "", 0) for k in range(12)] + [(20_000, base, "", 0), (20_000, base, "", 0)]
    rows = docs.union(spark.createDataFrame(near, SCHEMA))
    got = [(r["id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.simhash_groups(rows).collect()]
    texts = [(r["doc_id"], plain_fingerprint(r["text"])) for r in rows.collect()]
    assert sorted((i, f) for i, f, _ in got) == sorted(texts)
    parent = {i: i for i, _ in texts}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, x), (b, y) in combinations(texts, 2):
        if (x ^ y).bit_count() <= 2:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    assert {i: c for i, _, c in got} == {i: find(i) for i in parent}
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {i for i in parent if find(i) == i}
    assert simhash.drop_near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.simhash_groups(rows, max_distance=3)


def test_shards_fit_their_limit(spark, docs, empty, tmp_path):
    limit = 20_000
    directory = {r["shard"]: r for r in sharding.write_shards(docs, f"{tmp_path}/s", max_bytes=limit).collect()}
    rows = spark.read.parquet(f"{tmp_path}/s").collect()  # as users read it, with the folder names' inferred type
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.collect())
    sizes = {}
    for r in rows:
        sizes.setdefault(r["shard"], []).append(len((r["text"] or "").encode()))
    assert {s: (sum(b), len(b)) for s, b in sizes.items()} == {
        s: (r["shard_bytes"], r["shard_rows"]) for s, r in directory.items()}
    assert all(sum(b) <= limit or len(b) == 1 for b in sizes.values()) and len(sizes) > 2
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    parents = {}
    for shard, own in sizes.items():
        parents[shard[:-1]] = parents.get(shard[:-1], 0) + sum(own)
    assert all(sum(sum(b) for s, b in sizes.items() if s.startswith(p)) > limit for p in parents if p)
    assert sharding.write_shards(empty, f"{tmp_path}/e").count() == 0


def test_masks_fit_beside_any_two_changes():
    for changed in combinations(range(decontamination.RUN_WORDS), 2):
        assert any(all(start + k not in changed for k in mask) for mask in decontamination.MASKS
                   for start in range(decontamination.RUN_WORDS - max(mask)))


def test_benchmark_passages_are_found_despite_changes(spark, docs, empty):
    rng = random.Random(9)
    passage = words(rng, 30, 100_000).split()
    changed = [w if k % 6 else "other" for k, w in enumerate(passage)]  # two in any 12 words
    halved = [w if k % 2 else "other" for k, w in enumerate(passage)]
    planted = {1: passage, 2: changed, 3: halved, 4: passage[:13], 5: passage[:9], 6: [w.upper() + "," for w in passage]}
    rows = spark.createDataFrame([(900_000 + k, f"{words(rng, 40)} {' '.join(p)} {words(rng, 40)}", "", 0)
                                  for k, p in planted.items()], SCHEMA).union(docs)
    benchmark = spark.createDataFrame([(5, " ".join(passage)), (3, " ".join(passage)), (6, None), (7, ""), (8, "too short")],
                                      "item_id long, text string")
    found = decontamination.benchmark_overlaps(rows, benchmark)
    assert {(r["id"], r["item"]) for r in found.collect()} == {(900_000 + k, 3) for k in (1, 2, 4, 6)}
    kept = decontamination.drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns and kept.count() == rows.count() - 4
    assert decontamination.benchmark_overlaps(empty, benchmark).isEmpty()
    assert decontamination.benchmark_overlaps(rows, benchmark.limit(0)).isEmpty()


def test_contaminated_rows_leave_others_with_their_id(spark):
    rows = spark.createDataFrame([(1, "who wrote hamlet", "", 0), (1, "a clean text", "", 0), (None, "who wrote hamlet", "", 0)], SCHEMA)
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?")], "item_id long, text string")
    kept = decontamination.drop_contaminated(rows, benchmark).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, "a clean text"), (None, "who wrote hamlet")}


def test_short_benchmark_items_are_found_whole(spark):
    texts = ["He asked: who wrote Hamlet? Who wrote Hamlet!", "who wrote the play Hamlet", "they know who wrote", "Hamlet", None, ""]
    rows = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "who wrote hamlet"), (3, "know who wrote Hamlet"),
                                       (4, "one two three four five six seven eight nine ten")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(rows, benchmark)
    assert {tuple(r) for r in found.collect()} == {(0, 1, 3, 3, 2, 3), (0, 1, 3, 3, 5, 3)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(rows, benchmark).collect()} == {*range(1, 6)}


def test_like_lines_stay_once(spark, docs, empty):
    rng = random.Random(3)
    line, other = words(rng, 60, 100_000), words(rng, 60, 100_000)
    near = line.replace(line.split()[30], "changed")
    texts = [f"first\n{line}", f"{near}\n\nfirst\nlast", line, f"{other}\n{other}", None, ""]
    rows = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], SCHEMA)
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert kept == {0: f"first\n{line}", 1: "\nlast", 2: "", 3: other, 4: None, 5: ""}
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).columns == empty.columns and line_dedup.drop_repeated_lines(empty).count() == 0


def plain_line_groups(lines):
    """The first line of each group of alike lines, by comparing all pairs."""
    n = line_dedup.SHINGLE_CHARACTERS
    sets = [{line.lower()[m.start():m.start() + n] for m in re.finditer(r"(?<!\S)\S", line)} for line in lines]
    first = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and first[a] != first[b]:
            first = [min(first[a], first[b]) if f in (first[a], first[b]) else f for f in first]
    return {*first}


def test_short_like_lines_equal_all_pairs(spark):
    rng, lines = random.Random(11), []
    for k in range(150):  # words of up to seven letters have one shingle each
        own = words(rng, rng.randrange(8, 30), 300).split()
        lines += [" ".join(own), " ".join([*own[:4], "other", *own[5:]])]
    lines += [lines[0], "a", "A", "a b", "a  b"]
    rows = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(lines)], SCHEMA)
    kept = {r["doc_id"] for r in line_dedup.drop_repeated_lines(rows).collect() if r["text"]}
    expected = plain_line_groups(lines)
    assert len(kept ^ expected) <= 2 and len(expected) < 250  # banding may miss one pair in a hundred


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = spark.createDataFrame([(1, "one line\nsecond line", "", 0), (1, "another text", "", 0), (2, "second line\nthird", "", 0),
                                  (None, "third", "", 0)], SCHEMA)
    kept = sorted(r["text"] for r in line_dedup.drop_repeated_lines(rows).collect())
    assert kept == ["another text", "one line\nsecond line", "third", "third"]


def test_like_lines_are_found_among_many_that_share_a_passage(spark):
    rng = random.Random(5)
    passage, lines = words(rng, 50, 100_000), []
    for _ in range(1000):
        own = words(rng, 20, 100_000).split()
        lines += [f"{passage} {' '.join(own)}", f"{passage} {' '.join([*own[:10], 'changed', *own[11:]])}"]
    rows = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(lines)], SCHEMA)
    kept = {r["doc_id"] for r in line_dedup.drop_repeated_lines(rows).collect() if r["text"]}
    assert kept == {*range(0, 2000, 2)}


def test_every_character_of_long_words_counts(spark):
    rng = random.Random(6)
    unspaced = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(300))
    ends = ("2021/first-story", "2024/another-one", "2024/another-two")
    lines = [*[f"Source: https://www.example.org/{end}" for end in ends], *[f"ftp://files.example.com/{end}" for end in ends],
             unspaced, f"{unspaced[:150]}x{unspaced[151:]}", unspaced[:20] + unspaced[:19:-1], "Menu", "MENU", "Menus"]
    rows = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(lines)], SCHEMA)
    dropped = {r["doc_id"] for r in line_dedup.drop_repeated_lines(rows).collect() if not r["text"]}
    assert {lines[k] for k in dropped} == {lines[7], "MENU"}


def test_tables_of_all_lines_are_gone_before_texts_are_joined(spark):
    jobs = Path(checkpoint_root(spark)) / "sparkworks-jobs"
    before = {*jobs.glob("*")}
    rows = spark.createDataFrame([(1, "one line\nsecond line", "", 0), (2, "second line\nthird", "", 0)], SCHEMA)
    line_dedup.drop_repeated_lines(rows)
    assert [p.name.rsplit("-", 1)[0] for p in {*jobs.glob("*")} - before if "line" in p.name] == ["repeated-lines"]


def test_a_long_link_does_not_make_lines_alike(spark):
    link = "https://www.example.org/archive/2021/05/17/a-long-way-home/index.html"
    lines = [f"Anna wrote of the old harbour in {link}", f"Prices of wheat fell again today, says {link}"]
    rows = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(lines)], SCHEMA)
    assert {r["text"] for r in line_dedup.drop_repeated_lines(rows).collect()} == {*lines}


def test_quality_model_tells_held_out_junk(spark, docs, empty):
    rng = random.Random(8)
    good = lambda: ". ".join(words(rng, 12, 5000).capitalize() for _ in range(rng.randrange(3, 9)))
    junk = lambda: " ".join([words(rng, 3).upper() + "!!"] * rng.randrange(5, 30))
    rows = [(k, good() if k % 3 else junk(), "", 0) for k in range(900)]
    corpus = spark.createDataFrame(rows, SCHEMA)
    trusted = corpus.where((F.col("doc_id") % 3 > 0) & (F.col("doc_id") < 450)).select("doc_id")
    scores = {r["id"]: r["score"] for r in quality.quality_scores(corpus, trusted).collect()}
    right = [(scores[k] >= 0.3) == bool(k % 3) for k in range(450, 900)]
    assert len(scores) == 900 and sum(right) / len(right) > 0.95
    odd = quality.quality_scores(docs, docs.limit(0).select("doc_id")).collect()
    assert len(odd) == docs.count() and {r["score"] for r in odd} == {0.5}
    assert quality.quality_scores(empty, trusted).count() == 0


def test_crc_of_tokens_is_unsigned(spark):
    row = spark.createDataFrame([(bytearray(b"\x01\x00\x00\x00"),)], "tokens binary").select(F.crc32("tokens")).first()
    assert row[0] == zlib.crc32(b"\x01\x00\x00\x00")
