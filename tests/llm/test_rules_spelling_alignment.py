"""Compression rules, spelling variants and tokenizer alignment against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from auspex.llm import alignment, compression, queries, spelling
from tests.llm import brute
from tests.llm.conftest import frame, prose


def test_counts_equal_a_plain_count(spark, odd_docs, odd_rows, no_docs):
    def plain(text):
        words = brute.WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
        lines = [line for line in text.split("\n") if brute.WORD.search(line)]
        repeated = sum(line in lines[:n] for n, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed

    made = ["a b c d e f " * 5, "x\nx\n \nx\x85y\n \n", "a a a a a a", "a b c d e", "é # 漢字 <b> 5% &     $", "one two three four five six. " + "one two three four five"]
    rows = [r for r in odd_rows if r[0] != 104] + [(300 + n, t, None) for n, t in enumerate(made)]
    got = compression.with_measures(frame(spark, rows))
    assert set(frame(spark, rows).columns) < set(got.columns)
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    found = Counter((r["doc_id"], *(r["quality"][c] for c in names)) for r in got.collect())
    assert found == Counter((i, *plain(t or "")) for i, t, _ in rows)
    assert compression.prose(odd_docs).columns == odd_docs.columns
    assert compression.with_measures(no_docs).count() == compression.prose(no_docs).count() == 0


def test_only_prose_is_kept(spark):
    rng = random.Random(2)
    text = lambda n, words: " ".join(rng.choices(words, k=n))
    words = ["".join(rng.choices("etaoinshrdlucmfwypvbgk", k=rng.randint(2, 9))) for _ in range(3000)]
    # Words in ever new order, so that no window of five words repeats.
    list_ = " ".join(f"item {n} of the list, number {n + 1}:" for n in range(900))
    data = " ".join("".join(map(chr, (rng.randrange(0x4E00, 0x9FFF) for _ in range(20)))) for _ in range(100))
    part = text(2000, words) + " " + list_[:12_000]
    rows = {1: text(30, words), 2: text(300, words), 3: text(20_000, words), 4: list_, 5: data, 6: part, 7: "few words"}
    got = {r["doc_id"]: r["quality"]["reason"] for r in compression.with_measures(frame(spark, [(i, t, "s") for i, t in rows.items()])).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "repetitive", 5: "incompressible", 6: "odd chunks", 7: "few words"}
    assert {r["doc_id"] for r in compression.prose(frame(spark, [(i, t, "s") for i, t in rows.items()])).collect()} == {1, 2, 3}


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in around.items()}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(around[w]), form[w] and counts[form[w]]) for w, n in counts.items()}


@pytest.mark.parametrize("part, leaf", [(50_000, 1 << 16), (40, 1)])
def test_variants_equal_all_pairs(spark, monkeypatch, part, leaf):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abnoÿéz", k=rng.randint(1, 9)))
        counts[word] = rng.choice([1000, 50, 3])
        for _ in range(6):
            at, new = rng.randrange(len(word) + 1), rng.choice(["", *"abnÀé"])
            word = word[:at] + new + word[at + rng.randint(0, 1) :] or "a"
            counts.setdefault(word, rng.choice([1, 2, 5, 100]))
    counts |= {"x" * 3000: 40, "x" * 3001: 2, "aaaa": 1, "aaaab": 12, "aaaabb": 130, "aaaabbb": 1300}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == plain_variants(counts)
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_lose_letters_as_stated(spark, odd_docs, odd_rows, no_docs):
    rows = odd_rows + [(400 + n, "Straße ÀÉÎÕÜèéx FOOTBALL×÷ football naïveté_overlong 漢footballs", None) for n in range(40)]
    counts = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += len(run) >= 7
    got = spelling.word_counts(frame(spark, rows), 7, 31).collect()
    assert {r["word"]: r["n"] for r in got} == {w: n for w, n in counts.items() if n}
    assert spelling.word_counts(no_docs).count() == 0


def test_alignment_equals_a_plain_one(spark, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 3000)
    monkeypatch.setattr(alignment, "GROUP", 700)
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    odd = ["a\n\nb  c   d\n e \n", "  x", "\n", "tab\tx  \n\n  y", "é ▁ x", "<s> a </s><0x0A>", "日本語 テスト\r\n x", "<|endoftext|> q", "   ", "\x00a", "▁"]
    rows = [r for r in odd_rows if r[0] != 104] + [(500 + n, t, None) for n, t in enumerate(odd)] + [(None, "no id", "s")]
    links, tokens = defaultdict(list), {}
    for n, (_, text, _) in enumerate(rows):
        ids = a.encode(f" {text}", add_special_tokens=False), b.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(map(piece, ids[1])) != whole:
            tokens[n] = [], [], []
            continue
        vocabulary = [len(a.id_to_token(i)) for i in ids[0].ids], [len(piece(i)) for i in ids[1]]
        ends = [list(np.cumsum(sizes)) for sizes in vocabulary]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        of = [[(i, e - s, e) for i, s, e in zip(x, sizes, end)] for x, sizes, end in zip((ids[0].ids, ids[1]), vocabulary, ends)]
        links[n] = [(x, y) for x, s, e in of[0] for y, t, f in of[1] if s < f and t < e]
        groups = [[[str(i) for i, s, e in side if low <= s and e <= high] for side in of] for low, high in zip([0, *cuts], cuts)]
        tokens[n] = ids[0].ids, ids[1], groups
    total = Counter(link for found in links.values() for link in found)
    most = defaultdict(int)
    for (_, y), n in total.items():
        most[y] = max(most[y], n)
    want = Counter()
    for n, (i, _, _) in enumerate(rows):
        x, y, groups = tokens[n]
        text = ";".join("|".join(map(",".join, group)) for group in groups)
        of = [total[link] for link in links[n]]
        best = sum(total[link] == most[link[1]] for link in links[n])
        want[i, len(x), len(y), len(groups), len(of), best, sum(of), text and sha256(text.encode()).hexdigest()] += 1
    got = alignment.alignment(frame(spark, rows).repartition(3))
    assert got.schema["doc_id"].dataType.typeName() == "long"
    assert Counter(map(tuple, got.collect())) == want
    assert alignment.alignment(no_docs).count() == 0


def test_queries_return_one_row_for_each_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    rules = queries.quality_rules(spark, small_dir)
    assert rules.count() == docs and rules.where("base_failed AND kept").count() == 0
    assert queries.tokenizer_alignment(spark, small_dir).count() == docs
    found = queries.spelling_variants(spark, small_dir)
    assert found.where("length(word) < 7 OR n < 2").count() == 0 < found.where("form IS NOT NULL").count()


def test_blocks_of_aligned_texts_stay_small(spark, monkeypatch):
    stored, kept = alignment.stored, []
    monkeypatch.setattr(alignment, "stored", lambda *given: kept.append(stored(*given)) or kept[-1])
    text = "gold and silver prices rose again on monday while copper fell " * 1000
    docs = spark.createDataFrame([(n, text) for n in range(60)], "doc_id long, text string").coalesce(1)
    found = alignment.alignment(docs).agg(F.count("*"), F.sum("n_links")).first()
    sizes = [len(row["links"]) for row in kept[0].select("links").collect()]
    # Two bytes a link, and a block ends soon after 2^18 links.
    assert found[0] == 60 and sum(sizes) == 2 * found[1] > 1 << 20 and max(sizes) < 1 << 20
