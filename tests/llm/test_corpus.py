"""Corpus operators against plain Python over small tables that the tests build.

All texts here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marquee.llm import (decontamination, near_duplicates, passages, pieces, quality_rules, suffix_array, suffix_dedup, token_files,
                         tokens, toxicity, url_rules)
from marquee.llm.texts import blocks
from marquee.llm.units import UnitMemo
from marquee.session import fresh_folder

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, count string, id string"
BPE, SPM = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _vocabulary(r, size=400):
    return ["".join(r.choice("abcdeéTh") for _ in range(r.randint(2, 8))) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, a shared passage, repeated lines and odd texts."""
    r = random.Random(5)
    vocabulary = _vocabulary(r)
    say = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    passage, page = say(60), say(150).split(" ")
    texts = [None, "", " ", "one", "one", "x" * 900, "a b " * 300, "\n\n", "tab\tand\x0bfeed\n", "naïve  \u3000 <|endoftext|> 字", say(3000)]
    texts += [say(20) + "\n" + passage + " " + say(r.randint(5, 60)) for _ in range(15)]
    texts += [" ".join(page)] * 4
    for i in range(30):
        copy = list(page)
        for _ in range(i % 9):
            copy[r.randrange(len(copy))] = r.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [say(r.randint(1, 90)) for _ in range(40)]
    ids = r.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "extra", None) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_token_counts(docs, no_docs, rows):
    path = tokens.tokenizer_file(BPE)
    library = Tokenizer.from_file(path)
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in rows}
    got = _by_id(tokens.count_tokens(docs, path, limit=100))
    assert got == {i: (len((t or "").encode()), want[i], want[i] > 100) for i, t in rows}
    assert tokens.count_tokens(no_docs, path).collect() == []


def test_chunks_are_spliced_where_both_sides_agree():
    r = random.Random(1)
    library = Tokenizer.from_file(tokens.tokenizer_file(BPE))
    parts = [" ", "  ", "\n", "a", "b1", "é", "\u3000", "<|endoftext|>", "'s", "!", "字", "word", "x" * 40]
    for _ in range(150):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 80)))
        whole = library.encode(text, add_special_tokens=False).ids
        assert tokens.encode_in_chunks(library, text, chunk=16, overlap=4) == whole
        units = list(tokens.encode_texts(pa.array([text]), tokens.tokenizer_file(BPE)))
        assert units[0][1].tolist() == whole


def test_text_without_blanks_is_not_remembered():
    """Each text is one long unit, so nothing of it may stay in the worker."""
    r = random.Random(4)
    coder = tokens.UnitEncoder(tokens.tokenizer_file(BPE))
    texts = ["".join(chr(r.randrange(0x4E00, 0x9F00)) for _ in range(60)) for _ in range(20_000)]
    for at in range(0, len(texts), 1000):
        for block in blocks(pa.array(texts[at:at + 1000])):
            ids, bounds = coder.encode(block)
    assert ids[bounds[-2]:].tolist() == coder.tokenizer.encode(texts[-1]).ids
    assert coder.memo.size < 1000


def test_a_full_memo_starts_afresh():
    path = tokens.tokenizer_file(BPE)
    library, coder = Tokenizer.from_file(path), tokens.UnitEncoder(path)
    coder.memo = UnitMemo(coder.encode_units, limit=500)
    for i in range(40):
        text = " ".join(f"word{i}{j} é{j}" for j in range(30)) + " <|endoftext|>"
        (block,) = blocks(pa.array([text]))
        assert coder.encode(block)[0].tolist() == library.encode(text, add_special_tokens=False).ids
        assert coder.memo.size < 4000


def test_token_files_round_trip(spark, docs, rows):
    path, folder = tokens.tokenizer_file(BPE), fresh_folder(spark, "ids")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, folder, path)
    got, start = _by_id(token_files.read_token_index(spark, folder)), 0
    for i, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_document(spark, folder, rows[3][0]).tolist() == [*library.encode("one").ids, 0]
    assert token_files.read_document(spark, folder, 5000) is None


def test_pieces_equal_the_library_and_decode_to_the_text(docs, rows):
    path = tokens.tokenizer_file(SPM)
    library = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_pieces(docs, path)
    assert _by_id(encoded) == {i: (library.encode(t or ""),) for i, t in rows}
    assert _by_id(pieces.decode_pieces(encoded, path)) == {i: (t or "",) for i, t in rows}
    both = _by_id(pieces.encode_and_decode(docs, path))
    assert both == {i: (library.encode(t or ""), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    long = "thermodynamics" * 500  # no blank in it: ids are given out while it is read
    assert pieces.piece_model(path).encode(pieces.BLANK + long) == library.encode(long)


def test_toxicity_finds_held_out_texts(spark):
    r = random.Random(2)
    vocabulary, slurs = _vocabulary(r), ["grobnik", "zlathead", "murkface"]
    rows = []
    for i in range(900):
        toxic = i % 7 == 0
        text = [r.choice(vocabulary) for _ in range(40)] + [r.choice(slurs) for _ in range(2 * toxic)]
        r.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    known = docs.where("doc_id % 3 > 0").select("doc_id", "toxic")
    model = toxicity.train(docs.drop("toxic"), known)
    scores = _by_id(toxicity.score_texts(docs, model))
    wrong = [i for i, _, toxic in rows if i % 3 == 0 and (scores[i][0] >= toxicity.THRESHOLD) != bool(toxic)]
    assert len(wrong) <= 6
    assert {r.toxic for r in toxicity.drop_toxic(docs.where("doc_id % 3 = 0"), model).groupBy("toxic").count().collect() if r["count"] > 6} == {0}
    nothing = toxicity.train(docs.drop("toxic"), known.where("toxic = 0"))
    assert set(_by_id(toxicity.score_texts(docs, nothing)).values()) == {(0.0,)}


def _linked(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, no_docs, rows, size, percent):
    assert _by_id(near_duplicates.near_duplicates(docs, size, percent)) == _linked(rows, size, percent)
    if size == 3:
        assert near_duplicates.near_duplicates(no_docs).collect() == []


def test_copies_that_share_edits_are_linked_apart_from_their_original(spark):
    """Families of copies too far from the original to be linked with it, among
    many copies with edits of their own and some that were cut short."""
    r = random.Random(9)
    vocabulary = _vocabulary(r, 3000)
    page = [r.choice(vocabulary) for _ in range(160)]

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        return words

    copies = [page] + [edited(page, r.randint(4, 14)) for _ in range(60)]
    for _ in range(12):
        parent = edited(page, r.randint(8, 20))
        copies += [edited(parent, r.randint(0, 4)) for _ in range(r.randint(2, 4))]
    copies += [page[:n] for n in range(90, 150, 6)] + [page[n:] + edited(page[:n], 2) for n in (20, 60)]
    rows = [(i, " ".join(words)) for i, words in zip(r.sample(range(1000), len(copies)), copies)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size, percent in ((3, 85), (5, 80)):
        assert _by_id(near_duplicates.near_duplicates(docs, size, percent)) == _linked(rows, size, percent)


def _later_passages(rows):
    """What is left of each text without the 13-word windows of texts with smaller ids."""
    first, want = {}, {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        windows = [tuple(words[s:s + 13]) for s in range(len(words) - 12)]
        gone = {j for s, w in enumerate(windows) if first.get(w, i) < i for j in range(s, s + 13)}
        for w in windows:
            first.setdefault(w, i)
        want[i] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    return want


def test_short_texts_right_at_the_threshold_are_linked(spark):
    r = random.Random(11)
    vocabulary = _vocabulary(r, 20000)
    rows = []
    for i in range(1500):
        shingles = r.randrange(50, 85, 5)
        words = [r.choice(vocabulary) for _ in range(shingles + 4)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:shingles * 4 // 5 + 4]))]
    got = _by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 5, 80))
    assert [i for i, (_, component, _) in got.items() if component != i // 2 * 2] == []


def test_passages_stay_where_they_come_first(docs, no_docs, rows):
    want = _later_passages(rows)
    assert sum(w[1] for w in want.values()) > 1000
    assert _by_id(passages.remove_passages(docs)) == want
    assert passages.remove_passages(no_docs).collect() == []


def test_passages_go_from_all_their_places_in_a_text(spark):
    """Each later text holds a passage twice, and an earlier one holds part of it in other surroundings."""
    r = random.Random(8)
    vocabulary = _vocabulary(r, 3000)
    say = lambda n: [r.choice(vocabulary) for _ in range(n)]
    rows = []
    for i in range(60):
        passage = say(40)
        rows.append((i, " ".join(say(15) + passage[10:30] + say(15))))
        rows.append((100 + i, " ".join(say(15) + passage + say(15) + passage + say(15))))
    assert _by_id(passages.remove_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))) == _later_passages(rows)


@pytest.mark.parametrize("most_variants", [2000, 1])
def test_repeated_strings_go_everywhere(docs, rows, monkeypatch, most_variants):
    monkeypatch.setattr(suffix_dedup, "MOST_VARIANTS", most_variants)
    texts = {i: (t or "").encode() for i, t in rows}
    counts = collections.Counter(t[s:s + 200] for t in texts.values() for s in range(len(t) - 199))
    want = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for s in range(len(t) - 199):
            if counts[t[s:s + 200]] > 1:
                gone[s:s + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want[i] = len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    got = {i: (*r[:3], hashlib.sha256(r[3]).hexdigest()) for i, r in _by_id(suffix_dedup.remove_repeats(docs)).items()}
    assert got == want


def test_a_short_period_is_found_anywhere_in_a_long_text(spark):
    """The text is random but for a string of period 130 on either side of each of the places."""
    r, places = random.Random(9), (1 << 19, 1 << 20)
    text = bytearray(r.choices(b"abcdefghijklmnopqrstuvwxyz", k=1_100_000))
    for place in places:
        text[place - 170:place + 171] = bytes(r.choices(b"ABCDEFGH", k=130)) * 2 + b"-" * 81
        text[place + 90:place + 171] = text[place - 170:place - 89]
    docs = spark.createDataFrame([(1, text.decode()), (2, "short")], "doc_id bigint, text string")
    got = _by_id(suffix_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans"))
    assert got == {1: (len(text), 341 * len(places), len(places)), 2: (5, 0, 0)}


def test_suffix_arrays():
    r = random.Random(3)
    for _ in range(200):
        s = [r.randint(1, r.choice([1, 2, 20])) for _ in range(r.randint(0, 50))] + [0]
        assert suffix_array.suffix_array(np.array(s)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_leaks_are_found_with_edits(spark, docs, no_docs):
    r = random.Random(4)
    vocabulary = _vocabulary(r, 2000)
    say = lambda n: [r.choice(vocabulary) for _ in range(n)]
    items = [(k, " ".join(say(r.randint(12, 50)))) for k in range(60)]
    holders = []
    for k, text in items:
        words = text.split()
        for _ in range(len(words) // 10 if k % 2 else 0):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        holders.append((k, " ".join(say(30) + words + say(30)), None, None))
    found = decontamination.find_leaks(
        spark.createDataFrame(holders, SCHEMA), spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id bigint, text string"))
    pairs = {(f.doc_id, f.item_id): (f.first_word, f.edits) for f in found.collect()}
    assert all(a == b for a, b in pairs)
    assert all(pairs[k, k] == (30, 0) for k, _ in items if k % 2 == 0)
    assert len(pairs) >= 54
    leaks = spark.createDataFrame(items, "item_id bigint, text string")
    assert decontamination.find_leaks(docs, leaks).collect() == decontamination.find_leaks(no_docs, leaks).collect() == []


def _changed(words, place, edits, how):
    """``words`` with some of them replaced, missing or pushed apart at a place."""
    n = len(words)
    at = {"start": range(edits), "middle": range((n - edits) // 2, (n + edits) // 2), "end": range(n - edits, n),
          "spread": range(0, n, -(-n // edits))}[place]
    change = {"replaced": lambda w: ["new"], "missing": lambda w: [], "inserted": lambda w: ["new", w]}[how]
    return [x for i, w in enumerate(words) for x in (change(w) if i in at else [w])]


def test_leaks_are_found_wherever_the_edits_are(spark):
    r = random.Random(6)
    vocabulary = _vocabulary(r, 2000)
    say = lambda n: [r.choice(vocabulary) for _ in range(n)]
    items = [(n, say(n)) for n in range(8, 60)]
    holders, edits = [], []
    for n, words in items:
        for place in ("start", "middle", "end", "spread"):
            for how in ("replaced", "missing", "inserted"):
                for around in (0, 20):
                    holders.append((len(holders), " ".join(say(around) + _changed(words, place, n // 5, how) + say(around))))
                    edits.append((n, n // 5))
    found = decontamination.find_leaks(spark.createDataFrame(holders, "doc_id bigint, text string"),
                                       spark.createDataFrame([(n, " ".join(w)) for n, w in items], "item_id bigint, text string"))
    got = {f.doc_id: (f.item_id, f.edits) for f in found.collect()}
    assert len(got) == len(holders)
    assert all(got[i][0] == n and got[i][1] <= most for i, (n, most) in enumerate(edits))


def _fewest_edits(item, text):
    """Edits between an item and the stretch of a text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        row, before = [i], row
        for j, other in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (word != other)))
    return min(row)


def test_leaks_equal_a_search_of_every_window(spark):
    r = random.Random(15)
    vocabulary = _vocabulary(r, 60)  # few words, so that parts of items also turn up by chance
    say = lambda n: [r.choice(vocabulary) for _ in range(n)]
    items = [say(n) for n in (8, 9, 12, 15, 21, 34, 50)] + [["same"] * 12]
    texts = [say(80), [], ["same"] * 11, ["same"] * 9]
    for item in items:
        for edits in range(len(item) // 5 + 3):
            words = [[w] for w in item]
            for i in r.sample(range(len(item)), edits):
                words[i] = r.choice([[], ["new"], ["new", *words[i]]])
            texts.append(say(r.randint(0, 15)) + [w for part in words for w in part] + say(r.randint(0, 15)))
    expected = {(i, k): e for i, text in enumerate(texts) for k, item in enumerate(items) if (e := _fewest_edits(item, text)) <= len(item) // 5}
    found = decontamination.find_leaks(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"),
        spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id bigint, text string"))
    assert {(f.doc_id, f.item_id): f.edits for f in found.collect()} == expected


def test_edited_copies_share_a_key_with_their_item():
    r = random.Random(16)
    words = lambda n: [r.getrandbits(64) for _ in range(n)]
    missed = 0
    for n in (8, 10, 15, 40):
        items = [words(n) for _ in range(250)]
        index = decontamination.ItemIndex([(k, " ".join(map(str, item))) for k, item in enumerate(items)])
        for k, (_, item) in enumerate(index.items):
            copy = [[w] for w in item]
            for i in r.sample(range(n), n // 5):
                copy[i] = r.choice([[], words(1), [*words(1), *copy[i]]])
            text = np.array(words(9) + [w for part in copy for w in part] + words(9), np.uint64)
            missed += all(number != k for _, number, _ in index.candidates(text, np.array([0, len(text)])))
    assert missed <= 1


def test_items_are_searched_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 3000)
    items = spark.createDataFrame([(k, f"item {k} has these words and a few more of them") for k in range(10)], "item_id bigint, text string")
    found = decontamination.find_leaks(items.withColumnRenamed("item_id", "doc_id"), items, min_edited_words=20)
    assert sorted((f.doc_id, f.item_id, f.edits) for f in found.collect()) == [(k, k, 0) for k in range(10)]


def test_short_items_are_found_unedited(spark):
    items = [(1, "Why is it?"), (2, "字字字"), (3, "one two three four five six seven"), (4, "?"), (5, " ")]
    texts = ["so why is it, then", "why it is", "a 字字字 b 字字字", "one two three four five six seven", "one two three four new six seven", "! ?", "why is", "it"]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1),
                                       spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, 1, 3), (2, 2, 0, 1, 1), (3, 3, 0, 0, 7)]


def test_quality_measures(docs, no_docs, rows):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in rows:
        text, r = text or "", got[i]
        words = WORD.findall(text)
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j in range(len(words) - 2) if triples[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(no_docs).collect() == []


def test_longest_url_rule_wins(spark):
    urls = {"https://A.Example.NET/en/x?q=/de/": "example.net/en/", "http://example.net/de/": "net/", "http://example.com/de/1#a": "example.com/de/",
            "http://example.com/de": None, "x://notexample.com/de/": None, "http://a.org/fr/": "org/fr/", "net/en/": None, "": None, "http://net": None}
    pages = spark.createDataFrame([*enumerate(urls), (0, next(iter(urls))), (50, None)], "page_id bigint, url string")
    rules = spark.createDataFrame([*url_rules.DEFAULT_RULES, (None, "/", "block")], url_rules.RULE_SCHEMA)
    got = url_rules.judge_urls(pages, url_rules.rule_keys(rules)).collect()
    assert len(got) == len(urls) + 2  # the repeated row stays
    assert {r.page_id: r.rule for r in got} == {**dict(enumerate(urls.values())), 50: None}
    verdicts = {f"{h}{p}": v for h, p, v in url_rules.DEFAULT_RULES}
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in got)


def test_pipeline_keeps_the_text_of_a_repeated_row(spark):
    import corpus_pipeline

    r = random.Random(12)
    vocabulary = _vocabulary(r, 2000)
    texts = {i: " ".join(r.choice(vocabulary) for _ in range(80)) for i in range(4)}
    docs = spark.createDataFrame([*texts.items(), (2, texts[2]), (None, "no id")], "doc_id bigint, text string").withColumn("n_chars", F.length("text"))
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in left.collect()) == sorted([*texts.values(), "no id"])
    cut = corpus_pipeline.without_repeats(spark, left.where("doc_id is not null"), "")
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted(texts.items())


def test_pipeline_on_odd_tables(spark, data_dir):
    import corpus_pipeline

    encoded = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert encoded.columns == ["doc_id", "ids", "decoded_sha256"]
    assert encoded.count() > 700
