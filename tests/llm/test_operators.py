"""Corpus operators against brute force, round trips and hand-worked cases.

All texts are made up for the tests, with null, empty, repeated and very long
ones among them, and extra columns whose names clash with results.
"""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tradelane.llm import decontamination, id_files, licenses, packing, quality, repeats, shards, simhash, token_counts, url_rules
from tradelane.llm.queries import BYTE_BPE, WORD_BPE, tokenizer_file
from tradelane.llm.token_ids import WordEncoder, run_starts
from tradelane.session import run_folder
from tradelane.sources.tables import table_path

rng = np.random.default_rng(5)
WORDS = [f"{a}{b}{c}" for a in "kmt" for b in ("ar", "élo", "in") for c in ("", "s", "ðu", "42")]


def prose(n):
    return " ".join(rng.choice(WORDS, n))


PASSAGE = prose(120)
TEXTS = [
    None, "", " \n\t", "one", "ab\x1ccd e  f\n g ", prose(12), prose(300), PASSAGE, PASSAGE, f"{prose(40)} {PASSAGE} {prose(9)}",
    f"{PASSAGE[:600]} {prose(50)}", "x" * 5000, "la " * 900, "It's 5! <|endoftext|> Tail\nΣΑΣ", f"{prose(8000)}",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i else None, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed int").repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measurements(docs):
    found = by_id(quality.with_ledger(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(k, k + 5))
        ledger = found[i]["ledger"]
        assert (ledger["n_words"], ledger["word_chars"], ledger["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert bool(ledger["failed_bits"] & 1) == (len(words) < 10)


def test_ablations_count_from_the_bits(docs):
    ledger = quality.with_ledger(docs)
    rows = {r["rule"]: r for r in quality.ablations(ledger, {"base": quality.BASE_POLICY}).collect()}
    bits = [r["ledger"]["failed_bits"] & 3 for r in ledger.collect()]
    assert rows["few_words"]["kept"] == bits.count(0)
    assert rows["few_words"]["kept_without_rule"] == bits.count(0) + bits.count(1)


def test_token_counts_and_files_match_the_tokenizer(spark, docs):


    encode = lambda name: [Tokenizer.from_file(tokenizer_file(name)).encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counted = by_id(docs.select("doc_id", token_counts.token_count(F.col("text"), tokenizer_file(WORD_BPE)).alias("n")))
    assert [counted[i]["n"] for i in range(len(TEXTS))] == list(map(len, encode(WORD_BPE)))
    path = run_folder(spark, "ids-test")
    id_files.write_ids(docs, path, tokenizer_file(BYTE_BPE))
    read, start = by_id(id_files.read_ids(spark, path)), 0
    for i, ids in enumerate(encode(BYTE_BPE)):
        assert np.frombuffer(read[i]["ids"], "<u4").tolist() == [*ids, 0] and read[i]["start"] == start
        start += len(ids) + 1
    assert id_files.read_ids(spark, path, doc=6).collect() == [read[6]]


@pytest.mark.parametrize("width", [1, 5, 8, 13, 16, 17, 31])
def test_bit_packing_round_trip(width):
    ids = rng.integers(0, 1 << width, 1001)
    payload = id_files.pack(ids, width)
    assert len(payload) == 126 * width
    assert id_files.unpack(payload, width, 0, 1001).tolist() == ids.tolist()
    assert id_files.unpack(payload, width, 333, 50).tolist() == ids[333:383].tolist()


@pytest.mark.parametrize("shares", [None, [0.5, 0.3, 0.2]])
def test_schedule_fills_every_sequence(shares):
    queues = [5000, 70, 931]
    phases = packing.schedule(queues, 64, shares)
    pieces = [(q, a, *p) for q, n in enumerate(queues) for a in range(0, n, 37) for p in packing.cut(phases, q, a, min(37, n - a))]
    assert sum(p[3] for p in pieces) == sum(queues)
    filled = {}
    for _, _, _, n, sequence, offset in sorted(pieces, key=lambda p: p[4:]):
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + n
    assert sorted(filled) == list(range(len(filled))) and [filled[s] for s in sorted(filled)][:-1] == [64] * (len(filled) - 1)


def test_packing_keeps_every_token(docs):
    pieces = packing.packed(docs, tokenizer_file(WORD_BPE), end_id=2, length=128).collect()
    assert {p["doc_id"] for p in pieces} == set(range(len(TEXTS)))
    for i in range(len(TEXTS)):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"] and own[-1]["ids"][-4:] == b"\x02\0\0\0"


def test_shards_hold_every_row_once(docs):
    rows = shards.sharded(docs.union(docs), 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 2 * len(TEXTS) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_rows_are_not_shuffled_again_to_deal_them_into_shards(spark, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    kept = spark.conf.get(limit)
    # Less than the texts take, and more than one row per bucket does.
    spark.conf.set(limit, "20000")
    try:
        rows = [*((i % 300 or None, prose(200)) for i in range(400)), (None, None), (1, ""), (1, "")]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        dealt = shards.sharded(docs, 4)
        dealt.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert Counter((r["doc_id"], r["text"]) for r in dealt.collect()) == Counter(rows)
    finally:
        spark.conf.set(limit, kept)


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_against_all_substrings(docs, keep_first, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    length = 200
    left, seen = by_id(repeats.without_repeats(docs, length, keep_first)), {}
    data = [(t or "").encode() for t in TEXTS]
    for d, text in enumerate(data):
        for i in range(len(text) - length + 1):
            seen.setdefault(text[i : i + length], []).append((d, i))
    for d, text in enumerate(data):
        gone = set()
        for i in range(len(text) - length + 1):
            places = seen[text[i : i + length]]
            if len(places) > 1 and not (keep_first and places[0] == (d, i)):
                gone.update(range(i, i + length))
        assert left[d]["kept"] == bytes(b for i, b in enumerate(text) if i not in gone), d
        assert left[d]["n_removed"] == len(gone)


def test_rows_equal_in_id_and_text_repeat_each_other(spark):
    twice, once, short = ("".join(f"{k}{i} " for i in range(200)) for k in "abc")
    rows = [(1, twice), (1, twice), (None, twice[::-1]), (None, twice[::-1]), (2, once), (3, short[:399]), (3, short[:399])]
    left = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 400, keep_first=False).collect()
    assert Counter((r["doc_id"], bytes(r["kept"]).decode(), r["n_removed"], r["n_spans"]) for r in left) == Counter(
        [(1, "", len(twice), 1), (None, "", len(twice), 1)] * 2 + [(2, once, 0, 0)] + [(3, short[:399], 0, 0)] * 2
    )


def test_repeated_words_against_all_passages(docs):
    left, seen = by_id(repeats.without_repeated_words(docs, 51)), set()
    for d, text in enumerate(TEXTS):
        words, gone = re.findall(r"[^\x00-\x20]+", text or ""), set()
        for i in range(len(words) - 50):
            passage = tuple(words[i : i + 51])
            if passage in seen:
                gone.update(range(i, i + 51))
            seen.add(passage)
        assert re.findall(r"[^\x00-\x20]+", left[d]["text"] or "") == [w for i, w in enumerate(words) if i not in gone], d
        assert (left[d]["n_removed"] > 0) == bool(gone) and (gone or left[d]["text"] == text)


def test_repeated_words_need_one_python_process_a_task(docs, monkeypatch, capsys):
    staged = repeats.staged
    monkeypatch.setattr(repeats, "staged", lambda df, label: df.explain() or staged(df, label))
    repeats.without_repeated_words(docs, 51)
    anchors = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert anchors.count("MapInArrow") == 1


def test_pipeline_cuts_passages_of_over_50_words(spark):
    short, kanji = " ".join(f"{a}{b}" for a in "abcdefg" for b in "stuvwxyz")[: 51 * 3 - 1], "".join(map(chr, range(0x4E00, 0x4E33)))
    fifty = short[: 50 * 3 - 1].upper()
    texts = [f"one {short} two", f"three\n{short} four", f"five {fifty} six", f"seven {fifty} eight", f"中{kanji}。", f"文{kanji}！", short]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = by_id(corpus_pipeline.without_later_copies(spark, docs, ""))
    assert {i: r["text"].split() for i, r in left.items()} == {
        i: t.split() for i, t in enumerate([texts[0], "three four", texts[2], texts[3], texts[4], "文！"])
    }
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())


def test_pipeline_with_null_ids_and_repeated_rows(spark, tmp_path):
    a, b, c, item = (prose(200) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(table_path(str(tmp_path), "benchmark"))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, c), (None, c), (1, a[::-1]), (None, item), (1, item[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    ones = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    expected = Counter([(None, a), (None, b), (1, c), (1, a[::-1]), (None, item), (1, item[::-1])])
    assert Counter(map(tuple, ones.collect())) == expected
    clean = corpus_pipeline.without_benchmarks(spark, ones, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == expected - Counter([(None, item)])


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_word_encoder_gives_the_ids_of_the_library(name):
    parts = ["a", "B", "'", "'s", "'T", " ", "  ", "\n", "\t", "1", "23", ".", "***", "\x1c", "\x85", "é", "\u0301", "中", "\u3000", "\r\n", "\x00", "ß", "İ", "<|endoftext|>"]
    texts = TEXTS + ["".join(rng.choice(parts, rng.integers(0, 25))) for _ in range(4000)]
    words, library = WordEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    for text, ids in zip(texts, words.encode_all(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert ids == words.encode(text or "")


def test_runs_of_many_texts_are_found_at_once():
    texts = [["Two", " words", "  ", " élan", "\n", "\n", "x", "42", " 7", "...", " "], [], [" "], ["a", " don't.5", " b"], ["ж1", " «ж»\u3000", " !\u2003 \u3000c", " d"]]
    joined = ["".join(runs).encode() for runs in texts]
    begins = np.cumsum([0, *map(len, joined)])
    starts = run_starts(np.frombuffer(b"".join(joined), np.uint8), begins)
    assert starts.tolist() == np.cumsum([0, *(len(run.encode()) for runs in texts for run in runs)])[:-1].tolist()


def test_decontamination_tolerates_replaced_words(spark):
    item = [f"w{i}" for i in range(30)]
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(item)]
    texts = [" ".join(item), "start " * 70 + " ".join(changed) + " end", " ".join(item[:8]) + " and nothing more of it", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["n_words"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(0, 1, 0, 30), (1, 1, 70, 30)}


def test_decontamination_finds_short_items_with_one_word_in_five_replaced(spark):
    def replaced(n, places):
        return " ".join("other" if i in places else f"w{n}x{i}" for i in range(n))

    kept = [(15, {i}) for i in range(15)] + [(20, {3, 16}), (15, {3, 7, 11}), (9, {4}), (13, {0, 12}), (14, {0, 6, 13})]
    kept += [(n, set(range(k, n, 5))) for n in (15, 16, 40) for k in range(5)]
    gone = [(15, {2, 5, 8, 11}), (20, set(range(12, 20))), (9, {2, 6})]
    rows = [(i, f"start {replaced(*case)} end") for i, case in enumerate(kept + gone)]
    items = [(n, replaced(n, ())) for n in {n for n, _ in kept}]
    found = decontamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, n) for i, (n, _) in enumerate(kept)}
    assert all(5 * r["n_equal"] >= 4 * r["n_words"] for r in found)


def test_decontamination_finds_very_short_items_word_for_word(spark):
    items = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(1, 9)]
    changed = [" ".join([*item.split()[:-1], "other"]) for item in items]
    docs = spark.createDataFrame(list(enumerate(f"start {t}, end" for t in items + changed)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, t) for t in [*items, "", "?"]], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == sorted((n - 1, None, 1, n, n, 1, n) for n in range(1, 9))


def test_decontamination_of_a_text_that_repeats_one_word(spark):
    texts = ["la " * 100_000, "la " * 20 + "so " * 30 + "la " * 14, "la la la"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "la " * 15), (1, "la " * 15)], "item_id long, text string")
    found = decontamination.contaminated(docs.union(docs), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 0, 15, 15, 0, 100_000), (1, 1, 0, 15, 15, 0, 23), (1, 1, 49, 15, 14, 47, 17)]


def test_short_texts_are_hashed_together(monkeypatch):
    monkeypatch.setattr(decontamination, "WORDS_TOGETHER", 6)
    texts = ["a b", None, "c d e", "", "f", "g " * 9, "h", None]
    groups = [[len(codes) for codes in group] for group in decontamination.grouped_codes(texts)]
    assert groups == [[2, 0, 3, 0, 1], [9], [1, 0]]


def test_decontamination_keeps_neighbouring_texts_apart(spark):
    item, short = [f"w{i}" for i in range(20)], "very short item"
    texts = [" ".join(item[:8]), " ".join(item[8:]), None, " ".join(item), "", "very short", "item", f"so {short}", " ".join(item)]
    ids = [0, 1, 2, None, 4, 5, 6, 7, 7]
    docs = spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short)], "item_id long, text string")
    found = {tuple(r)[:5] for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(None, 1, 0, 20, 20), (7, 2, 1, 3, 3), (7, 1, 0, 20, 20)}


def test_decontamination_against_every_alignment(spark):
    words = [f"w{i}" for i in range(12)]
    items = [list(rng.choice(words, n)) for n in (9, 14, 20, 33)]
    texts = []
    for k in range(40):
        copy = [w if rng.random() > 0.12 else "other" for w in items[k % 4]]
        texts.append([*rng.choice(words, k), *copy, *rng.choice(words, 5), *(copy if k % 3 else ())])
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            for shift in range(1 - len(item), len(text)):
                same = [text[shift + k] == w if 0 <= shift + k < len(text) else None for k, w in enumerate(item)]
                spans = ((a, b) for a in range(len(item)) for b in range(a + min(13, len(item)), len(item) + 1))
                if any(None not in same[a:b] and 5 * sum(same[a:b]) >= 4 * (b - a) for a, b in spans):
                    expected.add((d, i))
    found = decontamination.contaminated(
        spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_a_seed_fits_between_replaced_words():
    for n in range(9, 20):
        places = [{p + k for k, on in enumerate(m) if on == "1"} for m in decontamination.MASKS for p in range(n - len(m) + 1)]
        assert all(any(p.isdisjoint(gone) for p in places) for gone in combinations(range(n), n // 5))


def test_near_links_connect_what_all_pairs_connect():
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 63, 200, dtype=np.uint64))
    values = np.unique(np.concatenate([base, near, near ^ np.uint64(7)]))
    roots = {int(v): int(v) for v in values}

    def root(v):
        while roots[v] != v:
            v = roots[v]
        return v

    pairs = simhash.near_links(values, 4)
    for a, b in pairs:
        assert (int(a) ^ int(b)).bit_count() <= 4
        roots[max(root(int(a)), root(int(b)))] = min(root(int(a)), root(int(b)))
    for i, j in zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)):
        assert root(int(values[i])) == root(int(values[j]))


def test_near_duplicates_group_copies(docs):
    found = by_id(simhash.near_duplicates(docs))
    assert found[0]["fingerprint"] == found[1]["fingerprint"] == 0 and found[2]["component_id"] == 0
    assert found[7]["component_id"] == found[8]["component_id"] == 7 and found[6]["component_id"] == 6


def test_license_phrases_and_notices(spark):
    texts = ["Released under the MIT License. mit license", "Licensed, under CC BY-NC 4.0!", "mit the license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.license_report(docs.union(docs.limit(1))))
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["labels"]) == (2, 3, 5, "mit")
    assert (found[1]["n_base"], found[1]["labels"], found[2]["labels"], found[3]["n_words"]) == (0, "cc-by-nc", "", 0)


def test_url_rules_are_learnt_and_site_rules_come_first(spark):
    rows = [(i, f"http://{'win-casino' if i % 2 else 'news'}.test.net/p/{i}", i % 2 == 1) for i in range(80)]
    labelled = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    rules = url_rules.mine_rules(labelled)
    assert sorted(r["tokens"] for r in rules.collect()) == [["casino"], ["win"]]
    odd = [(1, "https://big.casino.test/"), (2, "http://casino.ORG/a"), (3, None), (4, "http://x.example.org/en/1?casino"), (5, "casino")]
    judged = url_rules.judge_urls(spark.createDataFrame(odd, "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r["host"], r["rule"], r["verdict"]) for r in judged] == [
        ("big.casino.test", None, "block"), ("casino.org", "org/", "allow"), ("", None, "allow"),
        ("x.example.org", "example.org/en/1", "block"), ("", None, "block"),
    ]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        quality.with_ledger(none), licenses.license_report(none), repeats.without_repeats(none), simhash.near_duplicates(none),
        shards.sharded(none, 3), packing.packed(none, tokenizer_file(WORD_BPE), 2), decontamination.contaminated(docs, bench),
    ]
    assert [r.count() for r in results] == [0] * len(results)
