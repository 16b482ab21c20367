"""Each corpus operator against a plain computation of the same, on small corpora with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from corpora import odd_rows, table

from salesledger.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_copies,
    quality,
    repeated_passages,
    sharding,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A tables folder with the odd corpus, and one with an empty one."""
    root = tmp_path_factory.mktemp("corpus")
    labels = [(r[0], None if r[0] == 5 else int(r[0] % 7 > 0)) for r in odd_rows() if r[0] < 100]
    items = [(1, odd_rows()[0][1]), (2, None), (3, "two words"), (4, odd_rows()[1][1][:90] + "? " + odd_rows()[1][1][90:])]
    for name, rows in (("odd", odd_rows()), ("empty", [])):
        table(spark, rows).write.parquet(f"{root}/{name}/documents.parquet")
        used = labels if rows else []
        spark.createDataFrame(used, "doc_id long, quality int").write.parquet(f"{root}/{name}/labels.parquet")
        spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{root}/{name}/benchmark.parquet")
    return root


def rows_of(spark, folder, query, name="odd"):
    return [r.asDict() for r in query(spark, f"{folder}/{name}").collect()]


@pytest.mark.parametrize(
    "query",
    [
        sharding.shard_documents,
        language.identify_languages,
        mixing.mix_sources,
        decontamination.find_benchmark_leaks,
        near_copies.group_near_copies,
        exact_dedup.find_copies,
        line_dedup.drop_repeated_lines,
        quality.score_quality,
        token_counts.count_tokens,
        repeated_passages.find_repeated_passages,
    ],
)
def test_empty_table_gives_empty_result(spark, folder, query):
    assert rows_of(spark, folder, query, "empty") == []


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, folder):
    found = rows_of(spark, folder, sharding.shard_documents)
    assert len(found) == len(odd_rows())
    slots, shard_of = defaultdict(list), defaultdict(set)
    for row in found:
        slots[row["shard"]].append(row["slot"])
        shard_of[row["text_crc32"]].add(row["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert {row["law"] for row in found} == {"bytes"} and {row["grown_shard"] for row in found} == {None}
    assert set(slots) <= set(range(24))
    crc = {r[0]: zlib.crc32((r[1] or "").encode()) for r in odd_rows()}
    assert all(row["text_crc32"] == crc[row["doc_id"]] for row in found)
    sizes = {r[0]: len((r[1] or "").encode()) + 8 for r in odd_rows()}
    assert all(row["size"] == sizes[row["doc_id"]] for row in found)


def least_capacity_by_trial(sizes: list[int], shards: int) -> int:
    """The smallest largest shard over all ways to cut."""

    @cache
    def best(at: int, left: int) -> int:
        if left == 1:
            return sum(sizes[at:])
        return min(max(sum(sizes[at:end]), best(end, left - 1)) for end in range(at, len(sizes) + 1))

    return best(0, shards)


def test_cuts_reach_the_smallest_capacity():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sizes = rng.integers(1, 40, rng.integers(1, 14)).tolist()
        shards = int(rng.integers(1, 6))
        placed = sharding.cut(sizes, shards)
        filled = Counter()
        for size, shard in zip(sizes, placed):
            filled[shard] += size
        assert placed == sorted(placed) and max(placed) < shards
        assert max(filled.values()) == least_capacity_by_trial(sizes, shards)


def test_assigned_shards_keep_rows_and_columns(spark):
    docs = table(spark, odd_rows())
    found = sharding.assign_shards(docs, 5)
    assert found.columns == [*docs.columns, "shard"]
    assert sorted(map(repr, found.drop("shard").collect())) == sorted(map(repr, docs.collect()))


def test_shards_of_many_texts_have_even_sizes(spark):
    docs = table(spark, [(i, f"{i} " * (1 + i * 31 % 97), "en", "s") for i in range(4_000)])
    sizes = Counter()
    for row in sharding.assign_shards(docs, 8).collect():
        sizes[row["shard"]] += len(row["text"]) + 8
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8


def test_languages_on_held_out_texts(spark, tmp_path):
    rng = np.random.default_rng(3)
    alphabets = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "бвгдежз"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choice(list(alphabets[lang]), 5)) for _ in range(30))

    rows = [(i, text(lang), lang, "s") for i in range(240) for lang in [list(alphabets)[i % 3]]]
    rows += [(900, None, "aa", "s"), (901, "12 ?!", "aa", "s"), (902, "abc bca", None, None), (903, "漢字", None, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in rows_of(spark, tmp_path, language.identify_languages, "")}
    truth = {i: lang for i, _, lang, _ in rows[:240]}
    held_out = [i for i in truth if found[i]["held_out"]]
    assert len(held_out) > 30
    assert all(found[i]["lang_pred"] == truth[i] for i in held_out)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert found[902]["lang_pred"] == "aa"
    assert found[903]["rejected"] and found[903]["lang_pred"] in alphabets
    assert all(0 <= r["score"] <= 1 for r in found.values())


def targets_step_by_step(sizes: dict) -> dict:
    """Shares by weight, where what a full source can't take is shared out again until nothing is left over."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, budget = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        level = (budget - sum(full.values())) / max(sum(weight[s] for s in rest), 1)
        over = {s: 2 * sizes[s] for s in rest if weight[s] * level > 2 * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in rest}
        full |= over


def test_mix_meets_targets(spark, folder):
    found = rows_of(spark, folder, mixing.mix_sources)
    sizes, taken = Counter(), Counter()
    for row in found:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        assert row["taken"] <= 2 * row["size"]
    counted = {r[0]: len(WORD.findall(r[1] or "")) for r in odd_rows()}
    assert all(r["size"] == counted[r["doc_id"]] for r in found)
    want = targets_step_by_step(sizes)
    for row in found:
        assert row["source_size"] == sizes[row["source"]]
        assert math.isclose(row["target"], want[row["source"]], rel_tol=1e-9)
    again = rows_of(spark, folder, mixing.mix_sources)
    assert sorted(map(repr, found)) == sorted(map(repr, again))


def test_mix_lands_near_the_targets_of_plain_sources(spark):
    rows = [(i, "word " * (1 + i * 7 % 50), "en", f"s{i % 4}") for i in range(400)]
    docs = table(spark, rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words, sizes = Counter(), Counter()
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    for source, target in targets_step_by_step(sizes).items():
        assert abs(words[source] - target) < 0.05 * target


def test_leaked_items_are_found(spark, folder):
    found = {(r["doc_id"], r["item_id"]) for r in rows_of(spark, folder, decontamination.find_benchmark_leaks)}
    assert found == {(0, 1), (1, 4)}


def test_leak_search_equals_scoring_everything():
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choice(vocabulary, rng.integers(5, 50))) for _ in range(60)]
    index = decontamination.ItemIndex([(str(i), t, "") for i, t in enumerate(items)])
    words = " ".join([" ".join(rng.choice(vocabulary, 400)), items[7], items[31], " ".join(rng.choice(vocabulary, 90))]).split()
    got = {(p, i): s for p, i, s in index.search(words, 0.3)}
    want = {}
    for passage, start in enumerate(range(0, len(words) - decontamination.STRIDE, decontamination.STRIDE)):
        inside = set(words[start : start + decontamination.PASSAGE])
        for item in range(len(items)):
            score = 0.0
            for word in inside & set(items[item].split()):
                _, places, weights = index.pieces.of(np.array([index.terms[word]]))
                score += weights[places == item].sum()
            if score >= 0.3:
                want[passage, item] = score
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in got)


def test_items_without_ids_short_items_and_scripts_without_spaces(spark):
    chinese = "今天天气很好我们去公园散步吧"
    items = [(None, "a b c d e f g h"), (7, "two words"), (7, "two words"), (8, f"{chinese}")]
    items = spark.createDataFrame(items, "item_id int, text string")
    texts = ["x a b c d e f g h y", "first\n Two words! \nlast", "two words more", f"前面{chinese}后面", None]
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    found = decontamination.find_leaks(docs, items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(0, None), (1, 7), (3, 8)]


def test_scores_equal_bm25_written_out():
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(40)]
    texts = [rng.choice(words, rng.integers(5, 60)).tolist() for _ in range(30)]
    index = decontamination.ItemIndex([(str(i), " ".join(t), "") for i, t in enumerate(texts)])
    query = rng.choice(words, 100).tolist()
    average = sum(map(len, texts)) / len(texts)

    def bm25(terms: set[str], text: list[str]) -> float:
        score = 0.0
        for term in terms & set(text):
            holders, times = sum(term in t for t in texts), text.count(term)
            score += math.log(1 + (30 - holders + 0.5) / (holders + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(text) / average))
        return score

    want = {i: bm25(set(query), t) / bm25(set(t), t) for i, t in enumerate(texts)}
    got = {piece: score for _, piece, score in index.search(query, 0.5)}
    assert got.keys() == {i for i, score in want.items() if score >= 0.5}
    assert got and all(math.isclose(got[i], want[i]) for i in got)


def test_question_and_answer_must_both_be_held():
    question = "which of these seven rivers runs through the old town"
    index = decontamination.ItemIndex([("q", question, "the long green river")])
    both = f"a b c {question} d e f the long green river g"
    assert [leak[0] for leak in index.leaks(both, 0.6, 0.8)] == ["q"]
    assert index.leaks(f"a b c {question} d e f", 0.6, 0.8) == []


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int], ids: list[int], bits: int) -> list[int]:
    group = list(ids)
    while True:
        new = [min(g for p, g in zip(prints, group) if (p ^ own).bit_count() <= bits) for own in prints]
        if new == group:
            return group
        group = new


def test_near_copies_equal_comparing_all_pairs(spark, folder):
    found = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows_of(spark, folder, near_copies.group_near_copies)}
    docs = odd_rows()
    prints = [plain_fingerprint(r[1]) for r in docs]
    groups = smallest_reachable(prints, [r[0] for r in docs], 4)
    assert found == {(r[0], f"{p:016x}", g) for r, p, g in zip(docs, prints, groups)}


@pytest.mark.parametrize("bits", [1, 3, 4, 7])
def test_near_fingerprints_are_linked(spark, bits):
    """Chains of prints a few bits apart, dense groups round one print, and random ones."""
    rng = np.random.default_rng(bits)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 60)}
    for start in list(prints)[:12]:
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, bits + 2), replace=False):
                start ^= 1 << int(bit)
            prints.add(start)
    prints = sorted(prints)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = near_copies.near_links(spark.createDataFrame(rows, "fingerprint long, node long"), bits)
    found = {r["node"]: r["component"] for r in near_copies.components(links).collect()}
    want = smallest_reachable(prints, list(range(len(prints))), bits)
    assert [found.get(i, i) for i in range(len(prints))] == want


def test_one_of_each_near_copy_group_stays(spark):
    docs = table(spark, odd_rows())
    kept = near_copies.without_near_copies(docs)
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert kept.columns == docs.columns
    assert 3 in ids and not {100, 101, 102} & set(ids)


def test_one_row_of_each_group_stays_for_repeated_and_missing_ids(spark):
    """A table loaded twice, copies without an id, and an id that two different texts have."""
    texts = [r[1] for r in odd_rows()[:12]]
    rows = 2 * [(i, t, "en", "s") for i, t in enumerate(texts[:8])]
    rows += [(None, t, "en", "s") for t in (texts[0], texts[8], texts[8], texts[8].upper(), texts[9])] + [(3, texts[10], "en", "s")]
    kept = [(r["doc_id"], r["text"]) for r in near_copies.without_near_copies(table(spark, rows)).collect()]
    assert sorted(t.lower() for _, t in kept) == sorted(texts[:11])
    assert {(i, t) for i, t in kept if i is not None} == {*enumerate(texts[:8]), (3, texts[10])}


def test_exact_copies_equal_grouping_the_texts(spark, folder):
    groups = defaultdict(list)
    for i, text, *_ in odd_rows():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = Counter()
    for text, members in groups.items():
        keep = min(members)[1]
        sha = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, keep, len(members), i == keep, sha) for _, i in members)
    names = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert Counter(tuple(r[n] for n in names) for r in rows_of(spark, folder, exact_dedup.find_copies)) == want


def test_withdrawn_texts_leave_the_index(spark):
    docs = exact_dedup.digest_rows(table(spark, odd_rows()))
    gone = docs.where("doc_id = 3").select("digest")
    live = {r["keep_id"] for r in exact_dedup.live_digests(docs, gone).collect()}
    assert 2 in live and not {3, 100, 101, 102} & live


def test_cuckoo_index_follows_a_plain_set():
    rng = np.random.default_rng(5)
    index, plain = exact_dedup.CuckooIndex(2), set()
    for number, delete in zip(rng.integers(0, 3_000, 20_000).tolist(), rng.random(20_000) < 0.3):
        key = hashlib.sha256(str(number).encode()).digest()
        assert (index.get(key) is not None) == (key in plain)
        if delete:
            assert index.delete(key) == (key in plain)
            plain.discard(key)
        elif key not in plain:
            index.insert(key, [1])
            plain.add(key)
    assert {key for key, _ in index.items()} == plain and len(index) == len(plain)


def test_texts_are_indexed_a_stretch_at_a_time(monkeypatch):
    """Copies and withdrawals stay with their digest when a task changes its index."""
    monkeypatch.setattr(exact_dedup, "MOST_KEYS", 3)
    rows = [(bytes([n]) * 32, False, 1, n * 10 + copy) for n in range(20) for copy in range(1 + n % 3)]
    rows += [(bytes([n]) * 32, True, 0, None) for n in range(0, 20, 4)]
    rows.sort(key=lambda r: r[:2])
    rank = [{"shorter": 0, "no_id": False, "doc_id": r[3]} for r in rows]
    columns = [pa.array(c) for c in list(zip(*rows))[:3]] + [pa.array(rank)]
    batch = pa.record_batch(columns, ["digest", "withdrawn", "copies", "best"])
    found = [r for b in exact_dedup._index_digests(batch.slice(i, 7) for i in range(0, len(rows), 7)) for r in b.to_pylist()]
    want = {(bytes([n]) * 32, n * 10, 1 + n % 3) for n in range(20) if n % 4}
    assert len(found) == len(want) and {tuple(r.values()) for r in found} == want


def test_tied_sources_share_one_level(spark):
    """Sources whose limits are met at the same level get targets in proportion to their weights."""
    facts = spark.createDataFrame([("a", 500), ("b", 200), ("c", 100), ("d", 500), ("e", 200)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(facts).collect()}
    want = targets_step_by_step({"a": 500, "b": 200, "c": 100, "d": 500, "e": 200})
    assert all(math.isclose(found[s], want[s], rel_tol=1e-9) for s in want)


def test_dropped_lines_equal_reading_in_order(spark, folder):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    first: dict[str, int] = {}
    for i, text, *_ in sorted(odd_rows(), key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                first.setdefault(key(line), i)
    want = Counter()
    for i, text, *_ in odd_rows():
        lines = (text or "").split("\n")
        kept = [line for line in lines if first.get(key(line), i) == i]
        want[i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    names = ("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert Counter(tuple(r[n] for n in names) for r in rows_of(spark, folder, line_dedup.drop_repeated_lines)) == want


def test_token_counts_equal_the_library(spark, folder):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL))
    want = {r[0]: len(model.encode(r[1] or "")) for r in odd_rows()}
    for row in rows_of(spark, folder, token_counts.count_tokens):
        assert row["n_tokens"] == want[row["doc_id"]]
        assert row["over_limit"] == (row["n_tokens"] > 4096)


def test_pre_tokens_of_any_spacing():
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL), "rb") as file:
        content = file.read()
    counter, model = token_counts.PieceCounter(content), SentencePieceProcessor(model_proto=content)
    rng = np.random.default_rng(7)
    parts = [" ", "  ", "a", "the", " the", "▁", "\n", "\t", "é", "<s>", "日本", "\x00", "Hello"]
    for _ in range(2_000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert counter.count(text) == len(model.encode(text)), repr(text)


def random_words(rng: np.random.Generator, count: int) -> list[str]:
    return [f"w{x}" for x in rng.integers(0, 10**9, count)]


def check_repeated_words(spark, tmp_path, texts: list[list[str]]) -> None:
    """The words that the passages cover are those of all runs of 50 words that two texts have."""
    rows = [(i, " ".join(t), "en", "s") for i, t in enumerate(texts)] + [(900, None, None, None), (901, "", "en", "s")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            holders[tuple(text[at : at + 50])].add(i)
    want = defaultdict(set)
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            if len(holders[tuple(text[at : at + 50])]) > 1:
                want[i] |= set(range(at, at + 50))
    got = defaultdict(set)
    for row in rows_of(spark, tmp_path, repeated_passages.find_repeated_passages, ""):
        got[row["doc_id"]] |= set(range(row["start"], row["end"]))
    assert got == want


def test_repeated_passages_equal_comparing_all_runs(spark, tmp_path):
    rng = np.random.default_rng(8)
    words = partial(random_words, rng)
    shared, short, everywhere = words(50), words(49), words(70)
    texts = [words(80) + shared + words(30), shared + words(200), words(60) + short, short + words(10), words(400)]
    texts += [words(int(rng.integers(0, 90))) + everywhere + words(20) for _ in range(60)]
    own = words(55)
    texts.append(own + words(20) + own)
    check_repeated_words(spark, tmp_path, texts)


def test_passages_that_end_in_a_common_phrase(spark, tmp_path):
    """Two texts share a few words before a phrase that 100 others have, too."""
    rng = np.random.default_rng(10)
    words = partial(random_words, rng)
    phrase = words(45)
    texts = [words(40) + phrase + words(40) for _ in range(100)]
    for own in (5, 10, 10, 20, 20, 30):
        copied = words(own) + phrase
        texts += [words(40) + copied + words(40), words(20) + copied + words(60)]
    check_repeated_words(spark, tmp_path, texts)


@pytest.mark.parametrize("copies", [20, 60])
def test_every_place_of_a_passage_that_a_text_repeats(spark, tmp_path, copies):
    """One text has a passage many times, another one once."""
    words = partial(random_words, np.random.default_rng(11))
    shared = words(60)
    check_repeated_words(spark, tmp_path, [words(30) + shared + words(30), sum((words(25) + shared for _ in range(copies)), [])])
