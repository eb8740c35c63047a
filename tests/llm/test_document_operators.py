"""Each operator against a plain restatement, on odd rows and on an empty table."""

from __future__ import annotations

import os
import random
import re
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelpulse.llm import (decontamination, exact_dedup, language_id, mixing, packing, personal_data,
                           similarity_join, token_counts, token_files, toxicity)
from reelpulse.llm.shingle_sets import shingle_set

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pairs_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_groups(odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in pairs_of(odd_docs):
        groups[text].append(doc_id)
    want = Counter((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)
    assert Counter(tuple(r)[:4] for r in exact_dedup.exact_groups(odd_docs).collect()) == want
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_packing_keeps_copies_together_and_numbers_without_gaps(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.concat("id", F.lit(" ")), F.lit(20)).alias("text"))
    docs = docs.union(docs.filter("doc_id % 50 = 0"))
    rows = packing.pack(docs, 8).collect()
    sizes = Counter()
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shard_of[r.doc_id].add(r.shard)
    assert len(rows) == 3060 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert packing.pack(odd_docs, 3).count() == odd_docs.count()
    assert packing.pack(no_docs, 3).count() == 0


def test_shards_are_equal_in_bytes_tokens_and_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "CELL_GROUPS", 400)
    # Short rows with many words, long rows with one, and a few large groups of copies.
    text = (F.when(F.col("id") % 3 == 0, F.repeat(F.concat("id", F.lit(" ")), (F.col("id") % 40).cast("int")))
            .when(F.col("id") % 3 == 1, F.repeat(F.col("id").cast("string"), (F.col("id") % 70).cast("int")))
            .otherwise(F.concat(F.lit("copy "), F.col("id") % 5000 % 900)))
    rows = packing.pack(spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text")), 8)
    sums = rows.groupBy("shard").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()
    assert len(sums) == 8
    for figure in ("size", "tokens", "n"):
        values = [r[figure] for r in sums]
        assert max(values) < 1.03 * min(values), figure


def test_a_group_that_outweighs_a_shard_is_split(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2500, "same text here").otherwise(
        F.concat(F.lit("other text "), "id")).alias("text"))
    counts = [r["count"] for r in packing.pack(docs, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.1 * min(counts)


def test_mix_meets_targets_and_agrees_with_its_plan(spark, odd_docs, no_docs):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 == 7, "mid").when(F.col("id") % 10 == 8, "tiny").alias("source"))
    plan = mixing.mix_plan(docs).collect()
    taken, target = Counter(), {}
    for r in plan:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(abs(taken[s] - t) <= 7 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in plan))
    copies = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert all(copies[r.doc_id] * r["size"] == r.taken for r in plan)
    assert mixing.mix_plan(odd_docs).count() == odd_docs.count()
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix_plan(no_docs).count() == mixing.mix(no_docs).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    tokenizer = Tokenizer.from_file(WORDS)
    want = sorted((i, np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes())
                  for i, t in pairs_of(odd_docs))
    token_files.write_token_files(odd_docs, WORDS, str(tmp_path / "files"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == want
    assert [r.start for r in rows] == list(np.cumsum([0, *(r.n_tokens for r in rows)])[:-1])
    assert {r.ids_crc32 for r in token_files.encoded(odd_docs, WORDS).collect()} == {zlib.crc32(ids) for _, ids in want}
    assert token_files.encoded(no_docs, WORDS).count() == 0


@pytest.mark.parametrize("remembered", [600_000, 12])
def test_words_are_encoded_as_in_their_texts(monkeypatch, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    monkeypatch.setattr("reelpulse.llm.pieces.REMEMBERED", remembered)
    monkeypatch.setattr(token_files, "SLICE_CHARS", 60)
    token_files._pieces.cache_clear()
    texts = ["", " \n", "Don't I'll WE'RE 'tis 's x'd", "A_b-c--d 12ab3", "a <|endoftext|>b", "été Çà-va! ²³ ½ª ß ŉŁ İ ĳ", "e\u0301 \x02 a\x1cb",
             "ab\u00a0cd\u2028ef", "x" * 5000, "語 語語 слово", *(f"well-known{i}! once#{i % 3}" for i in range(40)), "Don't I'll"]
    tokenizer = Tokenizer.from_file(WORDS)
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(token_files.encode(texts, WORDS)) == want
    token_files._pieces.cache_clear()


def test_parts_of_plain_words_are_found_without_regex():
    pattern = r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n"
    text = "".join(f"a{chr(c)}{chr(c)}1 's\n" for c in range(33, 0x180))
    found = token_files._compiled(pattern)
    assert isinstance(found, re.Pattern) and found.findall(text) == regex.findall(pattern, text)
    assert token_files._compiled(r"\p{L}+").findall(text) == regex.findall(r"\p{L}+", text)


def test_ranks_of_every_length_are_packed():
    ranks = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1], dtype="<u4")
    for n in range(len(ranks) + 1):
        assert token_files.unpack_ranks(*token_files.pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_counts(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(BYTES)
    want = Counter((i, len(t.encode()), len(tokenizer.encode(t).ids)) for i, t in pairs_of(odd_docs))
    assert Counter(map(tuple, token_counts.token_counts(odd_docs, BYTES).collect())) == want
    assert token_counts.token_counts(no_docs, BYTES).count() == 0


def test_chunks_are_spliced_where_the_tokenizer_agrees():
    tokenizer = Tokenizer.from_file(BYTES)
    rng = np.random.default_rng(3)
    parts = ["a", "b1", " ", "  ", "\n", ".", "'s", "é", "<|endoftext|>", "\t", "!?", "a" * 90]
    for _ in range(300):
        text = "".join(rng.choice(parts, rng.integers(1, 80)))
        for chunk, overlap in ((20, 4), (60, 16)):
            assert token_counts.count_in_chunks(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text).ids)


def test_personal_data_is_found_in_disguise(spark, odd_docs, no_docs):
    # Made-up addresses and numbers.
    cases = {"mail ann.lee@site.example.com now": ["ann.lee@site.example.com"], "ann dot lee at site dot example dot com": None,
             "joe(at)site(dot)org": None, "host 10.0.0.7 or 10.0.0.999": ["10.0.0.7"],
             "plus one four one five five five five zero one two three": None, "card 4111 1111 1111 1111.": ["4111 1111 1111 1111"],
             "card 4111 1111 1111 1112.": [], "look at the end. One two three": []}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    for row, (text, want) in zip(sorted(personal_data.personal_data(docs).collect()), cases.items()):
        plain, hidden = ([text[int(a):int(b)] for _, a, b in (s.split(":") for s in x.split(",") if s)] for x in (row.plain, row.disguised))
        assert (plain, hidden) == (([], [text.removeprefix("card ")]) if want is None else (want, []))
    assert personal_data.personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.personal_data(no_docs).count() == 0


def test_each_disguise_is_found_in_a_text_without_any_other_sign(spark):
    # Made-up addresses and numbers.
    cases = ["jane.roe (at) example.com", "jane.roe [at] example[.]com", "jane.roe { AT } example.com", "jane.roe at example(.)com",
             "jane.roe (\u0430t) example.com", "jane.roe\uff20example.com", "jane.roe\ufe6bexample.com",
             *("+880 1712 345678".translate({48 + n: zero + n for n in range(10)}) for zero in (0x9e6, 0xe50, 0xbe6, 0x1d7ce)),
             "+\u2463\u2463 \u2461\u2461 \u2460\u2460\u2460\u2460 \u2462\u2462\u2462\u2462",
             "+one\u00a0four one five five five five zero one two three"]
    docs = spark.createDataFrame([(i, f"write to {t} soon") for i, t in enumerate(cases)], "doc_id int, text string")
    found = [r.disguised.split(":")[1:] for r in sorted(personal_data.personal_data(docs).collect())]
    assert found[:-1] == [["9", str(9 + len(t))] for t in cases[:-1]]
    assert found[-1][1:] == [str(9 + len(cases[-1]))]


def test_short_rows_of_spelled_digits():
    # Made-up addresses and numbers.
    whole = ["one nine two dot one six eight dot zero dot one", "one nine two.one six eight.zero.one", "192 dot one six eight dot 0 dot 1",
             "+1 four one five 555 0123", "plus 1 415 555 zero one two three", "+four four 20 seven nine four six 0018",
             "4111 one one one one 1111 1111", "4111 1111 1111 111 one"]
    for case in whole:
        text = f"it is {case}, they say"
        assert [text[a:b] for a, _, b in personal_data.disguised(text, list(personal_data.find(text)))] == [case]
    for text in ("call +1 415 555 0123 one day", "card 4111 1111 1111 1111 six times", "plus 100 000 000 more", "one. Two. Three. Four",
                 "two nine nine dot one dot one dot one", "host 10.0.0.7 one of nine", "info@one.example.com or one two@example.com"):
        assert not personal_data.disguised(text, list(personal_data.find(text)))
    text = "card \uff14111 1111 1111 1111 one day"
    assert personal_data.disguised(text, []) == {(5, 2, 24)}


def test_no_character_that_stands_for_a_latin_one_is_passed_over():
    telling = set("@.[](){}<>" + string.digits + string.ascii_letters)
    chars = [c for c in map(chr, [*range(0x80, 0xd800), *range(0xe000, 0x110000)])
             if personal_data.latin(c) in telling]
    assert len(chars) > 1000 and pc.all(pc.match_substring_regex(pa.array(chars), personal_data.POSSIBLE)).as_py()


def test_leaks_survive_substitutions(spark, odd_docs, no_docs, prose):
    items = spark.createDataFrame([(1, " ".join(prose[4].split()[:30])), (2, None), (3, "too short"), (4, prose[2])],
                                  "item_id int, text string")
    changed = ["CHANGED" if i % 9 == 4 else w for i, w in enumerate(prose[4].split()[:30])]
    docs = spark.createDataFrame([(1, prose[5] + " " + " ".join(changed) + " " + prose[6]), (2, prose[5]),
                                  (3, " ".join(prose[4].split()[:6]) + " " + prose[7])], "doc_id int, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()] == [(1, 1)]
    assert {r.doc_id for r in decontamination.leaks(odd_docs, items).collect()} == {10}
    assert decontamination.without_leaks(odd_docs, items).columns == odd_docs.columns
    assert decontamination.leaks(no_docs, items).count() == 0


def test_short_items_leak_word_for_word(spark, prose):
    items = spark.createDataFrame([(1, "What is the Capital of Peru?"), (2, "who wrote it"), (3, ""), (4, None)], "item_id int, text string")
    texts = [prose[0] + " what is the\ncapital of peru? " + prose[1], "what is the capital of chile?", "Who wrote it", "so who wrote it", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {tuple(r) for r in decontamination.leaks(docs, items).collect()} == {(0, 1, 6, 6), (2, 2, 3, 3)}


def test_any_two_words_of_a_short_item_may_differ(spark, prose):
    item = prose[4].split()[:13]
    changed = [" ".join("CHANGED" if i in pair else w for i, w in enumerate(item)) for pair in combinations(range(13), 2)]
    docs = spark.createDataFrame([(i, f"{prose[5]} {t} {prose[6]}") for i, t in enumerate(changed)], "doc_id int, text string")
    found = decontamination.leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert sorted((r.doc_id, r.matched) for r in found.collect()) == [(i, 11) for i in range(78)]


def groups_by_brute_force(rows, words, percent):
    sets = [(i, set(shingle_set(t, words).tolist())) for i, t in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    first = defaultdict(lambda: 1 << 60)
    for (i, _), g in zip(sets, group):
        first[g] = min(first[g], i)
    return Counter((i, len(s), first[g]) for (i, s), g in zip(sets, group))


def test_similar_groups(spark, odd_docs, no_docs, prose):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(120):
        words = prose[i % 3].split() * 2
        for k in rng.integers(0, len(words), rng.integers(0, 5)):
            words[k] = f"edit{i}x{k}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    assert Counter(map(tuple, similarity_join.similar_groups(docs, 4, 85).collect())) == groups_by_brute_force(texts, 4, 85)
    assert Counter(map(tuple, similarity_join.similar_groups(odd_docs, 4, 85).collect())) == groups_by_brute_force(
        pairs_of(odd_docs), 4, 85)
    assert similarity_join.similar_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark, prose):
    rows = [(1, prose[0]), (1, prose[0]), (2, prose[0]), (None, prose[1]), (None, prose[1]), (3, prose[1]), (4, None), (4, None),
            (1, prose[2]), (None, prose[3]), (None, prose[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = Counter([(1, prose[0]), (3, prose[1]), (None, prose[3]), (4, None), (4, None), (1, prose[2])])
    assert Counter(map(tuple, similarity_join.one_per_group(docs).collect())) == want


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    words = {"en": "the and of with that from have this", "de": "der und von mit dass aus haben dieser",
             "fr": "le et de avec que depuis avoir cette", "es": "el y con que desde tener esta muy"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 12)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_id.learn(docs, F.col("doc_id") % 3 != 0)
    found = {r.doc_id: r.lang_pred for r in language_id.languages(docs, model).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i % 3 == 0]) > 0.95
    assert {r.lang_pred for r in language_id.languages(odd_docs, model).collect() if r.doc_id < 3} == {"und"}
    assert language_id.languages(no_docs, language_id.learn(no_docs, F.lit(True))).count() == 0


def test_fractions_and_numerals_are_no_letters():
    assert not any(map(language_id.has_letter, ["", "½", "² ³", "Ⅷ", "12_3 !"]))
    assert all(map(language_id.has_letter, ["½a", "ß", "語", "ª"]))


def test_toxicity_of_held_out_texts(spark, odd_docs, no_docs, prose):
    rng = np.random.default_rng(2)
    vocabulary = [f"{a}{b}" for a in ("lor", "mip", "dan", "ket", "sul") for b in ("ema", "ito", "uva", "ors", "eni", "abc")]
    insults = ["clodpate", "dunderhead", "numskull"]  # made-up toxic texts are told by these
    rows = [(i, " ".join([*rng.choice(vocabulary, 25), *(rng.choice(insults, 2) if i % 5 == 0 else [])]), int(i % 5 == 0))
            for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id int, toxic int")
    model = toxicity.learn(docs, labels, F.col("doc_id") % 3 != 0)
    found = {r.doc_id: r.predicted for r in toxicity.scores(docs, model).collect()}
    assert np.mean([found[i] == toxic for i, _, toxic in rows if i % 3 == 0]) > 0.95
    assert toxicity.without_toxic(odd_docs, model).count() == odd_docs.count()
    none = toxicity.learn(no_docs, labels.limit(0), F.lit(True))
    assert toxicity.scores(no_docs, none).count() == 0


def test_rare_words_of_toxic_texts_tell_something():
    # Made-up toxic texts: each of the insults "z00" to "z99" is in one of a hundred.
    docs = [{f"word{i % 50}", f"z{i % 100:02}"} if i < 2000 else {f"word{i % 50}"} for i in range(4000)]
    toxic = np.arange(4000) < 2000
    assert {f"z{i:02}" for i in range(100)} <= toxicity.telling(docs, toxic.astype(float), 200).keys()


def test_long_texts_without_a_space():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.no_truncation()
    word = "".join(random.Random(5).choices("abcdefghij", k=20_000))
    for text in (word, "a b " + word + " c", word + "1" + word + " d" * 300):
        assert token_counts.count_in_chunks(tokenizer, text, 500, 20) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    text = "é" * 1_000_000 + " jane (at) example [dot] com " + "ж" * 1_000_000 + " one two three four five six seven"
    tracemalloc.start()
    found = personal_data.disguised(text, [])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [text[a:b] for a, _, b in found] == ["jane (at) example [dot] com"] and peak < 40 * len(text)


def test_long_texts_go_to_python_in_small_batches(spark):
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    similarity_join.similar_groups(docs.limit(2)).collect()

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], names=["n", "size"])

    found = docs.mapInArrow(run, "n bigint, size bigint").collect()
    assert sum(r.n for r in found) == 2000
    assert max(r.size for r in found) < 7_000_000
