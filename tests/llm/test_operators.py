"""Corpus operators on small tables with odd rows: NULLs, empty texts, repeated rows, clashing columns.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from veloflux.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    ngram_join,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    queries,
    secret_scan,
    storage,
    token_files,
)
from veloflux.llm import words as W

SCHEMA = "doc_id long, text string, lang string, source string, score double, n_lines string, kept string"
WORDS = "amber brook cedar delta ember flint grove heron iris jade kelp lotus maple north olive pearl quartz river".split()


def prose(seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(size))


def table(spark, texts, first=1):
    rows = [(first + i, text, "en", "web", 0.5, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULL id, text and source; an empty text; white space; equal rows; one very long word."""
    rows = [(1, None, None, None, None, None, None), (None, "alone here", "en", None, None, None, None), (2, "", "en", "web", 1.0, "a", "b"),
            (3, " \n\t ", "en", "web", 1.0, "a", "b"), (4, "x" * 50_000, "en", "web", 1.0, "a", "b"), (5, prose(1), "en", "web", 1.0, "a", "b")]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


def drop_lines(df, **options):
    return line_dedup.drop_repeated_lines([df], df, line_dedup.LineRuns(df.sparkSession, **options))


def test_repeated_lines_go_everywhere_in_every_batch(spark):
    parts = [table(spark, [f"Own {i}\n SHARED Line \nshared line"], i) for i in range(7)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionAll(part)
    runs = line_dedup.LineRuns(spark, min_documents=7, fanout=2)
    kept = line_dedup.drop_repeated_lines(parts, whole, runs).collect()
    assert sorted((r.text, r.n_lines, r.n_dropped) for r in kept) == [(f"Own {i}", 3, 2) for i in range(7)]
    assert max(map(len, runs.levels)) < 2


def families(texts, words, percent):
    """Set size and family of each text, by comparing all pairs."""
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set() for w in split]
    family = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and family[i] != family[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((family[i], family[j]))
                family = [low if f == high else f for f in family]
    return [(len(s), f) for s, f in zip(sets, family)]


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for family in range(6):
        base = prose(family, 50).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(50)] = "changed"
            texts.append(" ".join(copy))
    texts += ["one two", "One two", "one", "", None]
    found = ngram_join.near_duplicates(table(spark, texts, 0)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == families(texts, 4, 85)


@pytest.mark.parametrize("vocabulary", [5, 9])
def test_near_duplicates_equal_all_pairs_where_most_texts_share_shingles(spark, vocabulary):
    """With few words, unlinked texts share prefixes, and families join through chains of texts."""
    rng = random.Random(vocabulary)
    texts = [" ".join(rng.choices(WORDS[:vocabulary], k=rng.randrange(2, 40))) for _ in range(250)]
    for text in texts[:100]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = rng.choice(WORDS[:vocabulary])
        texts.append(" ".join(changed))
    found = ngram_join.near_duplicates(table(spark, texts, 0), shingle_words=2, percent=80).orderBy("doc_id").collect()
    expected = families(texts, 2, 80)
    assert 20 < len({family for _, family in expected}) < len(texts)
    assert [(r.n_shingles, r.component_id) for r in found] == expected


def test_contexts_reveal_numbers_that_no_pattern_knows(spark):
    texts = [f"{prose(i, 5)} call me: +1 555 010 {1000 + i} bye" for i in range(30)] + ["so call me: 555-0199-22 bye", "é a.b@c.example 1.2.3.400 1.2.3.4"]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert [(s.start, s.kind, s.stop) for s in found[31]] == [(12, 3, 23)]
    assert [(s.start, s.kind, s.stop) for s in found[32]] == [(2, 0, 15), (26, 1, 33)]


def test_discovered_numbers_may_have_spaces_dots_and_brackets(spark):
    numbers = ["555 01 02 03", "4111 1111 1111 1112", "555.010.1234", "(555) 010-1234", "555-0199-22"]
    texts = [f"{prose(i, 5)} call me on +1 555 010 {1000 + i} bye" for i in range(60)] + [f"so call me on {n} 5 times" for n in numbers]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(table(spark, texts)).collect()}
    assert [[(s.start, s.kind, s.stop) for s in found[61 + i]] for i in range(5)] == [[(14, 3, 14 + len(n))] for n in numbers]


def test_leaks_are_found_with_words_replaced(spark):
    item = prose(7, 30)
    changed = item.split()
    changed[5] = changed[19] = "other"
    docs = table(spark, [f"{prose(8)} {item.upper()} {prose(9)}", " ".join(changed), prose(10), " ".join(item.split()[:9])])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, round(r.share, 2)) for r in found) == [(1, 1, 60, 1.0), (2, 1, 0, 0.93)]


def test_long_passages_count_whatever_the_items_length(spark):
    item = prose(7, 400).split()
    passage = item[100:140]
    passage[9] = "other"
    docs = table(spark, [f"{prose(8)} {' '.join(passage)} {prose(9)}", f"{prose(8)} {' '.join(item[100:110])} {prose(9)}"])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[90:149]))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()) == [(1, 1), (1, 2)]


def test_leaks_go_by_text_where_ids_are_missing_or_shared(spark, tmp_path):
    item = prose(7, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, item), (None, "kept one"), (5, item), (5, "kept two")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["kept one", "kept two"]


def test_near_copies_go_by_row_where_ids_are_missing_or_shared(spark, tmp_path):
    docs = spark.createDataFrame([(None, prose(1)), (None, prose(1)), (5, prose(2)), (5, prose(3)), (6, "")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted(["", prose(1), prose(2), prose(3)])


def test_repeated_lines_are_read_from_any_folder(spark, tmp_path):
    table(spark, [f"own {i}\nshared" for i in range(12)]).write.parquet(str(tmp_path / "a b%20c" / "documents.parquet"))
    assert {r.n_dropped for r in queries.repeated_lines_dropped(spark, str(tmp_path / "a b%20c")).collect()} == {1}


def test_long_random_tokens_are_judged_like_short_ones():
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(size)) for size in (300, 399, 400, 401, 3000)]
    assert min(map(secret_scan.evidence, keys)) > 100


def test_mix_meets_its_targets_and_repeats(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'abc' as text", "if(id < 5000, 'big', 'small') as source")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 9.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert all(abs(counts[name] - 3000) < 250 for name in ("big", "small")) and len(counts) == 2
    again = {r.source: r["count"] for r in mixing.mix_sources(docs.repartition(7), weights).groupBy("source").count().collect()}
    assert again == counts


def test_packed_ids_unpack_from_any_place():
    ids = np.random.default_rng(1).integers(0, 50_257, 999).astype("<u4")
    for bits in (16, 17, 23):
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-999 * bits // 8)
        assert all((token_files.unpack(packed, bits, a, b) == ids[a:b]).all() for a, b in ((0, 999), (7, 8), (501, 777), (5, 5)))


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b\n  c   d", "<|endoftext|> x", "", None, "It's 12 o'clock\r\n\r\n ok  ", "\x1c !\x1c! é　 z", prose(4)]
    token_files.write_tokens(table(spark, texts), str(tmp_path / "ids"), file)
    found, start = token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), 0
    for row, text in zip(found, texts, strict=True):
        ids = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("lower", [False, True])
def test_new_words_reach_the_tokenizer_in_few_texts(lower):
    from tokenizers import Tokenizer, normalizers

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    if lower:
        whole.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    encoder, sent = token_files._Encoder(whole.to_str()), []
    tokenizer = encoder.tokenizer
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **options: sent.append(len(texts)) or tokenizer.encode_batch_fast(texts, **options))
    rng = random.Random(3)
    parts = [" ", "\n", "\t", "a", "Word", "e\u0301", "\u00a0", "\u3000", "\u0085", ".", ",", "'s", "12", "中", "<|endoftext|>", "\x1c", "\r", " the"]
    mixed = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(2_000)]
    for texts in ([prose(1, 5_000)], mixed, ["", ""], mixed[::-1]):
        _, found = next(W.slices(iter([pa.RecordBatch.from_pydict({"text": texts})])))
        ids, counts = encoder.encode(found)
        wanted = [encoding.ids for encoding in whole.encode_batch(texts, add_special_tokens=False)]
        assert counts.tolist() == list(map(len, wanted))
        assert ids.tolist() == sum(wanted, [])
    # The first word has no space before it.
    assert sent[0] <= 2


def test_random_tokens_are_told_from_long_words():
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(20)]
    assert min(map(secret_scan.evidence, keys)) > 16
    assert max(map(secret_scan.evidence, ["antidisestablishmentarianism", "a" * 30, letters, "https-example-index-page"])) <= 4


def test_random_tokens_are_found_in_every_encoding():
    rng = random.Random(6)
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    for symbols, size, least in ((digits + "ABCDEF", 32, 12), (digits + "abcdef", 22, 8), (digits + letters, 80, 24), (digits, 100, 12)):
        keys = ["".join(rng.choice(symbols) for _ in range(size)) for _ in range(40)]
        assert sorted(map(secret_scan.evidence, keys))[2] >= least
    grouped = "-".join("".join(rng.choice(digits + "ABCDEF") for _ in range(size)) for size in (8, 4, 4, 4, 12))
    assert secret_scan.evidence(grouped) >= 12
    assert max(map(secret_scan.evidence, ["DE00000000000000123456", "2024-01-31-12-00-00-000", "snake_case_variable_name", "-" * 30])) <= 4


def test_languages_without_spaces_are_learnt(spark):
    rng = random.Random(7)
    runs = ["".join(rng.choice("กขคงจฉชซญดตถ") for _ in range(900)) for _ in range(6)]
    rows = [(i, "th", run) for i, run in enumerate(runs)] + [(i, "en", prose(i)) for i in range(6, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    pieces = ["▁", *"abcdefghijklmnopqrstuvwxyz0123456789กขคงจฉชซญดตถ"]
    found = language_id.identify(docs, language_id.train(docs, pieces)).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_junk_is_rejected_and_prose_kept(spark):
    good = table(spark, [prose(i, 200) for i in range(40)])
    junk = table(spark, [" ".join(w + "&&&" for w in prose(i, 200).split()) for i in range(10)] + ["few words", "a b c d e " * 9], 100)
    docs = good.unionAll(junk)
    kept = {r.doc_id for r in quality_rules.judge(docs, quality_rules.likelihood_ratios(docs, good)).where("kept").collect()}
    assert kept == set(range(1, 41))


def test_verdicts_hold_at_every_corpus_size(spark):
    junk = [" ".join(w + "&&&" for w in prose(i, 200).split()) for i in range(4)]
    for size in (20, 600):
        good = table(spark, [prose(i, 200) for i in range(size)])
        docs = good.unionAll(table(spark, [*junk, prose(-1, 200)], 1001))
        kept = {r.doc_id for r in quality_rules.judge(docs, quality_rules.likelihood_ratios(docs, good)).where("kept").collect()}
        assert kept == {*range(1, size + 1), 1005}


def test_all_good_documents_are_trusted(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "'made up' text")
    labels = docs.selectExpr("int(doc_id) doc_id", "int(doc_id % 10 > 0) quality")
    trusted = quality_rules.trusted_documents(docs, labels)
    assert trusted.count() == 27_000
    # Seven bytes hold four n-grams.
    assert quality_rules.likelihood_ratios(docs, trusted).trusted.sum() == 4 * 27_000


def test_pipeline_trusts_all_good_documents(spark, tmp_path, monkeypatch):
    docs = spark.range(30_000).selectExpr("id doc_id", "'made up' text")
    docs.selectExpr("doc_id", "1 quality").write.parquet(str(tmp_path / "labels.parquet"))
    used, judge = [], quality_rules.judge
    monkeypatch.setattr(quality_rules, "judge", lambda df, ratios: used.append(ratios) or judge(df, ratios))
    corpus_pipeline.drop_poor_quality(spark, docs, str(tmp_path))
    assert used[0].trusted.sum() == used[0].corpus.sum() == 4 * 30_000


def test_texts_are_not_left_in_the_shared_folder(spark, tmp_path, monkeypatch):
    made = []
    monkeypatch.setattr(storage, "scratch_path", lambda spark, name: made.append(tmp_path / f"{len(made)}-{name}") or str(made[-1]))
    docs = table(spark, [prose(1), prose(1) + " end", prose(2)])
    quality_rules.likelihood_ratios(docs, docs)
    assert len({row.component_id for row in ngram_join.near_duplicates(docs).collect()}) == 2
    texts = [path for path in made if path.name.endswith("-trusted-text") or path.name.endswith("-shingle-texts")]
    assert len(texts) == 3 and not any(path.exists() for path in texts)


def leaks(df):
    benchmark = df.sparkSession.createDataFrame([(None, prose(1)), (None, prose(2))], "item_id long, text string")
    return decontamination.contaminated(df, benchmark)


OPERATORS = {
    "leaks": leaks,
    "periodic runs": periodic_runs.periodic_runs,
    "fill in the middle": fill_in_middle.fill_in_middle,
    "licenses": license_scan.licenses,
    "lines": drop_lines,
    "near duplicates": ngram_join.near_duplicates,
    "mix": lambda df: mixing.mix_sources(df, mixing.tempered_weights(df)),
    "personal data": personal_data.personal_data,
    "secrets": secret_scan.secrets,
    "rules": lambda df: quality_rules.judge(df, quality_rules.likelihood_ratios(df, df)),
    "language": lambda df: language_id.identify(df, language_id.train(df, ["▁", "a", "l", "o", "n", "e"])),
    "classifier": lambda df: quality_classifier.predict(df, quality_classifier.fit(df, df.selectExpr("doc_id", "1 as quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd, name):
    found = OPERATORS[name](odd)
    assert len(found.columns) == len(set(found.columns))
    assert name == "mix" or len(found.collect()) == (2 if name == "leaks" else 7)
    assert OPERATORS[name](odd.limit(0)).collect() == []
