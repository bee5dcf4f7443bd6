"""Corpus operators against brute force, round trips and held-out rows. All texts, secrets and labels are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import (
    line_dedup, mixing, packing, paragraph_sketch, perfect_hash, quality_rules, secret_scan, simhash_dedup,
    suffix_dedup, token_files, toxicity, words,
)
from cardwatch.plans.workspace import fresh_folder
from helpers import reduces_before_shuffle

SCHEMA = "doc_id long, text string, lang string, fingerprint string, row string"
FILE = words.tokenizer_file()


def sentence(rng, n=12):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)) + ". "


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    passage = "".join(sentence(rng) for _ in range(6))
    out = {i: "".join(sentence(rng) for _ in range(rng.randint(1, 20))) for i in range(40)}
    out |= {i: out[i] + passage + out[i + 1] for i in range(10, 20)}
    out |= {40: out[3], 41: out[4][:-9] + "changed.", 42: None, 43: "", 44: "ab " * 3000, 45: "é" * 150, 46: "x\x1cy  z\n\n", 47: out[3]}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "f", "r") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings(docs, texts, none):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[p:p + 200] for b in data.values() for p in range(len(b) - 199))
    for r in suffix_dedup.drop_repeated_strings(docs).collect():
        b = data[r.doc_id]
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 199):
            if seen[b[p:p + 200]] > 1:
                gone[p:p + 200] = True
        assert bytes(r.kept) == np.frombuffer(b, np.uint8)[~gone].tobytes(), r.doc_id
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(b), gone.sum(), np.diff(gone.astype(int), prepend=0).clip(0).sum())
    assert suffix_dedup.drop_repeated_strings(none).count() == 0


def test_crowded_stretches_give_the_same_result(docs, monkeypatch):
    usual = {r.doc_id: bytes(r.kept) for r in suffix_dedup.drop_repeated_strings(docs).collect()}
    monkeypatch.setattr(suffix_dedup, "CROWD", 0)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.drop_repeated_strings(docs).collect()} == usual


def test_a_larger_corpus_is_sorted_in_more_buckets_with_the_same_result(docs, monkeypatch):
    usual = {r.doc_id: bytes(r.kept) for r in suffix_dedup.drop_repeated_strings(docs).collect()}
    assert suffix_dedup.buckets(10 * suffix_dedup.BUCKET_ROWS, suffix_dedup.BUCKET_ROWS) == 11
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", 200)
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", 5000)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.drop_repeated_strings(docs).collect()} == usual


def test_near_duplicates(docs, texts, none):
    prints = {i: simhash_dedup.fingerprint(t, 4) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = simhash_dedup.near_duplicates(docs, 4, 4).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert simhash_dedup.near_duplicates(none, 4, 4).count() == 0


def test_crowded_keys_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 8)
    rng = random.Random(2)
    prints = sorted({(1 << 62) ^ sum(1 << b for b in rng.sample(range(60), 3)) for _ in range(60)})
    links = simhash_dedup.links(spark.createDataFrame([(p, p) for p in prints], "id long, fingerprint long"), 4).collect()
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    true = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            true[p] = min(true[q] for q in prints if (p ^ q).bit_count() <= 4)
    assert group == true


def test_keys_are_dealt_out_before_they_are_counted(spark):
    prints = spark.createDataFrame([(1, 1), (3, 3)], "id long, fingerprint long")
    assert not reduces_before_shuffle(simhash_dedup.links(prints, 4))


def test_repeated_passages_stay_once(docs, texts, none):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert set(kept) == set(texts) and kept[42].text is None and kept[0].lang == "en"
    middle = texts[10][len(texts[10]) // 2 - 30:len(texts[10]) // 2 + 30]
    assert sum(middle in (r.text or "") for r in kept.values()) == 1
    assert all(kept[i].text == texts[i] for i in range(10)) and kept[40].text.strip() in ("", texts[40].strip()[-1:])
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_lines_repeated_within_a_text_stay_once(spark):
    verse, other = "the same words again and again.", "some other words that stand between them."
    rows = [(1, verse * 300), (2, verse * 200), (3, (verse + other) * 50), (4, "short.")]
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: verse, 2: "", 3: verse + other, 4: "short."}


def without_repeats(texts, least):
    """What is left of texts, in order, without any run of lines of `least` characters that stands earlier."""
    seen, out = set(), []
    for text in texts:
        lines, gone = re.findall(r"[^.,\n]*[.,\n]|[^.,\n]+$", text), set()
        for i in range(len(lines)):
            j = next((j for j in range(i + 1, len(lines) + 1) if len("".join(lines[i:j]).lstrip(" ")) >= least), None)
            if j is not None:
                run = re.sub("[.,]", "\n", "".join(lines[i:j]).lstrip(" ")).removesuffix("\n")
                gone |= set(range(i, j)) if run in seen else set()
                seen.add(run)
        out.append("".join(x for i, x in enumerate(lines) if i not in gone))
    return out


def kept_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [r.text for r in line_dedup.drop_repeated_lines(rows).orderBy("doc_id").collect()]


def test_passages_of_stock_sentences_are_found(spark):
    rng = random.Random(9)
    stock = [sentence(rng, 20) for _ in range(4)]
    alone = [sentence(rng) + s + sentence(rng) for s in stock]
    first, second = (sentence(rng) + "".join(stock) + sentence(rng) for _ in range(2))
    kept = kept_lines(spark, [*alone, first, second])
    assert kept[:5] == [*alone, first] and not any(s.strip() in kept[5] for s in stock)


def test_passages_of_short_lines_are_found(spark):
    words, numbers = ", ".join(f"w{i}" for i in range(50)) + ".", "\n".join(f"{i}.{i % 7}" for i in range(60)) + "\n"
    assert kept_lines(spark, [words, numbers, "New text. " + words + "End.", numbers]) == [words, numbers, "New text.End.", ""]


def test_every_repeated_run_goes_and_nothing_else(spark):
    rng = random.Random(10)
    stock = ["".join(rng.choices("abé ", k=rng.choice((0, 1, 3, 20, 73, 74, 75, 149, 150, 151)))) + rng.choice(".,\n") for _ in range(12)]
    texts = ["".join(rng.choices(stock, k=rng.randint(1, 12))) + rng.choice(("", "end", stock[0][:-1])) for _ in range(150)]
    assert kept_lines(spark, texts) == without_repeats(texts, 150)


def test_long_texts_are_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(14)
    stock = ["".join(rng.choices("abc ", k=rng.choice((0, 1, 8, 40, 160)))) + rng.choice(".,\n") for _ in range(300)]
    texts = ["".join(rng.choices(stock, k=rng.randint(1, 60))) + rng.choice(("", "end")) for _ in range(40)]
    texts += [texts[3] + texts[5], texts[7][40:]]
    monkeypatch.setattr(line_dedup, "BLOCK", 200)
    assert kept_lines(spark, texts) == without_repeats(texts, 150)


def test_a_very_long_text_of_very_short_lines(spark):
    rng = random.Random(15)
    text = "".join(f"{rng.choice('abcdefghijklmnopqrstuvwxyz')}\n" for _ in range(1_000_000))
    assert kept_lines(spark, [text, text[:2000]]) == [text, ""]


def ids(text):
    return [*words.encoder(FILE).tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_files_round_trip(spark, docs, texts, none):
    shards = token_files.write_token_files(docs, fresh_folder(spark, "test-ids"), FILE, 2)
    start, found = 0, {r.doc_id: r for r in token_files.read_token_files(spark, shards).collect()}
    for i in sorted(texts):
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids(texts[i]))
        start += found[i].n_tokens
    shard = token_files.ShardReader(shards[0][1])
    assert shard.get(int(shard.keys[-1])).tolist() == ids(texts[int(shard.keys[-1])]) and shard.get(10**12) is None
    assert token_files.read_token_files(spark, token_files.write_token_files(none, fresh_folder(spark, "test-ids"), FILE, 2)).count() == 0


def test_token_files_keep_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b c"), (5, "d"), (5, "e"), (-1, "f")], "doc_id long, text string")
    shards = token_files.write_token_files(rows, fresh_folder(spark, "test-ids"), FILE, 2)
    found = sorted(str((r.doc_id, np.frombuffer(r.ids, "<u4").tolist())) for r in token_files.read_token_files(spark, shards).collect())
    assert found == sorted(str((k, ids(t))) for k, t in rows.collect())


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(-2**62, 2**62, 20_000))
    assert sorted(perfect_hash.PerfectHash.build(keys).find(keys)) == list(range(len(keys)))


def test_packing_keeps_every_token(docs, texts, none):
    pieces = packing.pack(docs, FILE, 2, 256).collect()
    own, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        own.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    assert own == {i: ids(t) for i, t in texts.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(none, FILE, 2).count() == 0


def test_sequence_ends_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(30):
        at = sorted(rng.sample(range(1, 60), 12))
        at = [a for i, a in enumerate(at) if a - (at[i - 1] if i else 0) <= 20]
        at = [a for i, a in enumerate(at) if a - (at[i - 1] if i else 0) <= 20]
        if any(a - b > 20 for a, b in zip(at, [0, *at])):
            continue
        penalty = [rng.randint(0, 9) for _ in at]
        cost = {0: 0}
        for a, p in zip(at, penalty):
            cost[a] = min(cost[b] + 20 - (a - b) + p for b in cost if a - b <= 20)
        ends = packing.sequence_ends(at, penalty, 20)
        assert sum(20 - (a - b) + penalty[at.index(a)] for a, b in zip(ends, [0, *ends])) == cost[at[-1]]


def test_sketches_recover_all_differences():
    rng = np.random.default_rng(4)
    for size in (0, 1, 20, 3000):
        a, b = (np.unique(rng.integers(0, 2**63, size).astype(np.uint64)) for _ in range(2))
        a = np.union1d(a, b[::2])
        want = len(np.intersect1d(a, b)) / max(1, len(np.union1d(a, b))) if size else 1.0
        assert paragraph_sketch.likeness([a], [b])[0] == pytest.approx(want)


def test_an_inserted_word_leaves_versions_alike():
    rng = random.Random(16)
    words_ = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(1200)]
    text, other = words_[:400], words_[400:800]
    own = paragraph_sketch.digests(" ".join(text))
    for at, new in zip(range(0, 401, 8), words_[800:]):
        version = paragraph_sketch.digests(" ".join([*text[:at], new, *text[at:]]))
        assert 0.9 < paragraph_sketch.likeness([own], [version])[0] < 1
    assert paragraph_sketch.likeness([own], [paragraph_sketch.digests(" ".join(other))])[0] < 0.1


def test_pieces_hold_the_whole_text(texts):
    for text in [*texts.values(), "a b c d e f g h", "a b c d e f g h  i\n\n j ", "\ud800 " * 20]:
        have = b"".join(paragraph_sketch.pieces(text or "")).replace(b" ", b"")
        assert have == re.sub(r"[ \n]", "", text or "").encode(errors="replace").replace(b"\x1c", b"\x1c" if b"\x1c" in have else b"")


def test_equal_texts_have_equal_fingerprints(docs, none):
    assert paragraph_sketch.compare_versions(docs.withColumn("other", docs.text).where("false"), "text", ["other"], ["doc_id"]).count() == 0
    rows = paragraph_sketch.compare_versions(docs.withColumn("other", docs.text), "text", ["other"], ["doc_id"])
    assert all(r.fingerprint == r.fingerprint_other and r.likeness_other == 1 for r in rows.collect())


def test_text_statistics(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        w = texts[r.doc_id] or ""
        w = [x for x in w.replace("\n", " ").split(" ") if x]
        grams = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i in range(len(w) - 2) if grams[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again)), r.doc_id


def test_rules_learn_what_makes_documents_poor(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60) if i % 3 else sentence(rng, 60).replace(" ", "$$ "), int(i % 3 > 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = quality_rules.text_statistics(labelled).join(labelled.select("doc_id", "quality"), "doc_id")
    rules = quality_rules.learn_rules(stats)
    assert rules and stats.where(quality_rules.verdict(rules) != (stats.quality == 1)).count() < 6
    assert quality_rules.learn_rules(stats.where("false")) == []


def test_secrets(spark):
    rng = random.Random(6)
    secret = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=32)) for _ in range(300)]
    plain = [f"{a}_{b}_{n}" for a in ("request", "session", "customer") for b in ("handler", "table") for n in range(50)]
    samples = spark.createDataFrame([(s, True) for s in secret[1:]] + [(p, False) for p in plain], "value string, random boolean")
    weights = secret_scan.step_weights(samples)
    text = f"é Token = 'abcdefabcdef1234' {secret[0]} customer_handler_table_7 AKIAABCDEFGHIJKLMN secret:token:abcdefghijklmnop"
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), weights).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.stop]) for s in row[0].patterns] == [
        ("assign", "Token = 'abcdefabcdef1234"), ("hex", "abcdefabcdef1234"), ("access", "AKIAABCDEFGHIJKLMN")]
    assert [text[s.start:s.stop] for s in row[0].random] == [secret[0]]
    assert row[1].patterns == [] == row[1].random


def test_secrets_of_letters_only(spark):
    """The keys are random strings made up for the test."""
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    known = [(i, "token=" + "".join(rng.choices(letters + "0123456789", k=32))) for i in range(300)]
    names = "customer request session handler internationalization responsibilities connection".split()
    known += [(i, " ".join("_".join(rng.choices(names, k=3)) for _ in range(9))) for i in range(300, 400)]
    weights = secret_scan.step_weights(secret_scan.labelled_strings(spark.createDataFrame(known, "doc_id long, text string")))
    secret = "".join(rng.choices(letters, k=24))
    text = f"internationalization {secret} customer_session_handler"
    row = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), weights).first()
    assert [s.value for s in row.random] == [secret]


def test_identifiers_are_no_secrets(spark, data_root):
    """The keys are random strings made up for the test, the identifiers joined from words that the models never saw."""
    rng = random.Random(17)
    parts = """account balance buffer cache channel client cluster column config context counter cursor customer default device
        driver engine error event factory field filter folder format handler header index invoice listener loader manager market
        message monitor network number object option order packet parser payment pointer policy process product profile provider
        query queue reader record region registry report request resource response result router sample scheduler schema script
        server service session settings shard signal source status storage stream string summary switch symbol table target task
        template thread timeout tracker transfer update upload user validator value vector version warehouse widget window worker""".split()
    three = [rng.sample(parts, 3) for _ in range(900)]
    names = {"camel": [a + b.title() + c.title() for a, b, c in three[:300]], "snake": ["_".join(x) for x in three[300:600]],
             "path": ["/" + "/".join(x) for x in three[600:]]}
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    names |= {"keys": ["".join(rng.choices(letters + "0123456789", k=32)) for _ in range(300)],
              "letters": ["".join(rng.choices(letters, k=32)) for _ in range(300)]}
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    weights, threshold = secret_scan.fit(secret_scan.labelled_strings(docs))
    rows = [(kind, f"see {n} there") for kind, made in names.items() for n in made if len(n) >= secret_scan.LEAST]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id string, text string"), weights, threshold)
    size = Counter(kind for kind, _ in rows)
    share = {r.doc_id: r.n / size[r.doc_id] for r in found.where("size(random) > 0").groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert all(share.get(k, 0) < 0.02 for k in ("camel", "snake", "path")), share
    assert share["keys"] > 0.95 and share["letters"] > 0.95, share


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(7)
    rows = [(sentence(rng, 40) + ("zzbad word" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame(rows[:600], "text string, label int"))
    scored = spark.createDataFrame([*rows[600:], (None, 0), ("", 0)], "text string, label int")
    scored = scored.withColumn("score", toxicity.score(model, scored.text)).collect()
    assert np.mean([(r.score >= 0.7) == (r.label == 1) for r in scored]) > 0.97
    assert scored[-1].score == scored[-2].score < 0.7


def test_mixing_reaches_target_shares(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 50).replace("a", "ñ" if i % 5 == 0 else "z"), "x" if i % 5 == 0 else "y") for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, domain string")
    mixed = mixing.mix(docs, mixing.domain_model(docs), {"x": 0.4, "y": 0.6}).collect()
    total = Counter()
    for r in mixed:
        total[r.domain] += r.mix_copies * len((r.text or "").encode())
    assert total["x"] / (total["x"] + total["y"]) == pytest.approx(0.4, abs=0.03) and min(r.mix_copies for r in mixed) >= 1


def test_mixing_again_replaces_the_rates_and_keeps_odd_rows(spark):
    docs = spark.createDataFrame([(1, "z " * 50, "a"), (1, "z " * 50, "a"), (2, None, None), (3, "", "b"), (4, "ñ " * 2_000_000, "b")],
                                 "doc_id long, text string, domain string")
    once = mixing.mix(docs, mixing.domain_model(docs), {"a": 0.5, "b": 0.5})
    again = mixing.mix(once, mixing.domain_model(docs), {"a": 0.5, "b": 0.5})
    assert again.columns == [*docs.columns, "mix_rate", "mix_copies"]
    assert sorted(r.doc_id for r in again.collect()) == [1, 1, 2, 3, 4] and mixing.mix(once, {}, {}).columns == again.columns
    assert mixing.mix(docs.where("false"), mixing.domain_model(docs), {"a": 1.0}).count() == 0
    assert set(mixing.tokens_per_byte(docs, FILE)) == {"a", "b"}


def test_mixing_counts_real_tokens(spark):
    rng = random.Random(11)
    speech = {"en": "because between government the which with through would people should".split(),
              "de": "nicht werden zwischen für über können müssen während schließlich größer".split()}
    rows = [(i, " ".join(rng.choices(speech[d], k=300)), d) for i, d in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix(docs, mixing.domain_model(docs), {"en": 0.7, "de": 0.3}, per_byte=mixing.tokens_per_byte(docs, FILE)).collect()
    total = Counter()
    for r in mixed:
        total[r.domain] += r.mix_copies * len(ids(r.text))
    assert total["en"] / total.total() == pytest.approx(0.7, abs=0.02)


def test_tokens_per_byte_counts_every_text(spark):
    rng = random.Random(12)
    rows = [("a", sentence(rng, n % 30 + 1) + "\x1c x") for n in range(250)]
    found = mixing.tokens_per_byte(spark.createDataFrame([*rows, ("a", None), (None, "y")], "domain string, text string"), FILE)
    assert found == {"a": sum(len(ids(t)) - 1 for _, t in rows) / sum(len(t.encode()) for _, t in rows)}


def test_pipeline_stages_keep_the_columns(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes
    assert pipeline.run(spark, folder).count() > 0
