"""The training-data operators against libraries, plain models and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from placeflow.llm import bpe, decontamination, document_join, embedding_dedup, line_dedup
from placeflow.llm import privacy, quality, secret_scan, shared, suffix_dedup, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, digest string, n_removed string"
PROSE = " ".join(f"word{i % 97} thing{i % 89}" for i in range(120))
# Made up for the tests: odd texts, and columns whose names the operators use as well.
TEXTS = [
    None,
    "",
    " ",
    "a\n\n  b\tc ▁▁x <|endoftext|> end",
    "aaaaaaaaaaaaaaaaaaaaaaaa 日本語テキスト 😀é",
    PROSE,
    PROSE,
    PROSE + " more",
    "x" * 30_000,
    "ab " * 9_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, PROSE, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_library_and_round_trips(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_vocabulary())
    got = by_id(bpe.decode_documents(bpe.encode_documents(docs)))
    for i, t in enumerate(TEXTS):
        assert got[i]["ids"] == library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["decoded"] == (t or "")
    assert bpe.encode_documents(empty).count() == 0


def test_token_counts_equal_library(docs, empty):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(token_counts.token_counts(docs))
    for i, t in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(library.encode(t or ""))
        assert got[i]["n_bytes"] == len((t or "").encode())
    assert token_counts.token_counts(empty).count() == 0


def test_quality_learns_and_handles_missing_labels(spark, docs, empty):
    good = [(i, f"The quiet river number {i} ran past the old mill at dawn.", 1) for i in range(60)]
    bad = [(i + 60, f"BUY!!! NOW!!! CHEAP {i} $$$ CLICK!!!", 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    model = quality.train(rows.where("doc_id % 3 != 0"), rows.select("doc_id", "quality"))
    scored = rows.where("doc_id % 3 = 0").withColumn("score", quality.quality_score(F.col("text"), model))
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored.collect())
    none = quality.train(docs, rows.select("doc_id", "quality").limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), none)).collect()} == {0.5}
    assert quality.drop_low_quality(empty, rows.select("doc_id", "quality")).count() == 0


def plain_groups(texts, percent=90, width=3):
    """Components by comparing all pairs."""
    sets, root = {}, {}
    for i, t in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        root[i] = i
    for _ in root:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return root, {i: len(s) for i, s in sets.items()}


def test_similar_documents_equal_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(1)
    texts = {i: t for i, t in enumerate(TEXTS)}
    for i in range(100, 160):
        words = [f"w{k}" for k in range(i % 5 * 40, i % 5 * 40 + 80)]
        for _ in range(int(rng.integers(0, 5))):
            words[int(rng.integers(80))] = f"x{rng.integers(9)}"
        texts[i] = " ".join(words)
    rows = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    got = by_id(document_join.similar_documents(rows))
    root, sizes = plain_groups(texts)
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert {i: r["n_shingles"] for i, r in got.items()} == sizes
    assert document_join.similar_documents(docs).count() == len(TEXTS) + 1
    assert document_join.similar_documents(empty).count() == 0
    assert document_join.drop_similar(docs).columns == docs.columns


def test_pipeline_drops_copies_with_an_added_paragraph(spark):
    # Made-up texts: the copy has 15% more words, so it shares less than nine tenths.
    words = [f"w{k}" for k in range(200)]
    texts = {1: " ".join(words), 2: " ".join([*words, *(f"x{k}" for k in range(30))]), 3: " ".join(words[:120])}
    rows = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.without_similar_documents(spark, rows, "").collect()} == {1, 3}


def test_wider_shingles_and_groups_of_many_blocks_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = {}
    for i in range(90):
        words = [f"w{k}" for k in range(i % 3 * 200, i % 3 * 200 + 150)]
        for _ in range(int(rng.integers(0, 9))):
            words[int(rng.integers(150))] = f"x{rng.integers(99)}"
        texts[i] = " ".join(words)
    block_links = document_join._block_links

    def small_tasks(percent):
        def links(rows):
            assert sum(map(len, rows["tokens"].to_pylist())) < 8 * 8_000
            return block_links(percent)(rows)

        return links

    monkeypatch.setattr(document_join, "_block_links", small_tasks)
    monkeypatch.setattr(document_join, "BLOCK_TOKENS", 1_000)
    rows = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    for percent, width in ((90, 3), (80, 5)):
        got = by_id(document_join.similar_documents(rows, percent, width))
        assert {i: r["component_id"] for i, r in got.items()} == plain_groups(texts, percent, width)[0]


def test_passes_find_the_same_groups(spark, monkeypatch):
    # Made-up texts: near-copies of eight sources, in groups of several blocks.
    words = [[f"w{i}x{j}" for j in range(120)] for i in range(8)]
    texts = [" ".join(w[: 120 - k]) for w in words for k in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(document_join, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(document_join, "PASS_TOKENS", 1_000)
    assert document_join._passes(10_000) > 1
    got = {r.doc_id: r.component_id for r in document_join.similar_documents(rows).collect()}
    assert got == {i: i - i % 12 for i in range(len(texts))}


def test_stored_tables_leave_no_shuffled_files(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffled()
    counts = shared.stored(spark.range(1_000).groupBy(F.col("id") % 7).count().toDF("k", "n"), "counts")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.count() == 7


def test_empty_parts_join_no_unrelated_sets():
    rng = np.random.default_rng(6)
    for size in (700, 5_000, 40_000):
        sets = [np.unique(rng.integers(0, 2**64, size, np.uint64)) for _ in range(40)]
        parts = [{*document_join.set_parts(s, 90).tolist()} for s in sets]
        assert len(set().union(*parts)) == sum(map(len, parts))


def test_repeated_strings_equal_plain_count(docs, empty):
    got = by_id(suffix_dedup.drop_repeated_strings(docs).where("doc_id is not null"))
    data = [(t or "").encode() for t in [*TEXTS, PROSE]]
    count = {}
    for t in data:
        for i in range(len(t) - 199):
            count[t[i : i + 200]] = count.get(t[i : i + 200], 0) + 1
    for i in range(len(TEXTS)):
        gone = np.zeros(len(data[i]), bool)
        for k in range(len(data[i]) - 199):
            if count[data[i][k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(got[i]["kept"]) == np.frombuffer(data[i], np.uint8)[~gone].tobytes()
    assert suffix_dedup.drop_repeated_strings(empty).count() == 0


def test_suffix_order_with_large_values():
    rng = np.random.default_rng(3)
    values = rng.choice(rng.integers(1, 2**31 - 1, 40), 2000)
    order = sorted(range(len(values)), key=lambda i: values[i:].tolist())
    assert np.argsort(suffix_dedup.suffix_ranks(values)).tolist() == order


def test_passage_with_many_surroundings_is_dealt_out(spark, monkeypatch):
    # Made-up texts: a passage that all quote, each with other words around it; two of them agree further.
    rng = np.random.default_rng(4)
    words = [" ".join(f"w{k}" for k in rng.integers(0, 10**6, 60)) for _ in range(300)]
    texts = [f"{w} {PROSE[:180]} {w[::-1]}" for w in words]
    texts[7] = texts[8][:600] + texts[7]
    sort_block = suffix_dedup._sort_block

    def sort_small_block(rows):
        assert sum(map(len, rows["bytes"].to_pylist())) < 60_000
        return sort_block(rows)

    monkeypatch.setattr(suffix_dedup, "_sort_block", sort_small_block)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 10_000)
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = by_id(suffix_dedup.drop_repeated_strings(rows))
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for i, t in enumerate(texts):
        gone = {k + j for k in range(len(t) - 199) if count[t[k : k + 200]] > 1 for j in range(200)}
        assert bytes(got[i]["kept"]).decode() == "".join(c for k, c in enumerate(t) if k not in gone)


def test_secret_positions(spark, docs, empty):
    # Made-up credentials.
    key = "AKIA" + "Z9" * 8
    texts = [f"😀 token = 'abcdefgh1' {key}", "password: short", "API_KEY=" + "0a" * 20, None, "own q7Rt9xLmP2vBn4Kd8sWz end"]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    got = by_id(secret_scan.find_secrets(rows))
    assert got[0]["spans"] == "assign:2:20,access:22:42"
    assert (got[1]["spans"], got[3]["spans"]) == ("", "")
    assert got[2]["spans"] == "assign:0:48,hex:8:48"
    assert got[4]["spans"] == "owned:4:24"
    assert got[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert secret_scan.find_secrets(docs).count() == len(TEXTS) + 1
    assert secret_scan.find_secrets(empty).count() == 0


def test_widely_copied_tokens_are_not_owned(spark):
    token = "q7Rt9xLmP2vBn4Kd8sWz"  # made up
    rows = spark.createDataFrame([(i, token, f"s{i}") for i in range(3)], "doc_id bigint, text string, source string")
    assert {r["n_owned"] for r in secret_scan.find_secrets(rows).collect()} == {0}


def test_pseudonym_key_stays_out_of_plans(spark):
    # A key and an address made up for this test.
    rows = spark.createDataFrame([(1, "write to ann@example.org", 5, 6)], "doc_id long, text string, _found int, _key int")
    got = privacy.pseudonymize(rows, "key-of-this-test")
    (row,) = got.collect()
    assert row.text.startswith("write to u") and (row["_found"], row["_key"]) == (5, 6)
    assert "key-of-this-test" not in got._jdf.queryExecution().toString()
    again, other = (privacy.pseudonymize(rows, k).first().text for k in ("key-of-this-test", "another"))
    assert again == row.text != other


def test_pseudonyms_keep_format_and_links(spark, docs, empty):
    # Made-up personal data; the card number passes the Luhn check.
    text = "call +1 (202) 555-0143 or a.b@mail.example.com, card 4111 1111 1111 1111, 10.0.0.7, ssn 123-45-6789, 1987-02-28"
    rows = spark.createDataFrame([(1, text), (2, text), (3, "card 4111111111111112")], "doc_id bigint, text string")
    got = by_id(privacy.pseudonymize(rows, "key"))
    new = got[1]["text"]
    assert new == got[2]["text"] and got[3]["text"] == "card 4111111111111112"
    shape = r"call \+1 \(\d{3}\) \d{3}-\d{4} or u\w{16}@pseudonym.invalid, card 4\d{3} \d{4} \d{4} \d{4}, [\d.]+, ssn \d{3}-\d\d-\d{4}, 19\d\d-\d\d-\d\d"
    assert re.fullmatch(shape, new)
    assert not any(x in new for x in ("555-0143", "1111 1111", "10.0.0.7", "123-45-6789", "1987-02-28"))
    assert [got[1][f"n_{k}"] for k in privacy.PATTERNS] == [1] * 6
    assert {i: r["text"] for i, r in by_id(privacy.pseudonymize(docs.where("doc_id >= 0"), "key")).items()} == dict(enumerate(TEXTS))
    assert privacy.pseudonymize(empty, "key").count() == 0


def test_feistel_is_a_permutation(spark):
    n = spark.range(7 * 13).select(privacy.feistel(F.col("id"), F.lit(7), F.lit(13), F.lit("key"), "test"))
    assert sorted(r[0] for r in n.collect()) == list(range(7 * 13))


def test_benchmark_items_with_edits(spark, docs, empty):
    item = "The seventh lighthouse keeper counted forty three ships before the storm began to rise."
    items = spark.createDataFrame([(1, item), (2, None), (None, "x"), (3, " ")], "item_id bigint, text string")
    near = item.replace("seventh", "sevnth").replace("ships", "shipss").upper()
    far = "The seventh keeper counted ships before dinner began, then went home to rise early again."
    rows = spark.createDataFrame([(1, f"aa {item} bb"), (2, near), (3, far), (4, None)], "doc_id bigint, text string")
    found = by_id(rows.select("doc_id", decontamination.leaked_items(F.col("text"), items).alias("found")))
    assert [tuple(x) for x in found[1]["found"]] == [(1, 3, 3 + len(item), 0)]
    assert [x["distance"] for x in found[2]["found"]] == [2]
    assert not found[3]["found"] and not found[4]["found"]
    assert decontamination.drop_contaminated(docs, items).count() == len(TEXTS) + 1
    assert decontamination.drop_contaminated(empty, items).count() == 0


def test_similar_lines_keep_the_first(spark, docs, empty):
    line = "the committee approved the annual budget for road repairs in the northern district on monday"
    rows = spark.createDataFrame(
        [(1, f"one\n{line}\n"), (2, f"{line.replace('monday', 'sunday')}\ntwo"), (3, f"\n{line}\nthree"), (4, None)],
        "doc_id bigint, text string",
    )
    got = by_id(line_dedup.dedup_lines(rows))
    assert [got[i]["text"] for i in (1, 2, 3, 4)] == [f"one\n{line}\n", "two", "\nthree", None]
    assert line_dedup.dedup_lines(docs).count() == len(TEXTS) + 1
    assert line_dedup.dedup_lines(empty).count() == 0


def test_similar_lines_between_the_ends_of_a_bucket(spark, monkeypatch):
    # Made-up lines: pairs of similar ones, all in common buckets.
    rng = np.random.default_rng(8)
    lines = []
    for _ in range(12):
        line = " ".join(f"w{k}" for k in rng.integers(0, 10**6, 20))
        lines += [line, f"{line} end"]

    def one_bucket(texts: pa.Array) -> pa.Array:
        found = line_digests(texts).to_pylist()
        return pa.array([[x | {"bands": [1, 2]} for x in some] for some in found], kind)

    line_digests = line_dedup._line_digests
    kind = line_digests(pa.array(["a"])).type
    monkeypatch.setattr(line_dedup, "_line_digests", one_bucket)
    rows = spark.createDataFrame([*enumerate(lines)], "doc_id bigint, text string")
    got = by_id(line_dedup.dedup_lines(rows))
    assert [got[i]["text"] for i in range(24)] == [x if i % 2 == 0 else "" for i, x in enumerate(lines)]


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    near = centres[rng.integers(40, size=300)] + rng.standard_normal((300, 16)) * 0.05
    vectors = [*near.tolist(), near[0].tolist(), [0.0] * 16, None, [None] * 16, [float("nan")] * 16, [1.0] * 3]
    rows = [(i, v, i % 2 if i < 300 else 0) for i, v in enumerate(vectors)] + [(999, near[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.similar_vectors(df).collect()}
    units = near / np.linalg.norm(near, axis=1)[:, None]
    units = np.vstack([units, units[0]])
    label = np.array([i % 2 for i in range(300)] + [0])
    links = ((units @ units.T >= 0.98) & (label[:, None] == label)).sum(1) - 1
    assert sum(got[i] for i in range(301)) >= 0.9 * links.sum()
    assert all(got[i] <= links[i] for i in range(301))
    assert [got[i] for i in (301, 302, 303, 304, 305, 999)] == [0] * 6
    assert embedding_dedup.similar_vectors(df.limit(0)).count() == 0


def test_recoding_encodes_each_text_once(docs):
    recoded = docs.select("doc_id", bpe.bpe_recode(F.col("text"), bpe.ByteBPE(bpe.default_vocabulary())).alias("r"))
    plain = by_id(bpe.encode_documents(docs))
    for i, row in by_id(recoded.select("doc_id", "r.ids", "r.decoded")).items():
        assert (row["ids"], row["decoded"]) == (plain[i]["ids"], plain[i]["text"] or "")
    plan = recoded.select("doc_id", "r.ids", "r.decoded")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("recode(text") == 1, plan
