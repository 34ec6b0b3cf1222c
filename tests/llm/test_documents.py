"""Near-duplicates, fingerprints, mixing, packing and the pipeline."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from valuetrail.llm import license_scan, merkle, mixing, near_duplicates, packing

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def _rows(texts):
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "the", "of") for b in ("", "ra", "ten", "sol")]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 400))) for _ in range(60)]
    copies = [t.replace(" ", "  ", 1) for t in texts[:10]] + [t + " end" for t in texts[10:20]]
    return spark.createDataFrame(_rows([None, "", "\n \n", "one", *texts, *copies, texts[0] * 30]), DOC)


def _components(prints, max_bits):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("max_bits", [2, 4])
def test_links_connect_what_is_near(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 7)))) for c in centres for _ in range(25)})
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    # Tiny blocks make every group meet itself block by block.
    links = near_duplicates.near_duplicate_links(table, max_bits, block=16).collect()
    place = {int(np.uint64(p).astype(np.int64)): i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for link in links:
        a, b = root[place[link.src]], root[place[link.dst]]
        root = [min(a, b) if r in (a, b) else r for r in root]
    assert root == _components(prints, max_bits)


def test_copies_share_a_component(docs):
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[0] == found[1] == found[2] == 0  # texts without words link like any other
    assert all(found[64 + i] == found[4 + i] for i in range(10))


def test_large_ids_next_to_a_missing_one_stay_exact(spark):
    ids = [2**53 + 1, None, 2**62 + 3]
    texts = [f"{word} text released under the MIT License." for word in ("one", "two", "three")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)], DOC).coalesce(1)
    results = [
        near_duplicates.near_duplicates(docs),
        packing.pack_documents(docs, packing.tokenizer_file()),
        license_scan.scan_licenses(docs),
    ]
    for result in results:
        assert {r.doc_id for r in result.collect()} == set(ids)


def test_equal_texts_have_equal_fingerprints_and_edits_are_located(spark):
    lines = [f"line {i}\n" for i in range(50)]
    edited = [*lines[:20], "changed\n", *lines[21:]]
    rows = [("".join(lines), "".join(edited)), ("".join(lines), "".join(lines)), ("", "")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        merkle.merkle_fingerprint("a").alias("a"), merkle.merkle_fingerprint("b").alias("b")
    )
    found = pairs.select(merkle.likeness("a", "b"), merkle.changed_paragraphs("a", "b")).collect()
    assert [tuple(r) for r in found] == [(pytest.approx(0.98), [20]), (1.0, []), (1.0, [])]


def test_an_edit_at_the_front_of_a_long_line_stays_local(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeiouytrnsd", k=rng.randint(2, 9))) + rng.choice(["", "", "", "", ","]) for _ in range(3000)]
    text = " ".join(words)
    rows = [(text, "x" + text), (text, text[:9000] + "new words " + text[9000:]), (text, "")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    near = [r[0] for r in pairs.select(merkle.likeness(*[merkle.merkle_fingerprint(F.col(c)) for c in "ab"])).collect()]
    assert near[0] > 0.95 and near[1] > 0.95 and near[2] == 0


def test_poisson_copies_reach_the_target_shares(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else "small", 10) for i in range(20_000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOC), weights={"big": 0.5, "small": 0.5})
    copies = Counter(r.source for r in mixed.collect())
    assert copies["big"] == pytest.approx(10_000, rel=0.05) and copies["small"] == pytest.approx(10_000, rel=0.05)
    # A source of one document at rate 5,000 needs more than one draw.
    single = spark.createDataFrame([*rows[1:10_001:2], (7, "x" * 10, "en", "rare", 10)], DOC)
    assert mixing.mix_sources(single, weights={"rare": 1.0}).count() == pytest.approx(5_001, rel=0.06)


def test_pieces_hold_every_token_once_and_fill_their_sequences(docs):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs, packing.tokenizer_file(), window=256).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_ID]
        at = 0
        for p in sorted(pieces[row.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], dtype="<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256


def test_ids_equal_those_of_the_tokenizer():
    tokenizer, ids_of = Tokenizer.from_file(packing.tokenizer_file()), packing.text_ids(packing.tokenizer_file())
    odd = ["", "a  b", " a", "a \n b.\n\nc", "x  y\tz ", "don't, stop.,", "²3, a　b 漢字 😀", "   ", "a <|endoftext|> b", "\0\x1f"]
    rng = random.Random(8)
    for text in [*odd, *("".join(rng.choices(" \nabcé'.,7😀\u2003", k=60)) for _ in range(300)), "ab" * 50_000]:
        assert ids_of(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_uses_up_the_histogram():
    histogram = {1: 5, 3: 1000, 7: 10, 15: 400, 16: 3}
    used = Counter()
    for parts, count in packing.plan_windows(histogram, 16):
        assert sum(parts) <= 16 and count > 0
        for part in parts:
            used[part] += count
    assert used == histogram


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_documents(none, packing.tokenizer_file()).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, docs, out_dir):
    docs.write.parquet(f"{out_dir}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert packed and packed <= {*range(4, 64), *range(74, 84)}  # no empty texts, exact copies or repetition


def test_pipeline_stages_keep_distinct_texts_under_missing_and_repeated_ids(spark):
    rng = random.Random(5)
    # Made-up texts and credentials.
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) + f" token=secret{i}" for i in range(6)]
    ids = [None, None, None, 5, 5, 7]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)]
    copies = [rows[0], rows[3], (9, texts[4], "en", "s", 0), (8, texts[5], "en", "s", 0)]
    docs = spark.createDataFrame([*rows, *copies], DOC)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, spark.createDataFrame(rows, DOC).collect()))
    masked = corpus_pipeline.mask_secrets(spark, kept, "").collect()
    assert sorted(r.text for r in masked) == sorted(t[: t.index("token")] + "[SECRET]" for t in texts)


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i}", "en", "big" if i % 2 else "small", 6) for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOC), weights={"big": 0.75, "small": 0.25})
    assert Counter(r.source for r in mixed.collect())["small"] == pytest.approx(500, rel=0.2)
