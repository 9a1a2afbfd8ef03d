"""Corpus operations against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    bits,
    mixing,
    near_text,
    near_vectors,
    packing,
    privacy,
    quality,
    repeats,
    sharding,
    toxicity,
)
from tessera.llm.hashing import hashed_words

WORD = re.compile(r"[^ \x09-\x0D]+")


def _texts(n=60, seed=3):
    """Made-up prose with copies, an edited copy, a shared passage and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(40, 120))) for _ in range(n)]
    passage = " ".join(rng.choices(vocabulary, k=50))
    texts[3] = texts[4] = texts[5] + " end"
    texts[6] += "\n" + passage
    texts[7] = passage + "\t" + texts[7]
    return [*texts, None, "", " \t\n", "one", "two words", "two words", "A" * 5000, "x y " * 3000]


def test_repeated_passages_match_brute_force(corpus):
    texts = _texts()
    words = [WORD.findall(t or "") for t in texts]
    seen = collections.Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = repeats.without_repeats(corpus(texts)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got) == expected


def test_a_common_passage_goes_without_joining_its_places(corpus):
    common = " ".join(f"w{i}" for i in range(40))
    docs = corpus([f"{common} own{i}" for i in range(400)] + [None, "", common]).coalesce(1)
    found = repeats.without_repeats(docs)
    assert {(r.n_words, r.n_removed, bytes(r.kept)[:3]) for r in found.collect()} == {(41, 40, b"own"), (40, 40, b""), (0, 0, b"")}
    # Passages are counted by hash; places are never joined with them one by one.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_similar_texts_match_brute_force(corpus):
    texts = _texts()
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = corpus(texts)
    got = near_text.similar_groups(docs).collect()
    assert sorted(tuple(r) for r in got) == [(i, len(sets[i]), group[i]) for i in range(len(texts))]
    assert near_text.one_of_each(docs).columns == docs.columns


def test_hashing_words_takes_little_memory():
    texts = pa.array([f"text {i} " + "of some words " * 100 for i in range(6000)])
    tracemalloc.start()
    try:
        for words in hashed_words(texts, lower=True):
            words.windows(5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 32 << 20


def test_texts_without_copies_stay_where_they_are(corpus):
    texts = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(60)]
    docs = corpus([*texts, texts[7]]).coalesce(1)
    assert [r.doc_id for r in near_text.one_of_each(docs).collect()] == list(range(60))


def test_only_similar_sets_of_any_size_are_compared_in_full(spark):
    hashes = np.random.default_rng(4).integers(0, 1 << 64, 20000, dtype=np.uint64)
    rows = []
    # The last sizes lie on both sides of a limit where the number of parts doubles.
    for n_a, n_b in [(1, 1), (50, 60), (300, 300), (5000, 5000), (4000, 4500)]:
        for shared in (0, n_a // 2, n_a * 9 // 10, n_a):
            one, other = hashes[:n_a], hashes[n_a - shared : n_a - shared + n_b]
            rows.append((n_a, n_b, shared, near_text.odd_parts(one).tolist(), near_text.odd_parts(other).tolist()))
    sets = spark.createDataFrame(rows, "n_a int, n_b int, shared int, a array<bigint>, b array<bigint>")
    for r in sets.withColumn("apart", near_text.least_apart(F.col("a"), F.col("b"))).collect():
        assert r.apart <= r.n_a + r.n_b - 2 * r.shared
        if r.n_a >= 300 and r.shared <= r.n_a // 2:
            assert 9 * r.apart > r.n_a + r.n_b, "sets that share half of their shingles are not similar"


def test_shared_shingles_are_counted_once_for_each_text(spark):
    items = spark.createDataFrame([(1, 50, [0, 3, 30], [7, 8, 9])], "signature bigint, n int, places array<int>, met array<bigint>")
    met = near_text.counted_by_shingle(items)
    assert sorted((r.shingle, r.leads, r.x.place, r.common) for r in met.collect()) == [(7, True, 0, 2), (8, True, 3, 2), (9, False, 30, 2)]
    # A plan names each step before those that feed it.
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("filter(places")


def test_shared_hashes_travel_in_few_bytes(spark):
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 1 << 64, 1 << 18, dtype=np.uint64)
    twice, unmarked = hashes[:1000], hashes[1000:2000]
    sent = np.concatenate([hashes, twice, twice, unmarked])
    marked = np.ones(len(sent), dtype=bool)
    marked[1000:2000] = marked[-1000:] = False
    batch = bits.packed_hashes(sent, marked, 26)
    assert sum(len(part.as_py()) for part in batch.column("hashes")) < 4.1 * len(hashes)
    table = bits.build_shared_table(spark.createDataFrame(batch.to_pandas()).selectExpr("int(segment) segment", "hashes"), 26, 3)
    assert table.holds(bits.shortened(twice, 26)).all()
    assert table.holds(bits.shortened(hashes[1000:], 26)).mean() < 0.001


def _pair_scores(tokens, n_training):
    """Scores from the words and pairs in the first texts, pairs counted down to a power of two."""
    counts = collections.Counter(t for text in tokens[:n_training] for t in text)
    pairs = collections.Counter(p for text in tokens[:n_training] for p in zip(text, text[1:]))
    pairs = {pair: 2 ** (n.bit_length() - 1) for pair, n in pairs.items()}
    after = collections.Counter()
    for (a, _), n in pairs.items():
        after[a] += n
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    scores = []
    for text in tokens:
        score = np.log10((counts[text[0]] + 0.1) / whole)
        for a, b in zip(text, text[1:]):
            alone = (counts[b] + 0.1) / whole
            score += np.log10(0.2 * pairs.get((a, b), 0) / after[a] + 0.8 * alone if after[a] else alone)
        scores.append(score)
    return scores


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:15] + 0.05 * rng.standard_normal((15, 16)), base[:3]])
    rows = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, rows[0][1], None), (104, [None] * 16, 1), (105, [1.0], 0)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    for i, _, label in rows:
        others = [j for j, _, other in rows if j != i and other == label and linked[i, j]]
        assert got[i].n_links == len(others) and got[i].component_id == min([i, *others])
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_vectors_of_any_length_and_label_are_encoded_in_one_pass():
    rng = np.random.default_rng(2)
    kinds = [(16, 10), (300, 10), (16, 50_000)]
    rows = [{"item": i, "size": kinds[i % 3][0], "embedding": rng.standard_normal(kinds[i % 3][0]).tolist(), "n_label": kinds[i % 3][1]} for i in range(3000)]
    batches = near_vectors.encode_batches(iter([pa.RecordBatch.from_pylist(rows)]))
    encoded = {r["item"]: r for batch in batches for r in batch.to_pylist()}
    assert len(encoded) == len(rows)
    for r in rows:
        found = encoded[r["item"]]
        assert len(found["keys"]) == near_vectors._tables(r["n_label"], r["size"])[1]
        assert np.allclose(found["unit"], r["embedding"] / np.linalg.norm(r["embedding"]))


def test_vectors_that_are_just_similar_share_a_key_in_large_labels():
    rng = np.random.default_rng(8)
    a, b = rng.standard_normal((2, 20000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b *= np.sqrt(1 - 0.93**2) / np.linalg.norm(b, axis=1, keepdims=True)
    keys = []
    for vectors in (a, 0.93 * a + b):
        table = pa.table({"item": range(20000), "embedding": list(vectors), "n_label": [1_000_000] * 20000})
        keys.append(np.array(near_vectors._encode(table).column("keys").to_pylist()))
    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.997


def test_private_values_are_found_and_removed(corpus):
    # Made-up personal data; the last address and card are not valid.
    texts = ["mail é a.b@c.example.org now", "+1 (222) 555-0100, 10.0.0.255", "4111 1111 1111 1111", "10.0.0.256, 4111111111111112", None, "", "a@b.c " * 300]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in privacy.private_spans(corpus(texts)).collect()}
    assert got[0] == [("email", 7, 24)]
    assert got[1] == [("ip", 19, 29), ("phone", 0, 17)]
    assert got[2] == [("card", 0, 19)]
    assert got[3] == got[4] == got[5] == [] and len(got[6]) == 300
    clean = {r.doc_id: r.text for r in privacy.sanitise(corpus(texts[:6])).collect()}
    assert clean[0] == "mail é [EMAIL] now" and clean[1] == "[PHONE], [IP]" and clean[2] == "[CARD]"
    assert [clean[i] for i in (3, 4, 5)] == texts[3:6]


def test_positions_of_very_many_values(corpus):
    # Made-up addresses of different lengths.
    values = [f"u{i}@b.example" for i in range(50_000)]
    text = "é " + " ".join(values)
    row = privacy.with_private(corpus([text])).selectExpr("transform(_private, s -> s.start) AS starts", "transform(_private, s -> s.end) AS ends").first()
    expected = [m.span() for m in re.finditer(r"[^ ]+@[^ ]+", text)]
    assert list(zip(row.starts, row.ends)) == expected


def test_a_name_that_stands_only_beside_one_address_is_found(corpus):
    # Made-up names and addresses.
    texts = [f"letter {i} from Zebulon a@b.example today" for i in range(4)] + ["letter from today"] * 40
    got = {r.doc_id: {s.value for s in r.spans if s.kind == "term"} for r in privacy.private_spans(corpus(texts)).collect()}
    assert got[0] == {"Zebulon"} and got[10] == set()


@pytest.mark.parametrize("sent", [200_000, 0])
def test_a_telling_name_is_found_wherever_it_stands(corpus, monkeypatch, sent):
    monkeypatch.setattr(privacy, "MAX_SENT", sent)
    # Made-up names and addresses.
    texts = [f"letter {i} from Zebulon a@b.example today" for i in range(9)] + ["letter from today"] * 2000
    texts += ["a letter from ZEBULON", "a@b.example " + "letter " * 20 + "Zebulon"]
    docs = corpus(texts)
    got = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in privacy.private_spans(docs).collect()}
    assert got[0] == got[2010] == ["Zebulon"] and got[2009] == ["ZEBULON"] and got[10] == []
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert len(clean) == len(texts) and not any("zebulon" in t.lower() for t in clean.values())
    assert clean[10] == texts[10]


def test_quality_counts_and_verdicts(corpus):
    texts = _texts(200)
    bad = " ".join(f"w{i}###$$$" for i in range(60))
    docs = corpus([*texts, bad])
    got = {r.doc_id: r for r in quality.judge_quality(docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"))).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(w), len(again), sum(map(len, w)))
        assert got[i].base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
    assert not got[len(texts)].kept and sum(got[i].kept for i in range(200)) >= 198


def test_mix_meets_targets_and_repeats(corpus):
    docs = corpus(_texts(200))
    taken = mixing.copies(docs).collect()
    assert sorted(taken) == sorted(mixing.copies(docs).collect())
    by_source = collections.defaultdict(int)
    for r in taken:
        assert 0 <= r.copies <= 2
        by_source[r.source, r.target] += r.copies * r.size
    assert all(abs(words - target) <= 6000 for (_, target), words in by_source.items())
    assert mixing.mix(docs).count() == sum(r.copies for r in taken)


def test_shards_are_even_and_gapless(corpus):
    rows = sharding.assign_shards(corpus(_texts(600)[:600]), 4).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("copies", [40, 900])
def test_equal_texts_share_a_shard_if_they_fit(corpus, copies):
    # Made-up texts of one length: 24 (or one) with many copies among 1,500 single ones.
    common = [f"common {i:04}" for i in range(24 if copies == 40 else 1) for _ in range(copies)]
    rows = sharding.assign_shards(corpus([*common, *(f"single {i:04}" for i in range(1500))])).collect()
    shards, sizes, slots = collections.defaultdict(set), collections.Counter(), collections.defaultdict(list)
    for r in rows:
        shards[r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(common) + 1500 and set(sizes) == set(range(16))
    assert all(len(found) == 1 for text, found in shards.items() if copies == 40 or text != zlib.crc32(common[0].encode()))
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_keeps_all_ids(corpus):
    from tokenizers import Tokenizer

    texts = _texts(30)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    placed = packing.pack(packing.pieces(corpus(texts), path, 64, with_ids=True), 64).collect()
    found = collections.defaultdict(bytes)
    filled = collections.defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += bytes(r.ids)
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32
        filled[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert found[i] == np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
    for runs in filled.values():
        ends = np.cumsum([n for _, n in sorted(runs)])
        assert [o for o, _ in sorted(runs)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_packing_opens_few_sequences(corpus):
    # Made-up pieces; placing them one by one, the longest first, into the fullest sequence that has room.
    rng = random.Random(9)
    sizes = [min(64, int(rng.expovariate(1 / 20)) + 1) for _ in range(3000)]
    gaps = []
    for size in sorted(sizes, reverse=True):
        best = min((g for g in gaps if g >= size), default=None)
        if best is not None:
            gaps.remove(best)
        gaps.append((best or 64) - size)
    docs = corpus([str(n) for n in sizes]).select("doc_id", F.col("text").cast("long").alias("length")).repartition(7)
    placed = packing.pack(docs, 64).collect()
    assert sorted(r.length for r in placed) == sorted(sizes)
    assert len({r.sequence_id for r in placed}) <= 1.02 * len(gaps)


def test_packing_needs_one_python_worker_a_task(corpus, monkeypatch, capsys):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    steps, saved = [], packing.saved
    monkeypatch.setattr(packing, "saved", lambda df: steps.append(df) or saved(df))
    steps.append(packing.pack(packing.pieces(corpus(_texts(30)), path, 64), 64))
    workers = []
    for step in steps:
        capsys.readouterr()
        step.explain()
        workers.append(len(re.findall(r"MapInArrow|ArrowEvalPython", capsys.readouterr().out)))
    assert max(workers) == 1


def test_insults_with_gaps_are_recognised(corpus, spark):
    # Made-up labelled sentences.
    rng = random.Random(1)
    fill = ["".join(rng.choices("abcdelnort", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(fill, k=20)) + (" blockhead" if i % 4 == 0 else "") for i in range(200)]
    labelled = corpus(texts).select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(labelled)
    new = ["you blockhead", "you block-head!", "you bloockhead", " ".join(fill[:30]), None, ""]
    scores = [r.score for r in sorted(toxicity.score_toxicity(corpus(new), model).collect())]
    assert min(scores[:3]) > 0.5 > max(scores[3:])


def test_insults_with_letters_set_apart_are_recognised(corpus):
    # Made-up labelled sentences.
    rng = random.Random(4)
    fill = ["".join(rng.choices("abcdelnort", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(fill, k=20)) + (" blockhead" if i % 4 == 0 else "") for i in range(200)]
    model = toxicity.train(corpus(texts).select("text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    new = ["you b l o c k h e a d", "b. l. o. c. k. h. e. a. d.", "bl oc kh ea d", "a b c d e", "x y " * 5000]
    scores = [r.score for r in sorted(toxicity.score_toxicity(corpus(new), model).collect())]
    assert min(scores[:3]) > 0.5 > max(scores[3:])


def test_word_likeness_matches_brute_force():
    def weights(word):
        found = collections.Counter()
        for i, j, k in itertools.combinations(range(len(word)), 3):
            found[word[i] + word[j] + word[k]] += toxicity.GAP_DISCOUNT ** (k - i + 1)
        return found

    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé", k=rng.randint(0, 9))) for _ in range(300)]
    marks = [w for w in words if len(w) > 4][:8]
    got = toxicity.Landmarks(marks).likeness(words)
    for word, row in zip(words, got):
        for mark, value in zip(marks, row):
            a, b = weights(word), weights(mark)
            shared, own = sum(a[k] * b[k] for k in a), sum(x * x for x in b.values())
            expected = (shared / np.sqrt(own * sum(x * x for x in a.values()))) ** toxicity.POWER if shared >= toxicity.MIN_LIKENESS * own else 0
            assert value == pytest.approx(expected, abs=1e-4)


def test_labelled_sample_ignores_copies_and_odd_labels(corpus, spark):
    docs = corpus(["a", "b", "b", None, "c"], [1, 2, 2, 3, 4])
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (4, None), (9, 1)], "doc_id bigint, toxic int")
    found = toxicity.labelled_sample(docs, labels).collect()
    assert sorted((r.doc_id, r.text, r.toxic) for r in found) == [(1, "a", 1), (2, "b", 0), (3, None, 1)]


def test_rare_and_short_insults_are_recognised(corpus):
    # Made-up labelled sentences; each of the made-up insults stands in one of thirty toxic ones.
    rng = random.Random(2)
    fill = ["".join(rng.choices("abcdelnort", k=6)) for _ in range(300)]
    insults = ["zug", *("".join(rng.sample("fghijkmpqsuvwxyz", k=7)) for _ in range(29))]
    texts = [" ".join(rng.choices(fill, k=20)) + (f" {insults[i // 2 % 30]}" if i % 2 else "") for i in range(1200)]
    labelled = corpus(texts).select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.train(labelled)
    new = [*(f"you {word}" for word in insults), " ".join(fill[:30]), ""]
    scores = [r.score for r in sorted(toxicity.score_toxicity(corpus(new), model).collect())]
    assert min(scores[:30]) > 0.5 > max(scores[30:])
