"""Text operators against brute force, on small rows made up here with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (bpe, fingerprints, license_scan, line_dedup, ngram_join, packing, quality_classifier,
                            quality_rules, substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(made, k=rng.randint(1, 300))) for _ in range(40)]
    near = [re.sub(r"\S+$", f"end{i}", base[i]) for i in range(20)]
    mixed = [base[i] + "\n" + base[i + 1] for i in range(0, 20, 2)]
    return [*base, *near, *mixed, base[3], base[3], None, "", "  \n ", "one", "Éa\x85b ǅ 日本", "x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"site{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_tokens_round_trip(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.tokenizer_path())
    got = docs.select("doc_id", bpe.encode_text("text").alias("ids")).withColumn("back", bpe.decode_ids("ids")).collect()
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_tight(docs):
    pieces = packing.token_pieces(docs, capacity=256).persist()
    rows = packing.pack(pieces, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count()
    filled = rows.groupby("sequence_id").length
    assert (rows.offset == filled.cumsum() - rows.length).all() and filled.sum().max() <= 256
    bins = []
    for length in sorted(rows.length, reverse=True):  # first fit, longest first
        at = next((i for i, room in enumerate(bins) if room >= length), len(bins))
        bins[at:at + 1] = [(bins[at] if at < len(bins) else 256) - length]
    assert filled.ngroups <= len(bins)
    assert packing.pack(pieces.limit(0), capacity=256).count() == 0


def test_fillings_waste_as_little_as_possible():
    rng = np.random.default_rng(4)
    for _ in range(300):
        room = int(rng.integers(1, 60))
        counts = np.zeros(61, dtype=np.int64)
        np.add.at(counts, rng.integers(1, 61, rng.integers(0, 9)), 1)
        counts[rng.integers(1, 61)] += 3 * (room % 2)
        sums = {0}
        for length in np.repeat(np.arange(61), counts).tolist():
            sums |= {s + length for s in sums if s + length <= room}
        filling = packing.best_filling(room, counts)
        assert sum(filling) == max(sums) and (np.bincount(filling, minlength=61) <= counts).all()


def test_packing_ends_where_no_filling_is_exact():
    counts = np.zeros(2049, dtype=np.int64)
    counts[2:1500:2] = 40  # even lengths only, so an odd room always keeps one token
    assert sum(packing.best_filling(1501, counts)) == 1500
    plan = packing.complete_bins(counts, 2047)
    assert sum(sum(size * n for size, n in need.items()) * repeats for need, repeats in plan) == (
        np.arange(2049) * counts).sum()


def test_repeats_go_once(docs, texts):
    first = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    for row in substring_dedup.drop_repeats(docs).collect():
        words = words_of(texts[row.doc_id])
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < row.doc_id for j in range(k, k + 50)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_words == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_components_are_exact(docs, texts):
    sets = [{tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
            for w in (words_of((t or "").lower() if (t or "").isascii() else t) for t in texts)]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = ngram_join.similar_components(docs, size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_similar_small_sets_share_a_key(percent):
    rng = np.random.default_rng(3)
    none = np.zeros(0, dtype=np.uint64)
    for larger in range(1, 20):
        for shared in range(1, larger + 1):
            for more in range(larger - shared + 1):
                if 100 * shared >= percent * (larger + more):
                    grams = rng.integers(0, 2**63, larger + more, dtype=np.uint64)
                    a, b = np.sort(grams[:larger]), np.sort(grams[larger - shared:])
                    keys = [ngram_join.fragment_keys(s, none, percent) for s in (a, b)]
                    assert np.intersect1d(*keys).size, (larger, shared, more)


@pytest.mark.parametrize("size", [16, 36, 60, 150, 300])
def test_sets_with_one_gram_in_common_are_no_candidates(size):
    rng = np.random.default_rng(5)
    none = np.zeros(0, dtype=np.uint64)
    shared = rng.integers(0, 2**63, 1, dtype=np.uint64)
    keys = [ngram_join.fragment_keys(np.sort(np.append(shared, rng.integers(0, 2**63, size - 1, dtype=np.uint64))), none, 80)
            for _ in range(100)]
    found, times = np.unique(np.concatenate(keys), return_counts=True)
    assert times.max() == 1


def test_short_texts_link_at_80_percent(spark):
    rows, want = [], {}
    for n in range(5, 24):  # each text, and its copy without the last two words
        words = [f"w{n}x{i}" for i in range(n)]
        for cut in (0, 2):
            rows.append((10 * n + cut, " ".join(words[:n - cut])))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or {tuple(w)} for i, t in rows for w in [t.split()]}
    for i, own in sets.items():
        near = [j for j in want if 100 * len(own & sets[j]) >= 80 * len(own | sets[j])]
        want[i] = min([i, *(want[j] for j in near)])
    got = ngram_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), size=5, percent=80)
    assert {r.doc_id: r.component_id for r in got.collect()} == want


def test_common_ngrams_are_counted_over_all_texts(spark):
    rng = np.random.default_rng(5)
    counts = ngram_join.GramCounts(limit=50)
    seen = Counter()
    for _ in range(300):
        grams = np.unique(np.minimum(rng.geometric(0.05, 20), 200)).astype(np.uint64)
        seen.update(grams.tolist())
        counts.add([grams])
    counts.settle()
    held = dict(zip(counts.grams.tolist(), counts.counts.tolist()))
    assert len(held) <= 50 < len(seen)
    assert all(n - seen.total() / 50 <= held.get(g, 0) <= n for g, n in seen.items())
    rows = [(f"one two three four own{i}",) for i in range(25)] + [(f"rare{i % 19} b c d",) for i in range(100)]
    found = ngram_join._common_grams(spark.createDataFrame(rows, "_text string"), 4)
    assert len(found) == 1


def test_large_clusters_are_compared_in_parts(spark, monkeypatch):
    # Texts of 20 to 70 words that begin alike: each is a candidate for many, and links with the next ones in size.
    words = [f"w{i}" for i in range(70)]
    docs = spark.createDataFrame([(n, " ".join(words[:n] + ["end"] * (n % 9 == 0))) for n in range(20, 71)]
                                 + [(100 + n, " ".join(f"v{i}" for i in range(n))) for n in (20, 40, 41, 60)],
                                 "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in ngram_join.similar_components(docs, size=4, percent=85).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    parts = {r.doc_id: r.component_id for r in ngram_join.similar_components(docs, size=4, percent=85).collect()}
    assert parts == whole == {n: 20 for n in range(20, 71)} | {120: 120, 140: 140, 141: 140, 160: 160}


def test_texts_with_one_id_are_grouped_apart(spark):
    first, other = [" ".join(f"{c}{i}" for i in range(40)) for c in "ab"]
    rows = [(3, first), (7, first + " end"), (7, other), (7, other), (9, other + " end"), (9, first + " stop"),
            (5, "c d e f g h i j k l m"), (5, "c d e f g h i j k  l m"), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text): r.component_id for r in ngram_join.similar_components(docs).collect()}
    assert got == dict(zip(rows, [3, 3, 7, 7, 7, 3, 5, 5, None]))
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(3, first), (7, other), (None, first)} < set(kept)


def test_repetition_counts(docs, texts):
    for row in docs.select("doc_id", quality_rules.repetition("text").alias("m")).collect():
        words = words_of(texts[row.doc_id])
        times = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        again = {j for k in range(len(words) - 2) if times[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
        assert (row.m.n_words, row.m.word_chars, row.m.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_a_text_that_repeats_a_fifth_of_itself_is_rejected(spark):
    own = [f"w{i:03}" for i in range(100)]
    rows = [(1, " ".join(own)), (2, " ".join(own[:88] + own[:12])), (3, " ".join(own[:96] + own[:4])),
            (4, "\n".join([" ".join(own), *["same line here"] * 12]))]
    m = quality_rules.repetition("text")
    measured = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", m.alias("m"))
    got = {r.doc_id: (r.base, r.over) for r in measured.select(
        "doc_id", quality_rules.base_failed(F.col("m")).alias("base"),
        quality_rules.repeats_too_much(F.col("m")).alias("over")).collect()}
    assert got == {1: (False, False), 2: (False, True), 3: (False, False), 4: (False, True)}


def test_boilerplate_goes_within_its_site(spark):
    rows = [(i, f"Home | About\nstory {i} of site a\n", "a") for i in range(20)]
    rows += [(100 + i, f"story {i} of site b" + "\nHome | About" * (i == 0), "b") for i in range(20)]
    rows += [(200, None, None), (201, "", "a"), (202, "Home | About", "a")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(pages, max_share=0.5).collect()}
    assert len(got) == len(rows) and got[3] == "story 3 of site a\n"
    assert got[100].endswith("About") and got[200] is None and got[201] == "" and got[202] == "Home | About"


def test_fingerprint_difference_is_exact(spark):
    rng = random.Random(1)
    pool = [rng.getrandbits(63) for _ in range(300)]
    rows = [(rng.sample(pool, a), rng.sample(pool, b)) for a, b in [(0, 0), (1, 0), (5, 5), (40, 45), (200, 150)]]
    df = spark.createDataFrame(rows, "a array<long>, b array<long>")
    for row in df.withColumn("d", fingerprints.differing(F.col("a"), F.col("b"))).collect():
        assert sorted(x.d for x in row.d) == sorted({*row.a} ^ {*row.b})


def test_an_inserted_word_changes_only_its_part(spark):
    rng = random.Random(2)
    line = " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) + rng.choice(["", "", "."]) for _ in range(3000))
    df = spark.createDataFrame([(line, "new " + line)], "a string, b string")
    a, b = df.select(fingerprints.digests("a"), fingerprints.digests("b")).first()
    assert len(a) > 50 and len({*a} ^ {*b}) <= 4


def test_next_document_wraps_around(docs, texts):
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    assert got == {i: texts[(i + 1) % len(texts)] for i in range(len(texts))}


def test_misspelt_notices_are_found():
    found = license_scan.find_notices("this is relesed under the mit licence ok")
    assert [(n["label"], n["edits"]) for n in found] == [("mit", 2)]
    assert license_scan.find_phrases("cc by cc by") == [(0, "cc-by"), (2, "cc-by")]


def test_every_notice_is_found_wherever_it_stands():
    rng = random.Random(8)
    for _ in range(400):
        words, planted = [], []
        for _ in range(rng.randint(1, 6)):
            notice, label = rng.choice(list(license_scan.NOTICES.items()))
            typed = list(notice)
            # Made-up typing errors, up to the allowed number, in the middle of the notice.
            for at in rng.sample(range(4, len(notice) - 4), rng.randint(0, len(notice) // license_scan.CHARS_PER_EDIT)):
                typed[at] = typed[at] if typed[at] == " " else rng.choice(["", "q", typed[at] + "q"])
            planted.append((len(words), label))
            words += "".join(typed).split(" ") + ["filler"] * rng.choice([0, 0, 1, 9])
        found = [(n["first_word"], n["label"]) for n in license_scan.find_notices(" ".join(words))]
        assert set(planted) <= set(found), (" ".join(words), planted, found)


CLASHING = ["_id", "_key", "_text", "_host", "_doc", "_node", "_n", "_new", "_original", "_nth", "_salt"]


@pytest.mark.parametrize("operator", [
    line_dedup.drop_boilerplate, substring_dedup.drop_repeats, ngram_join.similar_components,
    lambda docs: packing.pack(docs.withColumn("length", F.lit(7).cast("long"))),
    lambda docs: corpus_pipeline.drop_boilerplate_lines(docs.sparkSession, docs, ""),
    lambda docs: corpus_pipeline.drop_near_duplicates(docs.sparkSession, docs, ""),
    lambda docs: corpus_pipeline.drop_repeated_passages(docs.sparkSession, docs, "")])
def test_columns_of_the_caller_stay(spark, operator):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, None), (None, "", "x"), (3, "d " * 70, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.coalesce("doc_id", F.lit(0))) for c in CLASHING})
    for table in (docs, docs.limit(0)):
        found = operator(table).select("doc_id", *CLASHING).collect()
        assert bool(found) == (table is docs)
        assert all(r[c] == f"{c}{r.doc_id or 0}" for r in found for c in CLASHING)


def test_gapped_insults_score_higher():
    model = toxicity.fit_machine({"stupid": 9.0, "idiot": 9.0}, ["table", "window", "garden", "stone", "idea", "study"])
    assert min(model.decisions(["stuupid", "idiiot"])) > max(model.decisions(["table", "garden"]))


@pytest.mark.parametrize("name", ["toxic", "quality"])
def test_held_out_accuracy(spark, name):
    from marketlens.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1" if name == "toxic" else "sf0.01")
    query = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}[name]
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(f"{name} is not null")
    held = query(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    assert (held.predicted == held[name]).mean() > 0.95
