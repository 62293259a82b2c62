"""The text operators applied to whole tables, one function of ``(spark, sf_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bpe, centroids, fingerprints, license_scan, line_dedup, merkle, ngram_join, packing,
                            personal_data, quality_classifier, quality_rules, substring_dedup, toxicity)
from marketlens.llm.tables import held_out, read_table, stored, training_labels


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    return packing.pack(stored(packing.token_pieces(docs), "pieces"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ids = read_table(spark, sf_dir, "documents").select("doc_id", bpe.encode_text("text").alias("ids"))
    return (ids.withColumn("decoded", bpe.decode_ids("ids"))
            .select("doc_id", bpe.token_count("ids").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    measured = read_table(spark, sf_dir, "documents").select("doc_id", quality_rules.repetition("text").alias("m"))
    m = F.col("m")
    failed = quality_rules.base_failed(m)
    return measured.select("doc_id", *[m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                               "n_repeat_words")],
                           failed.alias("base_failed"),
                           (~failed & ~quality_rules.repeats_too_much(m)).alias("kept"),
                           *[m[k].alias(k) for k in quality_rules.FIELDS if k.startswith("dup_")])


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and misspelt licence notices in every document."""
    scanned = read_table(spark, sf_dir, "documents").select("doc_id", license_scan.scan_licenses("text").alias("s"))
    s = F.col("s")
    return scanned.select("doc_id", s.n_words.alias("n_words"), F.size(s.starts).cast("long").alias("n_base"),
                          F.array_min(s.starts).alias("first_word"), F.array_max(s.starts).alias("last_word"),
                          F.array_join(s.base_labels, ",").alias("base_labels"),
                          F.array_join(s.labels, ",").alias("labels"), s.score.alias("score"),
                          s.notices.alias("notices"))


def documents_without_site_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that recur across its source, and how many went."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that a document is of good quality, from rules learned on labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    measured = stored(docs.select("doc_id", quality_classifier.statistics("text").alias("s")).select("doc_id", "s.*"),
                      "statistics")
    labels = training_labels(read_table(spark, sf_dir, "labels"), "quality")
    sample = (labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality_classifier.SAMPLE_ROWS)
              .join(measured, "doc_id"))
    scored = measured.withColumn("score", quality_classifier.fit_rules(sample))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that a document is toxic, from a machine taught on labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels"), "toxic"))
    scored = docs.select("doc_id", toxicity.toxicity("text", model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return (substring_dedup.drop_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words").cast("binary"), 256).alias("kept_sha256")))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles, directly or by links."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return (ngram_join.similar_components(docs, size=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def fingerprints_of_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited version and of the next document.

    The edited version has its second half replaced by the start of the next document.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(docs.withColumn("found", fingerprints.digests("text")), "doc_id", ["text", "found"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), "found", "next_found",
                       edited.alias("edited"))
    docs = docs.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "found", "next_found", fingerprints.digests("edited").alias("edited_found"))
    found, changed, following = F.col("found"), F.col("edited_found"), F.col("next_found")
    return docs.select("doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(found).alias("fingerprint"),
                       fingerprints.fingerprint(changed).alias("edited_fingerprint"),
                       fingerprints.likeness(found, changed).alias("near_edited"),
                       fingerprints.likeness(found, following).alias("near_next"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from its centroid, and the sums of these distances."""
    found, centres = centroids.cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid at most
    rows = [(c, sums.get(c), sum(sums.values()), ",".join(map(str, centre))) for c, centre in enumerate(centres.tolist())]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return (found.join(F.broadcast(known), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("centroid", 256).alias("centroid_sha256")))


def dataset_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A Merkle proof for every document, checked against a copy in which some documents were altered."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*docs.columns).alias("leaf"), F.when(
        altered, merkle.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")).alias("altered_leaf"))
    proven = merkle.merkle_proofs(leaves, "leaf", "lang", ["doc_id"])
    folded = merkle.fold(F.coalesce("altered_leaf", "leaf"), F.col("proof"))
    return (proven.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root",
                    merkle.digest(merkle.siblings(F.col("proof"))).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document, by kind and place."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.find_personal_data("text", personal_data.fit_field(docs)).alias("f"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.col("f.base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("f.base")), 256).alias("base_sha256"),
                        listed(F.col("f.spans")).alias("spans"))
