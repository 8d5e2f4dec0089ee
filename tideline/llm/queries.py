"""Jobs over a folder of document tables, one function of (spark, data_dir)
for each; what they return is small per document and easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (
    backoff_lm,
    centroids,
    decontaminate,
    line_cleaning,
    near_duplicates,
    packing,
    repeated_text,
    secret_tagger,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    url_rules,
)
from tideline.session import materialize, new_work_dir

#: Sites and languages that are taken or left as a whole.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CONTEXT_TOKENS = 4096
#: Length of a training sequence of a model that reads UTF-8 bytes.
SEQUENCE_BYTES = 16_384
#: The id written after each text.
END_OF_TEXT = 0
CLUSTERS, CLUSTER_ROUNDS = 16, 3
#: Embeddings have so many components, counted in 64ths.
EMBEDDING_WIDTH, EMBEDDING_SCALE = 64, 64


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return url_rules.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats, and whether each document stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return line_cleaning.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document and whether they exceed one context.
    ``vocabulary`` defaults to the BPE model in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or vocabulary_path("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = token_counts.count_tokens(docs, vocabulary)
    return counts.withColumn("over_limit", counts["n_tokens"] > CONTEXT_TOKENS)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items."""
    found = decontaminate.find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                      F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Sequences of ``SEQUENCE_BYTES``; texts that are equal but for case and
    white space never share one."""
    folded = F.regexp_replace(F.lower(F.trim("text")), r"\s+", " ")
    return packing.pack(docs, SEQUENCE_BYTES, F.octet_length("text"), F.xxhash64(folded))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def held_out(id: Column, parts: int, part: int) -> Column:
    """True for ids whose CRC-32 falls on ``part`` of ``parts``."""
    return F.crc32(id.cast("string")) % parts == part


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labels; a third is held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(F.col("doc_id"), 3, 1))
    return toxicity.ToxicityModel.fit(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = fit_toxicity(spark, docs, data_dir).score(docs)
    return scores.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.REJECT_SCORE).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = secret_tagger.scan(docs, secret_tagger.fit_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != "tagged")
    return found.select("doc_id", *map(count, secret_tagger.KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are under a word model of the corpus;
    the model never learns from the tenth that is held out."""
    aside = held_out(F.col("doc_id"), 10, 0)
    scores = backoff_lm.score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ~aside)
    return scores.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    rest = repeated_text.remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token ids, ready for training, and report what
    the files hold: where each document starts, its length and a checksum.
    ``vocabulary`` defaults to the byte-level one in the folder TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = token_files.write_token_files(docs, vocabulary or vocabulary_path("byte_bpe_50k.json"),
                                          new_work_dir(spark, "token-ids"), END_OF_TEXT)
    read = token_files.read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, byte_vocabulary: str | None = None,
                        piece_vocabulary: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in each document, to carry
    losses or labels from one to the other. The vocabularies default to the
    byte-level and the sentencepiece BPE ones in the folder TOKENIZER_DIR."""
    return token_alignment.align_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"), byte_vocabulary or vocabulary_path("byte_bpe_50k.json"),
        piece_vocabulary or vocabulary_path("piece_bpe_32k.model"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, and how tight the clusters are."""
    found, centers = centroids.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), CLUSTERS,
                                               CLUSTER_ROUNDS, EMBEDDING_WIDTH, EMBEDDING_SCALE)
    found = materialize(found)
    # One row for each cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    about = [(r["cluster"], r["cluster_inertia"], sum(x["cluster_inertia"] for x in sums),
              ",".join(map(str, centers[r["cluster"]]))) for r in sums]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
