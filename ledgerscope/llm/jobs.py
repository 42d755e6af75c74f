"""Jobs over a folder of text and embedding tables: one function of (spark, folder) per job."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import table_path
from .bpe import encode_documents
from .clustering import assign, cluster_totals, fit_centroids
from .graph_search import build_index, nearest
from .language_id import fit_language_model, language_of
from .licence_scan import licences_in
from .lm_scoring import score_fluency
from .sharding import shuffle_into_shards
from .simhash_dedup import near_duplicate_groups
from .source_mixing import apply_mix, document_sizes, fit_mix
from .topk_search import exact_top_k
from .toxicity import fit_toxicity_model, toxicity_of
from .vectors import fixed_point
from .warc import page_of, page_records, payload_digest, read_archives, write_archives
from .whitening import fit_whitening, whiten

TOXIC_FROM = 0.3
NEIGHBOURS = 5
SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
COMPONENTS = 16
CLUSTERS = 8
CLUSTER_ROUNDS = 10
VECTOR_LENGTH = 64


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _id_remainder(divisor: int) -> Column:
    """A fixed split of the documents into folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from two of three folds; the third is held out."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _id_remainder(3) == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three of four folds."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _id_remainder(4) == 2
    labels = _read(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity_model(docs.join(labels, "doc_id"))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score",
                        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.clauses")


def _query_vectors() -> Column:
    return F.col("vec_id") % 50 == 0


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product (in steps of 1/256) for every fiftieth embedding."""
    found = exact_top_k(_read(spark, folder, "embeddings"), _query_vectors(), NEIGHBOURS, scale=256.0)
    return found.withColumnRenamed("candidate_id", "vec_id")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine found in the graph index for every fiftieth embedding."""
    vectors = _read(spark, folder, "embeddings")
    found = nearest(build_index(vectors, NEIGHBOURS + 1), vectors.where(_query_vectors()), NEIGHBOURS)
    return found.withColumnRenamed("candidate_id", "vec_id")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts, and list what was written where."""
    written = shuffle_into_shards(_read(spark, folder, "documents"), new_work_dir(spark, "shards"), SHARDS)
    text = F.col("document.text")
    return written.select("document.doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, sources weighing 5, 2 and 1 in turn."""
    sizes = document_sizes(_read(spark, folder, "documents"))
    return apply_mix(sizes, fit_mix(sizes)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its token ids and of the text decoded from them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = encode_documents(_read(spark, folder, "documents"), tokenizer_file)
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of those it links to by at most 2 bits."""
    groups = near_duplicate_groups(_read(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log-score of every document's words under a trigram model of the whole collection."""
    return score_fluency(_read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document, with how well and where they match."""
    return _read(spark, folder, "documents").select("doc_id", licences_in(F.col("text")).alias("licences"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of every embedding, uncorrelated and of variance 1, one row for each.

    ``identity_error`` tells how far their covariance is from that over the different vectors.
    """
    steps = fixed_point(F.col("embedding"), scale=64.0)
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.transform(steps, lambda x: x + 1_000_000).alias("x"))
    model = fit_whitening(vectors, COMPONENTS)
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*(F.lit(e).cast("double") for e in model.explained))
    rows = whiten(vectors, model).select(F.col("id").alias("vec_id"), "deviation",
                                         F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(model.identity_error).cast("double").alias("identity_error")).select(*columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, each payload once, and list what the archives hold for each page.

    Length and digest of a response are taken from the payload read back, those of a revisit from its header.
    """
    archives = new_work_dir(spark, "archives")
    write_archives(page_records(_read(spark, folder, "pages")), archives)
    columns = ["record_type", "record_id", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kept = F.col("payload").isNotNull()
    return read_archives(spark, archives, columns).select(
        page_of(F.col("record_id")).alias("page_id"),
        F.when(kept, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(kept, payload_digest(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page_of(F.col("refers_to")).alias("refers_to"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after ten rounds of k-means with 8 centroids, and how tight each is."""
    vectors = _read(spark, folder, "embeddings").select(
        "vec_id", fixed_point(F.col("embedding"), 1024.0, VECTOR_LENGTH).alias("x")).where("x is not null")
    draw = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    start = [r["x"] for r in vectors.orderBy(draw.asc_nulls_last(), "x").limit(CLUSTERS).collect()]
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    centroids = fit_centroids(vectors, np.array(start, np.int64), CLUSTER_ROUNDS)
    inertia = {number: int(sums[1]) for number, sums in cluster_totals(vectors, centroids).items()}
    clusters = F.array(*(F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"),
                                  F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()).alias("sha256"))
                         for i, c in enumerate(centroids.tolist())))
    own = F.get(clusters, F.col("cluster"))
    return assign(vectors, centroids).select(
        F.col("id").alias("vec_id"), "cluster", "distance", own["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), own["sha256"].alias("centroid_sha256"))
