"""Queries that run the corpus operators on a directory of Parquet tables with production config."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from truestars.llm import byte_pairs
from truestars.llm.batches import limit_arrow_batch_size
from truestars.llm.centroids import ClusteringConfig, cluster_vectors
from truestars.llm.embeddings import CosineSearch, group_similar_embeddings
from truestars.llm.html_text import main_text
from truestars.llm.language import fit_language_model
from truestars.llm.likelihood import score_documents
from truestars.llm.mixing import MixConfig, repeating_weights, add_mix_allocation
from truestars.llm.pieces import round_trip
from truestars.llm.quality import resample
from truestars.llm.simhash import find_near_duplicate_groups
from truestars.llm.vocabulary import Vocabulary
from truestars.sources.tables import read_table

MIX_RECIPE = MixConfig(repeating_weights([5, 2, 1]), budget=1.0, max_epochs=3)


def read_texts(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a table of long texts and limit the session's Arrow batch size for Python UDFs."""
    limit_arrow_batch_size(spark)
    return read_table(spark, sf_dir, name, spread=True)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    pages = read_texts(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each document into piece ids and flag whether they decode to the original text."""
    docs = read_texts(spark, sf_dir).withColumn(
        "coded", round_trip("text", Vocabulary.load())
    )
    return docs.select(
        "doc_id",
        col("coded.ids").alias("piece_ids"),
        size("coded.ids").cast("long").alias("n_pieces"),
        (col("coded.text") == coalesce("text", lit(""))).alias("round_trip"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest `doc_id` in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_texts(spark, sf_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_texts(spark, sf_dir).select(
        "doc_id", "text", "lang", _holdout_flag(4, 2)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return docs.withColumn("guess", model.identify(col("text"))).select(
        "doc_id",
        "held_out",
        col("guess.language").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's allocation and shard in a mix with source weights 5, 2, 1, 5, ..."""
    mixed = add_mix_allocation(read_texts(spark, sf_dir), MIX_RECIPE, "mix")
    return mixed.select("doc_id", "mix.*", "source")


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.98) and group representative."""
    return group_similar_embeddings(
        read_table(spark, sf_dir, "embeddings"), CosineSearch(threshold=0.98)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality set and its `kept` flag."""
    return resample(
        read_texts(spark, sf_dir), read_table(spark, sf_dir, "labels")
    ).verdicts()


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a fifth of the documents from training."""
    return score_documents(
        read_texts(spark, sf_dir), Vocabulary.load(), ~_holdout_flag(5, 1)
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenized = byte_pairs.round_trip("text", byte_pairs.BytePairModel.load())
    return (
        read_texts(spark, sf_dir)
        .select("doc_id", tokenized.alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            _list_digest("coded.ids", " ").alias("ids_sha256"),
            sha2("coded.text", 256).alias("decoded_sha256"),
        )
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid vector to one of eight clusters, with its distance and cluster inertia."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    result = cluster_vectors(
        embeddings, ClusteringConfig(clusters=8, dimensions=64, rounds=10, seed=3)
    )
    clusters = result.centroids.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(result.inertia).cast("long").alias("inertia"),
        _list_digest("centroid", ",").alias("centroid_sha256"),
    )
    joined = result.members.join(broadcast(clusters), "cluster")
    return joined.select(*result.members.columns, *clusters.drop("cluster").columns)


def _list_digest(column: str, separator: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), separator), 256)


def _holdout_flag(n_folds: int, holdout_fold: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(holdout_fold).alias("held_out")
