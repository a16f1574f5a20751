"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage consumes the full output of the previous stage. All stages except the last preserve their
input columns, including extra ones. Nulls and duplicate rows are allowed, and empty input produces
empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from truestars.llm import quality
from truestars.llm.batches import limit_arrow_batch_size
from truestars.llm.language import TrainingConfig, fit_language_model
from truestars.llm.mixing import mixed_documents
from truestars.llm.pieces import round_trip
from truestars.llm.queries import MIX_RECIPE, read_texts
from truestars.llm.simhash import drop_near_duplicates
from truestars.llm.vocabulary import Vocabulary
from truestars.session import build_session
from truestars.sources import files
from truestars.sources.dumps import fingerprint_files
from truestars.sources.tables import read_table, write_table
from truestars.sources.workspace import unique_shared_path, temporary_stages

SAMPLING_PARAMS = {"seed": 0, "max_labels": quality.MAX_LABELS}
LANGUAGE_TRAINING = TrainingConfig()
NEAR_DUPLICATE_PARAMS = {"shingle_words": 4, "max_distance": 4}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by similarity to the high-quality ones in `labels`, dropping blank texts."""
    limit_arrow_batch_size(spark)
    return quality.resample(
        docs, read_table(spark, sf_dir, "labels"), **SAMPLING_PARAMS
    ).kept(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents, labelled or not, that are confidently identified as a corpus language.

    Texts with no letters are dropped. If no document has a language label, all others are kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_model(docs, LANGUAGE_TRAINING)
    return docs.filter(~model.identify(col("text"))["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per exact or near-duplicate group, collapsing identical rows."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, according to the weight of its source.

    Null is treated as a regular source, and texts with no words are excluded. The output
    partitions, and therefore the files written from them, are the shards of the mix in order.
    """
    return mixed_documents(docs, MIX_RECIPE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as piece ids and flag whether it round-trips. Null text yields no ids."""
    limit_arrow_batch_size(spark)
    round_trip_col = round_trip("text", Vocabulary.load()).alias("coded")
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).select(
        "doc_id",
        "lang",
        "source",
        col("coded.ids").alias("piece_ids"),
        size("coded.ids").cast("long").alias("n_pieces"),
        (col("coded.text") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def get_stage_settings() -> dict[str, object]:
    """Return the settings that each stage's output depends on, in addition to its input."""
    return {
        "quality": (SAMPLING_PARAMS, quality.BUCKET_BITS),
        "language": LANGUAGE_TRAINING,
        "near_duplicates": NEAR_DUPLICATE_PARAMS,
        "mix": MIX_RECIPE,
        "pieces": Vocabulary.load(),
    }


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the final stage.

    Each stage is written as Parquet under `output` (by default, a new subdirectory of the shared
    directory) and read back, after which its temporary tables are deleted. Reusing the `output` of
    an earlier run resumes after its completed stages. Changing an input file, setting or
    tokenizer model reruns the first stage that depends on it and all downstream stages.
    """
    output = output or unique_shared_path(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    settings = get_stage_settings()
    fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    for name, stage in STAGES:
        path = f"{output}/{name}"
        fingerprint = hashlib.sha256(
            f"{fingerprint} {name} {settings.get(name)}".encode()
        ).hexdigest()
        # The marker is written last: it signals a complete table and records its input fingerprint.
        marker_path = f"{path}/_ORIGIN_{fingerprint}"
        if files.is_file(spark, marker_path):
            docs = spark.read.parquet(path)
            continue
        with temporary_stages(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
        files.touch(spark, marker_path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    args = parser.parse_args(argv)
    spark = build_session("truestars-corpus")
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
