"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. Every stage handles null or duplicate ids, nulls in
other columns, extra columns and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sluice.llm import byte_bpe
from sluice.llm.decontamination import drop_contaminated
from sluice.llm.frames import restore, set_aside
from sluice.llm.jaccard import drop_near_duplicates
from sluice.llm.quality import filter_by_quality
from sluice.llm.queries import load_multilingual_vocabulary, read_table
from sluice.llm.substrings import remove_repeated_substrings
from sluice.plans.scratch import passing_scratch, create_scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop null, short, repetitive or over-stripped texts."""
    return _recompute_n_chars(filter_by_quality(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per group of near or exact duplicates, and all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of duplicated passages of 35 or more words.

    Documents that lose all their words are dropped, including both copies of a duplicate row.
    Null, empty and shorter texts are kept.
    """
    deduped = remove_repeated_substrings(set_aside(docs, "text"), window=35)
    return _recompute_n_chars(
        restore(deduped.where("n_removed = 0 OR n_removed < n_words"), docs)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and a round-trip check.

    Null text is treated as empty and produces no token ids.
    """
    encoded = byte_bpe.encode(
        docs.select("doc_id", "text"), load_multilingual_vocabulary(), True
    )
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark)}/{name}"
        with passing_scratch():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
