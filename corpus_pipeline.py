"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized training corpus.

Each stage consumes the full output of the previous one, and all but the last preserve their input
schema, including extra columns. In every stage, null text is treated as empty, all other columns
are nullable, text is never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import bpe
from skytally.llm.documents import read_documents
from skytally.llm.exact_dedup import drop_exact_duplicates
from skytally.llm.jaccard_join import drop_near_duplicates
from skytally.llm.mixing import mix
from skytally.llm.quality_classifier import drop_low_quality
from skytally.llm.recipe import SOURCE_MIX, train_quality_model
from skytally.llm.vocabulary import Vocabulary
from skytally.session import build_session
from skytally.sources.outputs import publish, write_and_read_back
from skytally.sources.shared import keep_as_table, scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`; keep all rows if unlabeled."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that each source meets its target. Upsampled rows keep their id."""
    return mix(docs, **SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and the token count `n_tokens`, preserving duplicate rows."""
    encoded_df = bpe.encode(docs, Vocabulary.load())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, materializing each stage's output in shared storage."""
    with _run_stages(spark, sf_dir) as tokens_df:
        return keep_as_table(tokens_df)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its result as the table `tokens`."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder on shared storage to publish in"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with _run_stages(spark, args.data) as tokens_df:
        publish(spark, args.output, {"tokens": tokens_df})


@contextmanager
def _run_stages(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    """Yield the final stage's output. Intermediate tables are deleted when the context exits."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_folder(spark) as scratch_dir:
        for name, stage in intermediate_stages:
            docs = write_and_read_back(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
            )
        yield final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
