"""Quality model training and source mix settings shared by the corpus queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import doc_id, read_quality_labels
from skytally.llm.quality_classifier import QualityModel, fit_quality_model

# Sources are weighted 3, 1, 2, and so on, in order. The budget is 150% of all words, with at most two copies per text.
SOURCE_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def is_held_out() -> Column:
    """Return true for the third of ids whose labels are held out for evaluation, and false for a null id."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model using documents labelled good in `data_dir` as positives, excluding the holdout set."""
    labels_df = read_quality_labels(docs.sparkSession, data_dir)
    return fit_quality_model(docs, labels_df.filter(F.col("good") & ~is_held_out()))
