"""From raw documents to packed training sequences, with the operators of ``pricewright.llm``.

Each stage reads all that the one before it kept. All but the last return the columns they were
given: a null text stays null, and an empty table stays empty. Repeated rows pass the first two
stages alike and are one row after the third, as are all texts without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from pricewright.llm import decontamination, line_dedup, packing, simhash, toxicity
from pricewright.llm.queries import read_corpus_table, read_training_labels
from pricewright.runtime import new_temp_path
from pricewright.sources.files import save_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return toxicity.drop_toxic(docs, read_training_labels(spark, data_dir))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop long lines shared by five or more documents, and update ``n_chars`` in changed rows."""
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return line_dedup.drop_duplicate_lines(wrapped_df).select(inline(array(row)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop whole documents that contain benchmark text, since the answer often appears nearby."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is written as Parquet to ``output_dir/<stage name>`` and read back by the
    next stage. ``output_dir`` defaults to a new temporary directory on shared storage.
    """
    output_dir = output_dir or new_temp_path(spark, "corpus")
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = save_table(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df
