"""Five-stage pipeline from raw documents to a training mix. Each stage writes Parquet.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, including extra ones. Empty input produces empty output.
Texts are loaded whole: a stage needs at most about twenty times the longest text's size in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.llm import decontamination, line_dedup, simhash
from pathcast.llm.curriculum import build_curriculum
from pathcast.llm.queries import (
    read_table,
    assign_source_schedules,
    train_toxicity_model,
)
from pathcast.llm.texts import word_count
from pathcast.session import release_tables, stores_result


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.5. Null, empty and duplicate texts are kept."""
    return train_toxicity_model(spark, data_dir).drop_toxic(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared across documents from ``text`` and update ``n_chars`` on changed rows.

    All rows are kept, even if their text becomes empty. Null texts stay null, and duplicate rows
    count as separate documents.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    cleaned = line_dedup.drop_common_lines(packed)
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster. Texts without words form a cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that quote a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per sample in training order, with the columns from ``build_curriculum``.

    Texts without words are never sampled, and a null source is ordered last. Duplicate rows are
    sampled as separate documents. The added columns overwrite input columns of the same name, such
    as ``position``.
    """
    return build_curriculum(docs, assign_source_schedules(docs), word_count()).filter(
        "epoch IS NOT NULL"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder.

    A stage's temporary tables are released when it finishes, and its output when the next one does.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stores_result(stage)(spark, docs, sf_dir)
        release_tables(previous_docs)
    return docs
