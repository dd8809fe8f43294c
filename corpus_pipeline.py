"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage consumes the full output of the previous one, and the filters pass their input columns through
unchanged, regardless of name. Null and empty texts pass the toxicity filter and are dropped by the
language filter. Duplicate rows are dropped by the near-duplicate filter. A null id, language or source
does not cause a document to be dropped, and empty input yields empty output. No stage truncates long
texts. Ties between duplicates are broken by smallest id, and ties between languages alphabetically.
"""

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.decontamination import drop_contaminated
from wattledger.llm.language import drop_unidentified, train_language_identifier
from wattledger.llm.near_duplicates import drop_near_duplicates
from wattledger.llm.packing import pack_documents
from wattledger.llm.queries import read_corpus_table
from wattledger.llm.toxicity import drop_toxic, train_toxicity_model
from wattledger.session import new_scratch_dir, repartition_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in the corpus."""
    return drop_unidentified(docs, train_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents connected by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token ids into segments packed into 2048-token windows, each preserving the source mixture."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, repartition_if_small(docs), sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
