"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are written to shared storage as
Parquet and read back, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from riskmill.llm.jobs import PACKING_END_ID
from riskmill.llm.language import LanguageModel, drop_unidentified
from riskmill.llm.packing import pack_documents, explode_segments
from riskmill.llm.quality import drop_low_quality
from riskmill.llm.simhash import drop_near_duplicates
from riskmill.llm.tables import read_documents
from riskmill.runtime import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the document labels and keep confidently identified documents.

    Texts that are null or contain no letters are dropped. A null or incorrect ``lang`` does not
    cause a row to be dropped. Duplicate rows and extra columns are preserved.
    """
    return drop_unidentified(docs, LanguageModel.fit(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or outliers within their language and source.

    Null and empty texts count as short. A null language or source forms its own group, duplicate
    rows are kept or dropped together, and extra columns are preserved.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2).

    Texts without words form one cluster, duplicate rows are reduced to one, a null ``doc_id`` sorts
    last, and extra columns are preserved.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids.

    Every row is packed. A null or empty text yields only the end token. Extra columns are ignored.
    """
    return explode_segments(pack_documents(docs, PACKING_END_ID))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no segments."""
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
