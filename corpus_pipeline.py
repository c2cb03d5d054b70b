"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of column names. Texts are never truncated, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

from quarterbook.llm.boilerplate import remove_boilerplate
from quarterbook.llm.decontamination import drop_contaminated, find_leaks
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.near_duplicates import drop_near_duplicates
from quarterbook.llm.packing import split_into_chunks, pack_chunks
from quarterbook.llm.quality_rules import drop_low_quality
from quarterbook.storage.workspace import output_folder

# Minimum percentage of shared five-word shingles for two documents to be near-duplicates.
NEAR_DUPLICATE_PERCENT = 80


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row, including duplicates, is evaluated only on its full text. Other columns are unchanged.
    """
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sites, and drop documents that contain only such lines.

    Copies of a page count as one site, so mirrored pages reach the next stage with their lines.
    ``n_chars``, if present, is recomputed for every modified text, regardless of length. Duplicate
    rows are each cleaned. Null texts, other rows and other columns pass through unchanged.
    """
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    is_changed = col("n_removed_lines") > 0
    cleaned = remove_boilerplate(wrapped, mirror_percent=NEAR_DUPLICATE_PERCENT)
    cleaned = cleaned.filter(~is_changed | col("text").rlike(r"\S"))
    updated_document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_document = updated_document.withField("n_chars", length)
    document = when(is_changed, updated_document).otherwise(col("document"))
    return cleaned.select(inline(array(document)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one row per duplicated id.

    Full texts are compared. Rows with no id or no words are retained with all their columns.
    """
    return drop_near_duplicates(docs, min_percent=NEAR_DUPLICATE_PERCENT)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null texts never match.

    Boilerplate removal has already stripped the inner lines of items that leaked to many sites, so
    this requires lower coverage but longer matches than for raw documents. Full texts are searched,
    duplicate rows are kept or dropped together, and other columns pass through unchanged.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_leaks(docs, benchmark, min_match=5, min_coverage=0.3)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ``ids`` and positions in the packed sequences.

    Null or empty text yields one token, and long text is split into as many chunks as needed.
    Duplicate rows are each packed, a hash breaks ties in length, and other columns are dropped.
    """
    return pack_chunks(split_into_chunks(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under the stage name and read back for the next stage.
    ``output_dir`` must not already contain these outputs; it defaults to a new shared directory.
    """
    folder = output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = (folder / name).path
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
