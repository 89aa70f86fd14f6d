"""From raw documents to packed training sequences.

``run`` applies the stages one after another.  Each gets what its predecessor
kept, read back from a Parquet table on the shared folder, so a lost executor
costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import language, packing, personal_data, simhash, toxicity
from pagewise.session import materialize
from pagewise.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Rows as one column beside the text, so that added columns cannot clash with their names."""
    return docs.select(F.struct("*").alias("row"), "text")


def identify_language(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: tuple[str, ...] | None = None
) -> DataFrame:
    """Keep documents whose predicted language is one of ``languages`` (default: any), and fill in a missing ``lang``.

    Null texts and texts without a letter have no language and go.  Where no
    document has a language to learn from, nothing can be predicted: texts with a
    letter stay as they are.
    """
    model = language.trained_on_documents(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(_whole_rows(docs), model, ["row"])
    wanted = F.col("lang_pred").isin(*(languages or model.languages))
    filled = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return found.where(wanted).select(filled.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, by the labels of the corpus.

    All documents stay if there is nothing to learn from: no labels for them,
    too few, or only labels of one kind.
    """
    weights = toxicity.trained_on_labels(docs, read_table(spark, data_dir, "labels"))
    # Telling texts apart takes weights that speak for toxicity and weights that speak against it.
    if not (weights[1].min(initial=0) < 0 < weights[1].max(initial=0)):
        return docs
    scored = toxicity.score_toxicity(_whole_rows(docs), weights, ["row"])
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or without an id if none has any."""
    # Ids may repeat or be missing, so rows are told apart by a number, stored so that every read finds the same.
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "number")
    found = simhash.near_duplicates(rows.select(key.alias("key"), F.col("row.text").alias("text")), "key")
    copies = found.where("key.number != component_id.number").select("key.number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters of the new texts anew if they are counted.

    Every row stays, repeated ones too; null texts stay null.
    """
    masked = personal_data.mask_texts(docs, personal_data.trained_on_documents(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of bounded length.

    Null and empty texts are packed as their end-of-document id alone, and repeated rows once each.
    """
    spec = packing.read_spec(None, packing.TOKENIZER_FILE)
    return packing.pack_pieces(packing.cut_documents(docs, spec, ["doc_id"]))


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents that every stage kept."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
