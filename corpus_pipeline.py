"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and all but the last preserve the
columns of ``docs``. ``run`` materializes each stage's output as Parquet in the shared directory for the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylake.llm import jobs
from supplylake.llm.jaccard_join import cluster_near_duplicates
from supplylake.llm.line_dedup import remove_repeated_lines
from supplylake.llm.pieces import encode_pieces
from supplylake.llm.rows import pack_rows, unpack_rows
from supplylake.llm.toxicity import score_toxicity
from supplylake.scratch import materialize

# Rows with a null id get a surrogate id from the text hash. It starts at 2**62 so deduplication prefers real ids.
DOC_ID_OR_SURROGATE = (
    f"coalesce(bigint(doc_id), {2**62}L + shiftrightunsigned(xxhash64(text), 2))"
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it flags. Without labels, none are dropped."""
    model = jobs.build_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return unpack_rows(
        score_toxicity(pack_rows(docs, text="text"), model).filter("predicted = 0")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, drop documents left blank as a result, and update ``n_chars`` if present.

    Documents whose text was already null or empty are kept.
    """
    cleaned = remove_repeated_lines(pack_rows(docs, doc_id="doc_id", text="text"))
    remaining = cleaned.filter(r"n_removed = 0 OR text RLIKE r'\S'")
    n_chars_update = (
        {"n_chars": "if(n_removed = 0, original.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return unpack_rows(remaining, text="text", **n_chars_update)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows sharing an id are deduplicated to one. Rows with a null id are keyed by text and rank last in their cluster.
    Texts with no words are never treated as near duplicates.
    """
    clusters = cluster_near_duplicates(
        docs.selectExpr(f"{DOC_ID_OR_SURROGATE} AS doc_id", "text")
    )
    retained = pack_rows(docs, doc_id=DOC_ID_OR_SURROGATE).join(
        clusters.filter("kept"), "doc_id", "left_semi"
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY xxhash64(original.text))"
    )
    return unpack_rows(retained.withColumn("place", row_number).filter("place = 1"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, emitting each zero, one or two times. Texts with no words are dropped.

    Documents are never split: one that crosses its source's target is included if at least half of it is sampled.
    Rows with the same id, source and text count as one document.
    """
    sampled = jobs.mix_with_digests(docs).filter("size > 0 AND taken * 2 >= size")
    repeat_counts = sampled.selectExpr(
        "struct(doc_id, source, digest) AS document",
        "int(round(taken / size)) AS passes",
    )
    keyed = pack_rows(
        docs, document=f"struct(doc_id, source, {jobs.TEXT_HASH_EXPR} AS digest)"
    )
    joined = keyed.dropDuplicates(["document"]).join(repeat_counts, "document")
    return unpack_rows(joined.selectExpr("original", "explode(sequence(1, passes))"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled SentencePiece ids and decode them as a round-trip check."""
    return encode_pieces(docs, jobs.resolve_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
