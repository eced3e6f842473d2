"""Jobs that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from supplylake.functions.columns import aliased_exprs
from supplylake.llm.embedding_dedup import find_near_duplicate_vectors
from supplylake.llm.jaccard_join import cluster_near_duplicates
from supplylake.llm.line_dedup import remove_repeated_lines
from supplylake.llm.mixing import mix_sources, compute_source_targets, word_count
from supplylake.llm.neighbours import find_nearest_neighbours
from supplylake.llm.pieces import encode_pieces
from supplylake.llm.substring_dedup import remove_duplicate_substrings
from supplylake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from supplylake.llm.url_filter import UrlRule, classify_urls
from supplylake.operators.joins import join_null_safe, salted_join
from supplylake.operators.running import add_running_aggregates
from supplylake.scratch import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TEXT_HASH_EXPR = "xxhash64(text)"

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def run_substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated substrings of 50+ bytes and return each document's removal counts and remaining-text hash."""
    return remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to its host's reputation."""
    classified_df = classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """Return the number of words the production mix samples from each document, with its source's size and target.

    Sources are sorted by code point (nulls last) and assigned ``SOURCE_WEIGHTS`` round-robin. The total budget is
    ``MIX_SHARE`` times the corpus word count, and each source is capped at ``MAX_EPOCHS`` epochs. Rows are
    deduplicated on id, source and text.
    """
    return mix_with_digests(documents).drop("digest")


def mix_with_digests(documents: DataFrame) -> DataFrame:
    """Return the ``mix_documents`` rows plus the text ``digest``, which forms the document key with id and source."""
    word_counts_df = documents.select(
        "doc_id",
        "source",
        *aliased_exprs(digest=TEXT_HASH_EXPR, size=word_count("text")),
    )
    sizes_df = materialize(word_counts_df.distinct(), "sizes")
    sources_df = sizes_df.groupBy("source").agg(
        *aliased_exprs(source_size="sum(size)", corpus="0", sources="1L")
    )
    weights_df = add_running_aggregates(
        sources_df, ["corpus"], ["source IS NULL", "source"], ["sources"]
    ).selectExpr(
        "source",
        "source_size",
        f"array{SOURCE_WEIGHTS}[int((running_sources - 1) % {len(SOURCE_WEIGHTS)})] AS weight",
    )
    targets_df = materialize(
        compute_source_targets(
            materialize(weights_df, "weights"), MIX_SHARE, MAX_EPOCHS
        ),
        "targets",
    )
    document_key = ["doc_id", "source", "digest"]
    sampled_df = (
        mix_sources(sizes_df, targets_df, extra_key=["digest"])
        .groupBy(*document_key)
        .agg(*aliased_exprs(taken="sum(taken)"))
    )
    # Wrap the source in a struct to make the join key null-safe.
    per_document_df = join_null_safe(
        sizes_df, sampled_df, document_key, "left"
    ).selectExpr("*", "struct(source) AS origin")
    per_source_df = targets_df.selectExpr(
        "struct(source) AS origin", "source_size", "target"
    )
    return salted_join(
        per_document_df, per_source_df, ["origin"], spread_by="doc_id, digest", salts=64
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "digest",
    )


def run_source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute the production mix of all documents; see ``mix_documents``."""
    return mix_documents(read_table(spark, corpus_dir, "documents"))


def run_line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and return each document's text with its total and removed line counts."""
    cleaned_df = remove_repeated_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select("doc_id", "n_lines", "n_removed", "text")


def build_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out a fifth of the labels for evaluation."""
    return train_toxicity(documents, labels.filter(f"NOT {HOLDOUT_CONDITION}"))


def run_toxicity_scoring(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    documents = read_table(spark, corpus_dir, "documents")
    scored_df = score_toxicity(
        documents,
        build_toxicity_model(documents, read_table(spark, corpus_dir, "labels")),
    )
    return scored_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def run_near_duplicate_detection(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def run_neighbour_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production model path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE
    )


def run_subword_sampling(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as sampled subword ids and report whether they round-trip to the original text."""
    return encode_pieces(
        read_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
    )
