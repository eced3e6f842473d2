"""SentencePiece encoding with sampled segmentations for subword regularisation, and lossless decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.llm import arrays
from supplylake.llm.piece_lattice import PieceLattice

TEXT_BATCH_BYTES = 2 << 20


def encode_pieces(
    documents_df: DataFrame, model_path: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Tokenise (``doc_id``, ``text``) rows with a SentencePiece model, sampling one segmentation per row.

    Sampling is deterministic given the text, the id and ``seed``, so reruns, task retries and duplicate rows produce
    the same tokens; use a different seed for each epoch. A larger ``alpha`` favours the most likely segmentation.

    Text is not normalised: whitespace is preserved, strings such as ``</s>`` are treated as plain text, and
    out-of-vocabulary characters use byte fallback. Empty text yields an empty ``ids`` array and null text yields null.
    A null ``doc_id`` is treated like any other key, and other columns are ignored. The model is loaded on the driver.

    Returns:
        One row per input row: ``doc_id``, ``ids``, ``n_pieces`` and ``lossless`` (whether decoding the ids reproduces
        the input text).
    """
    lattice = PieceLattice.load(model_path)

    def encode_batches(batches):
        for batch in batches:
            for chunk in arrays.iter_slices_by_size(
                arrays.get_byte_lengths(batch["text"]), TEXT_BATCH_BYTES
            ):
                texts = batch["text"][chunk]
                ids = lattice.sample(texts, batch["seed"][chunk].to_numpy(), alpha)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": ids,
                        "n_pieces": ids.value_lengths().fill_null(0).cast(pa.int64()),
                        "lossless": pc.equal(lattice.decode(ids), texts).fill_null(
                            True
                        ),
                    }
                )

    seeded_df = documents_df.selectExpr(
        "doc_id", f"xxhash64({seed}L, doc_id) AS seed", "binary(string(text)) AS text"
    )
    id_type = seeded_df.schema["doc_id"].dataType.simpleString()
    return seeded_df.mapInArrow(
        encode_batches,
        f"doc_id {id_type}, ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing that column if it exists.

    A null ``ids`` array decodes to null. Control ids, null elements and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes become replacement characters.
    """
    lattice = PieceLattice.load(model_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token_counts = np.asarray(ids.value_lengths().fill_null(0))
        decoded = [
            lattice.decode(ids[chunk])
            for chunk in arrays.iter_slices_by_size(token_counts, TEXT_BATCH_BYTES)
        ]
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return encoded_df.withColumn(
        "text", F.make_valid_utf8(decode("ids").cast("string"))
    )
