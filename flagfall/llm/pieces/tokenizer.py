"""Shuffle-free encoding and decoding of DataFrames. The model is broadcast and compiled once per worker."""

import operator
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, make_valid_utf8
from pyspark.sql.types import StructType

from flagfall.llm.pieces.decoder import Decoder
from flagfall.llm.pieces.model import PieceModel
from flagfall.llm.pieces.transducer import Encoder
from flagfall.llm.workers import from_lists, chunk_slices, ship_package
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.sizes import MEBIBYTE

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * MEBIBYTE

# Amount of text per encoding batch. A word repeated within a batch is segmented only once.
ENCODE_BATCH_BYTES = 3 * MEBIBYTE


class Tokenizer:
    """A SentencePiece model for use on DataFrames. Its ids are those of the ``sentencepiece`` library.

    They can differ only between equally good paths of a unigram model, where the library's rounding decides.

    ``model_path`` is a file on the submitting machine, by default ``DEFAULT_MODEL`` in the folder ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        with open(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            model_bytes = file.read(MAX_MODEL_BYTES + 1)
        if len(model_bytes) > MAX_MODEL_BYTES:
            raise ValueError(f"{file.name} is too large to be a SentencePiece model")
        self.vocabulary_size = len(PieceModel.parse(model_bytes).pieces)
        ship_package(spark)
        self._content = spark.sparkContext.broadcast(model_bytes)

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Encode ``text``, returning the ``keep`` columns, ``token_ids``, ``n_tokens`` and ``lossless`` for each row.

        ``lossless`` is true if decoding reproduces the text. A null text gives null results, and an empty text gives no
        ids. Texts are never truncated, and control piece names in them are treated as ordinary text. Ties between
        paths go to the one with the longer last piece. Duplicate rows are preserved, output columns replace ``keep``
        columns with the same name, and empty input produces empty output.
        """
        broadcast_model = self._content
        text_col = unique_column_name(docs, "text")
        keep = [
            name for name in keep if name not in ("token_ids", "n_tokens", "lossless")
        ]

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder, decoder = _compile(broadcast_model.value)
            for sub_batch in (
                batch[chunk]
                for batch in batches
                for chunk in chunk_slices(batch[text_col], ENCODE_BATCH_BYTES)
            ):
                texts = sub_batch[text_col].fill_null("").to_pylist()
                ids = encoder.encode(texts)
                lossless = map(operator.eq, map(decoder.decode, from_lists(ids)), texts)
                yield _with_results(
                    sub_batch,
                    text_col,
                    {"token_ids": ids, "lossless": pa.array(lossless, pa.bool_())},
                )

        input_df = docs.select(*keep, make_valid_utf8("text").alias(text_col))
        encoded = input_df.mapInArrow(
            encode_batches,
            _output_schema(docs, keep, "token_ids array<int>, lossless boolean"),
        )
        return encoded.select(
            *keep,
            "token_ids",
            array_size("token_ids").cast("long").alias("n_tokens"),
            "lossless",
        )

    def decode(
        self, encoded: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Decode ``token_ids``, returning the ``keep`` columns and ``text`` for each row.

        A null array gives a null text, null ids are skipped, and an out-of-range id raises an error.
        """
        broadcast_model, keep = self._content, [
            name for name in keep if name not in ("text", "token_ids")
        ]

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _, decoder = _compile(broadcast_model.value)
            for batch in batches:
                texts = pa.array(
                    map(decoder.decode, from_lists(batch["token_ids"])), pa.string()
                )
                yield _with_results(batch, "token_ids", {"text": texts})

        input_df = encoded.select(*keep, array_compact("token_ids").alias("token_ids"))
        return input_df.mapInArrow(
            decode_batches, _output_schema(encoded, keep, "text string")
        )


@lru_cache(1)
def _compile(model_bytes: bytes) -> tuple[Encoder, Decoder]:
    model = PieceModel.parse(model_bytes)
    return Encoder(model), Decoder(model)


def _output_schema(df: DataFrame, keep: Sequence[str], result_ddl: str) -> StructType:
    return StructType([*df.select(*keep).schema, *StructType.fromDDL(result_ddl)])


def _with_results(
    batch: pa.RecordBatch, source_col: str, results: dict[str, pa.Array]
) -> pa.RecordBatch:
    """Replace ``source_col`` with the result columns derived from it, propagating its nulls."""
    masked_indices = pa.array(
        np.arange(len(batch)),
        mask=batch[source_col].is_null().to_numpy(zero_copy_only=False),
    )
    passthrough = {
        name: batch[name] for name in batch.schema.names if name != source_col
    }
    return pa.record_batch(
        passthrough
        | {name: values.take(masked_indices) for name, values in results.items()}
    )
