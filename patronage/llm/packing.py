"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Spark builds a histogram of chunk lengths, and `patterns` plans the sequences from that histogram alone. Each chunk
is then ranked among chunks of the same length, and its rank determines its slot in the plan. This packs the corpus
globally while each task processes only part of it.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.sql import quote_identifier
from patronage.llm.arrays import batch_texts
from patronage.llm.patterns import Pattern, plan_sequences
from patronage.llm.salting import shuffled_prefix_sums
from patronage.llm.token_ids import TokenEncoder
from patronage.operators.frames import create_local_dataframe
from patronage.scratch import materialize_as_parquet

TEXT_BYTES_PER_BATCH = 2 << 20
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and `ids` (little-endian
    uint32). Null or empty text yields one chunk containing `end_id`. Each row is chunked independently, including
    duplicates and null ids.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenEncoder(tokenizer_json)
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in batch_texts(batch["text"], TEXT_BYTES_PER_BATCH):
                rows = []
                for text, doc_id in zip(texts, doc_ids):
                    token_ids = np.append(encode(text), end_id).astype("<u4")
                    chunk_ends = range(
                        len(token_ids) % capacity or capacity,
                        len(token_ids) + 1,
                        capacity,
                    )
                    for chunk_index, (start, end) in enumerate(
                        zip([0, *chunk_ends], chunk_ends)
                    ):
                        rows.append(
                            (
                                doc_id,
                                chunk_index,
                                start,
                                end - start,
                                token_ids[start:end].tobytes(),
                            )
                        )
                yield pa.record_batch(list(zip(*rows)), schema)

    return docs.select("doc_id", "text").mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, using as few sequences as the planner can find.

    Only `length` is required, and it must be between 1 and `capacity`. Input columns are preserved, except that
    `sequence_id` and `offset` are overwritten. Sequences are numbered from 0 and have no gaps. Chunks of equal length
    are ordered by row hash, so results are deterministic. Duplicate rows each get a slot. Empty input returns no rows.
    """
    chunks = materialize_as_parquet(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )
    # Safe to broadcast: the number of patterns is bounded by the capacity, regardless of corpus size.
    slots = F.broadcast(
        create_local_dataframe(
            chunks.sparkSession, _iter_slots(plan_sequences(histogram)), SLOT_SCHEMA
        )
    )

    rows = chunks.select("length", F.struct("*").alias("row"), F.lit(1).alias("one"))
    hashable_cols = [
        f"row.{quote_identifier(name)}"
        for name, data_type in chunks.dtypes
        if "map<" not in data_type
    ]
    ranked = shuffled_prefix_sums(rows, "length", "one", hashable_cols)
    assigned = ranked.join(slots, "length").where(
        F.col("before").between(F.col("first_rank"), F.col("end_rank") - 1)
    )
    relative_rank = F.col("before") - F.col("first_rank")
    return assigned.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("each"))
        ).alias("sequence_id"),
        (F.col("first_offset") + relative_rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `lengths` for chunk boundaries."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, chunk_ids: F.concat(acc, chunk_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a `SLOT_SCHEMA` row for each length in each pattern, with the range of chunk ranks assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
