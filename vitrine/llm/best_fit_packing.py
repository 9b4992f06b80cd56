"""Documents packed into training sequences of a fixed number of tokens, by best fit in several dimensions.

A sequence has room for so many tokens, so many documents, and so much attention
cost (the sum of its pieces' squared lengths, as documents don't attend to each
other). Pieces are placed from the longest to the shortest, each into a sequence
that has room for it in every respect: the one whose weighted room left over is
least (``rule="norm"``), or whose room points most in the direction of what the
piece needs (``rule="dot"``). Only documents longer than a sequence are cut.

Pieces are dealt into groups at random, of about ``together`` pieces each, which
tasks pack independently. The sequences with most room in each group are then
opened again and packed with those of other groups, until one group is left, so
cutting the work up costs hardly any sequence.

A null text is an empty document, which still has its end token. Repeated rows
are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import slices
from vitrine.llm.token_records import word_tokenizer
from vitrine.session import materialize

#: How much room for tokens, documents and attention counts when a sequence is chosen.
WEIGHTS = (1.0, 0.001, 0.001)
#: One in so many sequences of a group, those with most room, is packed again with those of other groups.
REOPENED = 16


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids): the tokens of each document and ``end_id``, cut after every ``size``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            tokenizer, pieces = word_tokenizer(tokenizer_file), []
            for row, data in enumerate(tokenizer.encode(batch.column(1)).to_pylist()):
                ids = np.append(np.frombuffer(data, tokenizer.dtype), end_id).astype("<u4")
                pieces += [(row, number, start, min(size, len(ids) - start), ids[start:start + size].tobytes())
                           for number, start in enumerate(range(0, len(ids), size))]
            row, number, start, length, data = zip(*pieces)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, and the room left in each sequence as (tokens, documents, attention)."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.tile(capacity[:, None], len(lengths)).astype(np.float64)
    weights = np.array(WEIGHTS) / capacity.astype(np.float64) ** 2
    used, order = 0, np.argsort(-lengths, kind="stable")
    for alike in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[alike[0]]) if len(alike) else 0
        need = np.array([[length], [1], [length ** 2]], np.float64)

        def score(left: np.ndarray, need: np.ndarray = need) -> np.ndarray:
            found = weights @ (left - need) ** 2 if rule == "norm" else -(weights * need[:, 0]) @ left
            return np.where((left < need).any(axis=0), np.inf, found)

        scores = np.full(used + len(alike), np.inf)
        scores[:used] = score(room[:, :used])
        for piece in alike.tolist():
            chosen = int(scores.argmin())
            if scores[chosen] == np.inf:
                chosen, used = used, used + 1
            sequence[piece], offset[piece] = chosen, capacity[0] - room[0, chosen]
            room[:, chosen] -= need[:, 0]
            scores[chosen] = score(room[:, chosen:chosen + 1])[0]
    return sequence, offset, room[:, :used]


def _packer(capacity: np.ndarray, rule: str, level: int, last: bool):
    """Packs one group of pieces; ``reopened`` marks those to pack again, none in the ``last`` level."""
    def pack(group: pa.Table) -> pa.Table:
        sequence, offset, room = best_fit(group["length"].to_numpy(), capacity, rule)
        reopened = np.zeros(room.shape[1], bool)
        if not last:
            reopened[np.argsort(-room[0], kind="stable")[:room.shape[1] // REOPENED]] = True
        first = (level << 56) + (group["packing_group"][0].as_py() << 24)
        return (group.drop_columns("packing_group").append_column("sequence_id", pa.array(first + sequence))
                .append_column("offset", pa.array(offset)).append_column("reopened", pa.array(reopened[sequence])))

    return pack


def pack_best_fit(pieces: DataFrame, size: int = 2048, max_documents: int | None = None, max_attention: int | None = None,
                  rule: str = "norm", together: int = 20_000) -> DataFrame:
    """The pieces, with the ``sequence_id`` each is packed into and its ``offset`` there.

    ``pieces`` has a column ``length`` of 1 to ``size`` tokens; other columns are
    kept, but for those of the names that are added. Without ``max_documents``
    and ``max_attention`` only the tokens limit a sequence. A piece that breaks a
    limit by itself gets a sequence of its own.
    """
    capacity = np.array([size, max_documents or size, max_attention or size ** 2])
    waiting = materialize(pieces.drop("sequence_id", "offset", "reopened", "packing_group"), "pieces")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in waiting.dtypes)
    packed = []
    for level in count():
        groups = -(-waiting.count() // together) or 1
        dealt = waiting.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        done = materialize(dealt.groupBy("packing_group").applyInArrow(
            _packer(capacity, rule, level, groups == 1), f"{schema}, sequence_id long, offset long, reopened boolean"), "packed")
        packed.append(done.where("NOT reopened").drop("reopened"))
        if groups == 1:
            return reduce(DataFrame.unionByName, packed)
        waiting = done.where("reopened").drop("sequence_id", "offset", "reopened")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, starts): the packed token ids of each sequence, and where its pieces start in it."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence has tokens
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts.ids, X'', (all, ids) -> concat(all, ids))").alias("ids"),
                    F.col("parts.offset").alias("starts")))
