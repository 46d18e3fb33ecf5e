"""Best-fit packing of documents into token sequences, improved by swaps.

Documents longer than a sequence are cut into full pieces and one shorter first piece.
The pieces are dealt at random into groups of bounded size, so every group has the mix
of lengths that makes packing easy, and the number of groups grows with the data. A
group starts from best-fit decreasing; then documents move or swap between underfull
sequences whenever that makes the fuller one fuller, which raises the sum of squared
fills, until no more sequences empty out.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from deedstream.llm.encoding import text_encoder
from deedstream.llm.storage import materialize

GROUP_PIECES = 40_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        by_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins


def _choices(items: list[int], lengths: list[int]) -> list[tuple[int, list[int]]]:
    """Each length that one or two of the items have together, and such items.

    Items of equal length are alike. A bin holds few different lengths, since their sum is
    bounded, so the pairs stay few however many items there are.
    """
    alike: dict[int, list[int]] = {}
    for i in items:
        alike.setdefault(lengths[i], []).append(i)
    found = [(size, own[:1]) for size, own in alike.items()]
    found += [(2 * size, own[:2]) for size, own in alike.items() if len(own) > 1]
    sizes = list(alike)
    return found + [(a + b, [alike[a][0], alike[b][0]]) for k, a in enumerate(sizes) for b in sizes[:k]]


def _exchange(donor: list[int], taker: list[int], room: int, lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """What to give and take back so that the taker gains most within its room.

    Tried are one document for none, one for one, two for one and one for two.
    """
    gives, backs = _choices(donor, lengths), sorted([*_choices(taker, lengths), (0, [])])
    sizes, best, found = [size for size, _ in backs], 0, None
    for size, give in gives:
        k = bisect_left(sizes, size - room)  # the smallest return that makes it fit
        while k < len(backs) and len(give) == len(backs[k][1]) == 2:
            k += 1
        if k < len(backs) and best < size - sizes[k] <= room:
            best, found = size - sizes[k], (give, backs[k][1])
    return found


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange documents between underfull bins until a pass over them empties none."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    emptied = True
    while emptied:
        emptied = False
        open_bins = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=fill.__getitem__)
        # Enough free space for the emptiest bin must exist in the others.
        while len(open_bins) > 1 and fill[open_bins[0]] <= sum(capacity - fill[b] for b in open_bins[1:]):
            donor = open_bins.pop(0)
            for taker in reversed(open_bins):
                while fill[donor] and fill[donor] <= fill[taker] < capacity:
                    found = _exchange(bins[donor], bins[taker], capacity - fill[taker], lengths)
                    if not found:
                        break
                    give, back = found
                    gain = sum(lengths[i] for i in give) - sum(lengths[i] for i in back)
                    bins[donor] = [i for i in bins[donor] if i not in give] + back
                    bins[taker] = [i for i in bins[taker] if i not in back] + give
                    fill[donor] -= gain
                    fill[taker] += gain
                if not fill[donor]:
                    emptied = True
                    break
    return [b for b in bins if b]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's token ids, with ``end_id`` after them, cut to at most ``capacity``.

    Returns ``PIECE_SCHEMA``. Null texts are empty and hold the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                tokens = len(ids) // 4
                edges = [0, *range(tokens % capacity or capacity, tokens + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` as the search finds.

    Returns a row per piece: ``PIECE_SCHEMA`` with ``sequence_id`` and ``offset``, its
    place there. Sequences have no gaps from offset 0 on. Repeated rows and ids are
    packed each; an empty table gives no rows.
    """
    pieces = materialize(document_pieces(docs, tokenizer, end_id, capacity), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        lengths = rows["length"].to_pylist()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 32
        for number, items in enumerate(bins):
            place = 0
            for i in items:
                sequence[i], offset[i] = first + number, place
                place += lengths[i]
        rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from rows.to_batches(max_chunksize=10_000)

    return pieces.repartition(groups).mapInArrow(pack, PIECE_SCHEMA + ", sequence_id bigint, offset bigint")
