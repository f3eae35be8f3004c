"""Compresses vectors to one code per part, with codebooks fitted by k-means in whole numbers.

Each vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its codebook. While the codebooks are fitted, every part
keeps its few closest entries in order, a lower bound of its distance to each,
and one outer bound for all entries that aren't listed. When entries move, the
bounds give way by as much. Only parts whose bounds no longer rule out another
entry are measured again, in exact integer arithmetic, first against the listed
entries and then, if an unlisted one may be closer, against all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators.joins import bounded_broadcast
from wellspark.session import cut_lineage

#: Fixed-point steps in one unit of a component.
SCALE = 4096
#: Largest whole number of a component whose squared distances stay exact.
LARGEST = 1 << 26
#: Stored bounds give way by this share, which covers the rounding of short floats.
SLACK = 1e-6
#: One in this many parts may hold more rivals than are listed.
SPARE = 100

STATE = "vec_id long, label {label}, whole array<int>, near binary, bounds binary"


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """(vec_id, label, whole): the usable vectors of ``vectors`` in fixed-point numbers."""
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    fits = F.forall(x, lambda v: F.abs(v) < LARGEST / SCALE) & (F.size(x) % parts == 0)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    message = F.lit(f"components must stay below {LARGEST // SCALE} and be a multiple of {parts} in number")
    return vectors.filter(usable).select("vec_id", "label", F.when(fits, whole).otherwise(F.raise_error(message).cast("array<int>")).alias("whole"))


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x`` to the entries beside them."""
    apart = x[:, None, :] - entries
    return (apart * apart).sum(axis=-1)


def reassign(x: np.ndarray, entries: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> None:
    """Bring the lists ``near`` and their ``bounds`` up to date where they leave the closest entry open.

    The first bound is an upper one, of the distance to the closest entry; the
    others are lower ones, the last for all entries that aren't listed.
    """
    listed = near.shape[1]
    rows = np.flatnonzero(bounds[:, 0] >= bounds[:, 1:].min(axis=1))
    away = squared(x[rows], entries[near[rows]])
    order = np.lexsort((near[rows], away))  # equally far entries by their number
    away = np.sqrt(np.take_along_axis(away, order, 1))
    near[rows] = np.take_along_axis(near[rows], order, 1)
    bounds[rows, :listed] = away
    rows = rows[away[:, 0] >= bounds[rows, listed]]
    away = squared(x[rows], entries[None])
    order = np.argsort(away, axis=1, kind="stable")
    away = np.sqrt(np.take_along_axis(away, order, 1))
    near[rows] = order[:, :listed]
    bounds[rows, :listed] = away[:, :listed]
    bounds[rows, listed] = away[:, listed] if listed < len(entries) else np.inf


def unpack(batch: pd.DataFrame, parts: int, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's vectors (row, part, component), entry lists (row, part, place) and bounds."""
    x = np.stack(batch["whole"].to_numpy()).astype(np.int64).reshape(len(batch), parts, -1)
    near = np.frombuffer(b"".join(batch["near"]), np.uint8).reshape(len(batch), parts, listed)
    bounds = np.frombuffer(b"".join(batch["bounds"]), np.float32).reshape(len(batch), parts, listed + 1)
    return x, near.copy(), bounds.astype(np.float64)


def assign(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, listed: int, keep: int) -> DataFrame:
    """The next state: every part's ``keep`` closest entries of ``books`` after its entries ``moved`` by so much.

    Without ``moved`` the parts have no lists yet, and all are measured.
    """
    parts = len(books)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            if moved is None:
                x = np.stack(batch["whole"].to_numpy()).astype(np.int64).reshape(len(batch), parts, -1)
                near, bounds = np.zeros((len(batch), parts, keep), np.uint8), np.zeros((len(batch), parts, keep + 1))
            else:
                x, near, bounds = unpack(batch, parts, listed)
                for p in range(parts):
                    gone = moved[p][near[:, p]]
                    bounds[:, p, 0] += gone[:, 0]
                    bounds[:, p, 1:listed] -= gone[:, 1:]
                    bounds[:, p, listed] -= moved[p].max()
                # entries that leave the lists count as unlisted from here on
                bounds = np.concatenate([bounds[..., :keep], bounds[..., keep:].min(axis=-1, keepdims=True)], axis=-1)
                near = near[..., :keep].copy()
            for p in range(parts):
                reassign(x[:, p], books[p], near[:, p], bounds[:, p])
            bounds[..., 0] *= 1 + SLACK
            bounds[..., 1:] *= 1 - SLACK
            out = {"near": [row.tobytes() for row in near], "bounds": [row.tobytes() for row in bounds.astype(np.float32)]}
            yield batch[["vec_id", "label", "whole"]].assign(**out)

    return cut_lineage(state.mapInPandas(step, STATE.format(label=state.schema["label"].dataType.simpleString())), "codes")


def entry_sums(state: DataFrame, shape: tuple[int, int, int], listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per part and entry the sum and number of its vectors' parts, and how many parts have 0, 1, ... listed rivals.

    A rival is a listed entry whose lower bound lies within a tenth of the closest one's distance.
    """
    parts, entries, width = shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        rivals = np.zeros(listed, np.int64)
        for batch in batches:
            if len(batch):
                x, near, bounds = unpack(batch, parts, listed)
                for p in range(parts):
                    np.add.at(total[p], near[:, p, 0], np.pad(x[:, p], [(0, 0), (0, 1)], constant_values=1))
                rivals += np.bincount((bounds[..., 1:listed] <= 1.1 * bounds[..., :1]).sum(axis=-1).ravel(), minlength=listed)
        cells = np.concatenate([total.ravel(), rivals])
        yield pd.DataFrame({"cell": np.flatnonzero(cells), "n": cells[cells != 0]})

    cells = np.zeros(parts * entries * (width + 1) + listed, np.int64)
    for row in state.mapInPandas(add, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        cells[row["cell"]] = row["n"]
    total = cells[: len(cells) - listed].reshape(parts, entries, width + 1)
    return total[..., :-1], total[..., -1], cells[len(cells) - listed :]


def encode(state: DataFrame, books: np.ndarray, listed: int) -> DataFrame:
    """(vec_id, label, code, error) from the last assignment."""
    parts = len(books)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, near, _ = unpack(batch, parts, listed)
                chosen = near[:, :, 0]
                apart = x - books[np.arange(parts), chosen]
                yield batch[["vec_id", "label"]].assign(code=[row.tobytes().hex() for row in chosen], error=(apart * apart).sum(axis=(1, 2)))

    return state.mapInPandas(read, f"vec_id long, label {state.schema['label'].dataType.simpleString()}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """One row per usable vector of ``vectors`` (vec_id, embedding, label): its code and what the code loses.

    Returns vec_id, code (two hex digits a part), error (squared distance to the
    coded vector, in fixed-point numbers), label_error (the errors of all vectors
    with that label, nulls together) and codebooks_sha256, a digest of all entries.
    Codebooks start as the parts of the vectors with the smallest ids and are
    refined ``rounds`` times; equally close entries go by the lower number, and
    entries that no part uses stay.

    Rows without a vector, or with a null or non-finite component, are left out;
    repeated rows count each time. With fewer vectors than ``entries`` the
    codebooks are shorter, and an empty table gives no rows. Vectors of different
    lengths, of a length that ``parts`` doesn't divide or with components of
    16,384 and more are an error. Only sums per entry pass through the driver.
    """
    if entries > 256:
        raise ValueError("a code has one byte a part, so at most 256 entries")
    state = cut_lineage(whole_vectors(vectors, parts), "whole-vectors")
    first = [r["whole"] for r in state.orderBy("vec_id", "whole").select("whole").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2) if first else np.zeros((parts, 1, 1), np.int64)
    listed = keep = max(1, min(books.shape[1], entries // 4))
    moved = None
    for _ in range(rounds):
        state, listed = assign(state, books, moved, listed, keep), keep
        sums, used, rivals = entry_sums(state, books.shape, listed)
        after = np.where(used[..., None] > 0, sums // np.maximum(used, 1)[..., None], books)
        moved = np.sqrt(((after - books) ** 2).sum(axis=-1))
        books = after
        enough = 1 + int(np.searchsorted(np.cumsum(rivals), rivals.sum() * (1 - 1 / SPARE)))
        keep = min(listed, max(enough, entries // 8, 1))
    state = assign(state, books, moved, listed, keep)
    coded = encode(state, books, keep)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    losses = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(losses), F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
