"""Near-duplicate embeddings by randomised-rotation binary codes.

A unit vector is turned by fixed random rotations, and the signs of the result are its code. With
the stored factor <code, vector>, the product of a code with another turned vector gives an
unbiased estimate of the inner product, whose error is bounded with high confidence. Vectors meet
where a 16-bit stretch of their codes is equal; the estimate and its bound decide which of these
pairs are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.graph import connected_components
from innkeep.session import checkpoint_root

# A pair of cosine 0.93 agrees in a stretch with probability 0.11, and misses all 64 with 0.0006;
# closer pairs miss far less often.
TABLES, BITS = 64, 16
SURE = 5.0  # width of the error bound; a pair leaves it with a probability under one in a million
BLOCK = 2048  # most members of a stretch compared at a time
CELL = 20_000  # rows that a group of stretches aims at


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """Random rotations below each other, enough for every code bit, scaled to keep lengths."""
    rng, count = np.random.default_rng(seed), -(-TABLES * BITS // dimensions)
    turned = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(count)]
    return np.vstack(turned) / np.sqrt(count)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed code and correction factor of each unit vector."""
    turned = vectors @ turn.T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of the coded vectors with ``vectors``, and each code's bound."""
    bits = len(turn)
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    products = signs @ (vectors @ turn.T).T.astype(np.float32) / np.sqrt(bits) / factors[:, None]
    return products, SURE * np.sqrt(np.maximum(0, 1 - factors**2)) / factors / np.sqrt(bits - 1)


def near_duplicates(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``, within equal labels.

    Needs vec_id, embedding and label; other columns are ignored. Returns for each row vec_id,
    n_links (how many other vectors it links with directly), component_id (the smallest vec_id
    reachable by links) and kept (whether that is the vector itself). A vector that is null, empty,
    zero, or holds null or non-finite components links with nothing, nor does one without a label
    or with another number of dimensions. Equal vectors are compared once and counted as often as
    they occur. An empty table gives an empty result.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    distinct = (
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("dimensions", F.size("embedding")).checkpoint()
    )
    found = _compared(distinct, least).checkpoint()
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select("id", "root"))
    named = distinct.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _compared(distinct: DataFrame, least: float) -> DataFrame:
    """(id, n, root): vectors that ``id`` was found to link with, and a member it hangs together
    with. What is returned for a stretch grows with its members, not with their pairs."""
    coded = distinct.mapInArrow(_codes, "id bigint, copies bigint, label string, vector binary, code binary, factor double").checkpoint()
    stretches = coded.select("id", "label", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.substring("code", t * (BITS // 8) + 1, F.lit(BITS // 8))
    )).alias("table", "key"))
    shared = ["label", "table", "key"]
    # Long stretches are cut into blocks, and every two blocks meet.
    crowds = stretches.groupBy(*shared).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = stretches.join(crowds, shared).withColumn("blocks", blocks).withColumn("own", own).select(
        "id", "table", "own", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.xxhash64("label", "table", "key", F.least("own", other), F.greatest("own", other)),
        )).alias("meeting")
    ).checkpoint()
    cells = 1 + met.count() // CELL
    return met.join(coded, "id").groupBy(F.pmod("meeting", F.lit(cells)).alias("cell")).applyInArrow(
        lambda part: _links(part, least), "id bigint, n bigint, root bigint"
    )


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            vector = np.array(row["embedding"])
            vector /= np.abs(vector).max()
            row["vector"] = vector / np.linalg.norm(vector)
        for size in {row["dimensions"] for row in rows}:
            own = [row for row in rows if row["dimensions"] == size]
            if size not in turns:
                turns[size] = rotation(size)
            codes, factors = encode(np.array([row["vector"] for row in own]), turns[size])
            columns = {
                "id": [row["id"] for row in own], "copies": [row["copies"] for row in own],
                "label": [f"{row['label']}/{size}" for row in own], "vector": [row["vector"].tobytes() for row in own],
                "code": [code.tobytes() for code in codes], "factor": factors.tolist(),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _links(part: pa.Table, least: float) -> pa.Table:
    meeting = part["meeting"].to_numpy()
    order = np.argsort(meeting, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(meeting[order]) != 0])
    ids, copies, own, table = (part[c].to_numpy() for c in ("id", "copies", "own", "table"))
    factor, vector, code = part["factor"].to_numpy(), part["vector"].to_pylist(), part["code"].to_pylist()
    turns: dict[int, np.ndarray] = {}
    out: list[tuple[np.ndarray, ...]] = []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        at = order[start:end]
        if len(at) < 2:
            continue
        vectors = np.array([np.frombuffer(vector[i]) for i in at])
        codes = np.array([np.frombuffer(code[i], np.uint8) for i in at])
        turn = turns.setdefault(vectors.shape[1], None)
        if turn is None:
            turn = turns[vectors.shape[1]] = rotation(vectors.shape[1])
        products, bound = estimate(codes, factor[at], vectors, turn)
        one, two = np.nonzero(np.triu(products + bound[:, None] >= least, 1))
        # Two blocks meet here; pairs within one block are left to the meeting of it with itself.
        blocks = own[at]
        across = (blocks[one] != blocks[two]) | (blocks.min() == blocks.max())
        keys = codes[:, : TABLES * BITS // 8].copy().view(np.uint16)
        one, two = one[across], two[across]
        for low in range(0, len(one), 1 << 16):
            a, b = one[low : low + (1 << 16)], two[low : low + (1 << 16)]
            first = (keys[a] == keys[b]).argmax(1) == table[at[0]]  # a pair counts where it first meets
            a, b = a[first], b[first]
            exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
            a, b = a[exact], b[exact]
            if len(a):
                n = np.bincount(a, copies[at][b], len(at)) + np.bincount(b, copies[at][a], len(at))
                root = _roots(a, b, len(at))
                linked = np.flatnonzero(n)
                out.append((ids[at[linked]], n[linked].astype(np.int64), ids[at[root[linked]]]))
    columns = [np.concatenate(c) if out else np.array([], np.int64) for c in (zip(*out) if out else ((), (), ()))]
    return pa.table(dict(zip(("id", "n", "root"), columns)))


def _roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest place reachable from each by the pairs (a, b)."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root
