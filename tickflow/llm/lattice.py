"""Near-duplicate embeddings by lattice hashing.

Every table projects a vector to eight dimensions at random and finds the
nearest point of the E8 lattice, the densest packing there; the vector enters
that point's cell and those of the next nearest points.  Vectors that share a
cell are compared by their exact cosine.  The more vectors there are, the finer
the lattice, so a cell keeps about as many; very large tables get more tables
of cells instead of more misses.  Cells and groups of any size are cut into
square tiles, so no task holds more than two blocks of one of them.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import Groups, components, runs, stored, tiles

#: Independent projections; more find more pairs.
TABLES = 12
#: Cells that a vector enters in each table: its own and the nearest neighbours.
CELLS = 3
#: Size of a lattice step against a projected unit vector, for up to so many vectors with one label.
SCALE, FEW = 1.1, 2_000
#: Vectors with one label from which on finer cells need more tables to find all but one pair in a thousand.
MANY = 200_000
#: Vectors in a block; a task compares two blocks at a time.
BLOCK = 1024


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight halves with an even number of minus signs."""
    pairs = [np.bincount(ij, (s, t), 8) for ij in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0]
    return np.array([*pairs, *halves])


def nearest_points(x: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """The lattice point nearest to each row of ``x`` and the next ones around it, as doubled integers.

    E8 consists of the integer points with an even sum and the same points
    moved by one half.  In either part, rounding gives the nearest point once
    the coordinate with the largest error is rounded the other way where the
    sum is odd.
    """
    best = None
    for shift in (0.0, 0.5):
        near = np.rint(x - shift)
        error = x - shift - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(error[odd]).argmax(axis=1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        near += shift
        far = ((x - near) ** 2).sum(axis=1)
        best = (near, far) if best is None else (
            np.where((far < best[1])[:, None], near, best[0]), np.minimum(far, best[1]))
    around = minimal_vectors()
    order = np.argsort(-(x - best[0]) @ around.T, axis=1, kind="stable")[:, :cells - 1]
    return np.rint(2 * np.concatenate([best[0][:, None], best[0][:, None] + around[order]], axis=1)).astype("i8")


def fineness(vectors: int) -> tuple[int, float]:
    """Number of tables and size of a lattice step for so many vectors with one label.

    Two random vectors share a cell with a chance that falls with the 7.6th
    power of the step, as measured, so the chance is kept in inverse
    proportion to the vectors.
    """
    return int(np.ceil(TABLES * max(1, vectors / MANY) ** 0.45)), SCALE * min(1, FEW / max(1, vectors)) ** (1 / 7.6)


def cell_keys(unit: np.ndarray, tables: int = TABLES, cells: int = CELLS, scale: float = SCALE) -> np.ndarray:
    """64-bit keys of the cells that every unit vector enters, over all tables."""
    random = np.random.default_rng(unit.shape[1])
    weights = random.integers(1, 2**62, 8) * 2 + 1
    keys = []
    for table in range(tables):
        points = nearest_points(unit @ random.normal(size=(unit.shape[1], 8)) / scale, cells)
        keys.append((points * weights).sum(axis=2) * 4096 + table)
    return np.concatenate(keys, axis=1)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _tiled(rows: DataFrame, found, schema: str) -> DataFrame:
    """Apply ``found(ids_x, ids_y, weights_x, weights_y, cosines, same)`` to all tiles of every group.

    ``rows`` has ``grp``, ``vec_id``, ``weight``, ``vector`` and ``label``;
    ``same`` says that a tile holds a block against itself.
    """
    def alike(tile):
        """The tile, or its parts if different labels or lengths have met by a collision of hashes."""
        labels, lengths = tile["label"].to_numpy(), tile["vector"].map(len).to_numpy()
        if (labels == labels[0]).all() and (lengths == lengths[0]).all():
            return [tile]
        return [part for _, part in tile.groupby([labels, lengths])]

    def compared(batches):
        for tile in (part for whole in runs(batches, ["grp", "i", "j"]) for part in alike(whole)):
            x, y = tile[tile["own"] == tile["i"].iat[0]], tile[tile["own"] == tile["j"].iat[0]]
            if len(x) and len(y) and len(tile) > 1:
                yield found(*(side[c].to_numpy() for c in ("vec_id", "weight") for side in (x, y)),
                            _unit(x["vector"]) @ _unit(y["vector"]).T, tile["i"].iat[0] == tile["j"].iat[0])

    return tiles(rows, "grp", "vec_id", BLOCK).mapInPandas(compared, schema)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id that links reach, itself
    included) and ``kept`` (whether it is that id).  Vectors that are null,
    empty or zero or hold a null or non-finite component link with nothing,
    and so do rows with a null label or id; only vectors of equal length are
    compared.  Rows that repeat an id must repeat its vector and are counted
    once.  Other columns are ignored; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where(
        "vec_id is not null and label is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) <> double('infinity'))"
    ).dropDuplicates(["vec_id"])
    # Equal vectors are folded into the first of them, which then counts for all.
    firsts = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")),
                    "vectors")
    largest = firsts.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, scale = fineness(largest)
    own = usable.join(firsts, ["label", "vector"]).select("vec_id", "first", "weight")

    def keyed(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                yield part.assign(cells=list(cell_keys(_unit(part["vector"]), tables, scale=scale)))

    cells = (firsts.selectExpr("first as vec_id", "weight", "vector", "label")
             .mapInPandas(keyed, "vec_id long, weight long, vector array<double>, "
                                 f"label {rows.schema['label'].dataType.simpleString()}, cells array<long>")
             .withColumn("cell", F.explode("cells"))
             .select(F.xxhash64("label", F.size("vector"), "cell").alias("grp"), "vec_id", "weight", "vector", "label"))

    def forest(x, y, _, __, cosines, same):
        groups = Groups()
        for a, b in zip(*(side.tolist() for side in np.nonzero(np.triu(cosines, 1) >= cosine if same else cosines >= cosine))):
            groups.link(int(x[a]), int(y[b]))
        return groups.forest()

    groups = stored(components(_tiled(cells, forest, "a long, b long")), "groups")

    def counts(x, y, x_weight, y_weight, cosines, same):
        near = cosines >= cosine
        if same:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"vec_id": x, "links": near @ y_weight})
        return pd.DataFrame({"vec_id": np.concatenate([x, y]), "links": np.concatenate([near @ y_weight, x_weight @ near])})

    grouped = firsts.join(groups, firsts["first"] == groups["node"]).selectExpr(
        "component_id as grp", "first as vec_id", "weight", "vector", "label")
    links = _tiled(grouped, counts, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))

    placed = own.join(groups.toDF("first", "c"), "first", "left").join(links.toDF("first", "links"), "first", "left")
    return (rows.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("weight") - 1, F.col("weight") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("c", "first", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
