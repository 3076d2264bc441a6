"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import cut_lineage, shuffle_cleanup

#: Up to so many links, a few MB, are settled by one task; passes over all machines would take far longer.
FEW_LINKS = 1 << 18


def few_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, component`` of links ``a, b`` that fit in memory."""
    ends = [np.concatenate(column) for column in zip(*((batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches), strict=True)]
    if not ends:
        return
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = np.split(places, 2)
    # the place of a smaller node in the same component, at last of the smallest
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        a, b = least[a[apart]], least[b[apart]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
    yield pa.RecordBatch.from_pydict({"node": pa.array(nodes), "component": pa.array(nodes[least])})


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``links`` has the integer columns ``a`` and ``b``. Every pass hangs each
    node's larger neighbours, then its smaller ones, on the smallest node that
    it sees, until only stars are left; links that are stars already take no
    pass. No node's neighbours are gathered in one place: minima are combined
    before the shuffle and joined back. Few links take no pass at all.
    """
    links = cut_lineage(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b"))
    if links.count() <= FEW_LINKS:
        return cut_lineage(links.coalesce(1).mapInArrow(few_components, "node long, component long"))

    def each(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
        """A row ``u, v`` for each of these pairs of columns, in one scan."""
        pairs = F.array(*(F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends))
        return rows.select(F.explode(pairs).alias("pair")).select("pair.u", "pair.v")

    def only_stars(rows: DataFrame) -> bool:
        """Whether every node hangs on one other, or is such a centre itself."""
        with shuffle_cleanup(rows.sparkSession):
            hung = each(rows, ("u", "v"), ("v", "v")).groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most"))
            return hung.where("least < most").count() == 0

    stars = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not only_stars(stars):
        both = each(stars, ("u", "v"), ("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = cut_lineage(each(large.join(least, "u"), ("v", "m"), ("u", "m")).where("u != v").distinct())
    return each(stars, ("u", "v"), ("v", "v")).distinct().toDF("node", "component")
