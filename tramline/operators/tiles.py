"""Traffic per map tile: a pyramid of Web Mercator tiles, each level rolled up from the finest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Latitude at which the square map ends, as the tiles' users round it.
EDGE = 85.05


def tile_pyramid(reports: DataFrame, lowest: int = 8, highest: int = 15) -> DataFrame:
    """Reports, distinct buses and mean speed per tile, at every zoom from ``lowest`` to ``highest``.

    Reports are reduced to one row for each bus and finest tile before anything is rolled up.  A coarser tile's number is a finer one's without its
    last bits, so reports add up over the levels; buses are counted from rows of one bus each, so they stay exact.
    """
    turned = F.radians("lat")
    across = (F.col("lon") + 180) / 360
    down = (1 - F.log(F.tan(turned) + 1 / F.cos(turned)) / F.pi()) / 2
    located = reports.where((F.abs("lat") <= EDGE) & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    located = located.select("id", "kph", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    placed = located.select("id", "kph", *[F.floor(part * (1 << highest)).alias(name) for name, part in (("x", across), ("y", down))])
    finest = placed.groupBy("x", "y", "id").agg(F.count("*").alias("n"), F.sum("kph").alias("kph"), F.count("kph").alias("known"))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(lowest), F.lit(highest))))
    coarser = [F.floor(F.col(c) / F.pow(F.lit(2), highest - F.col("zoom"))).cast("int").alias(c) for c in ("x", "y")]
    sums = [F.sum(c).alias(c) for c in ("n", "kph", "known")]
    per_bus = levels.select("zoom", *coarser, "id", "n", "kph", "known").groupBy("zoom", "x", "y", "id").agg(*sums)
    return per_bus.groupBy("zoom", "x", "y").agg(
        F.sum("n").alias("reports"), F.count("id").alias("buses"), (F.sum("kph") / F.nullif(F.sum("known"), F.lit(0))).cast("double").alias("avg_kph")
    )
