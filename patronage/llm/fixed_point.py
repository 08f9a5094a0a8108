"""Embeddings as whole numbers, whose sums and inner products are exact in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 4096  # of a component; keeps inner products of scaled vectors exact in double precision


def fixed_point(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Replace ``embedding`` of ``vectors`` by ``x``: each component times ``scale``, rounded down, plus ``offset``.

    Rows go whose vector is null, empty, or holds a component that is null,
    non-finite or 4096 or more in magnitude.  Vectors of different length can't be
    compared: those go too whose length isn't the most common one (the longer, if
    two are).
    """
    usable = vectors.where(f"size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {LARGEST})")
    most = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    usable = usable.where(F.size("embedding") == (most.size if most else 0))
    return usable.withColumn("embedding", whole).withColumnRenamed("embedding", "x")
