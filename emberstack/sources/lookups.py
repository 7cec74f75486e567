"""Small lookup relations: sector sheet, unit tables, label maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sector_pairs(mapping: DataFrame, source_col: str = "sectors_59_2024",
                 target_col: str = "harmonization_sectors") -> DataFrame:
    """Distinct (source sector, harmonized sector) pairs with both set.

    Text is kept exactly. A source sector with two targets gives two pairs.
    Returns ``sector_59, sector``.
    """
    return (mapping.select(F.col(source_col).alias("sector_59"), F.col(target_col).alias("sector"))
            .na.drop().distinct())
