"""Clustering of food categories by seasonal price profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.kmeans import kmeans
from wagebasket.storage.scratch import stage


def food_price_clusters(seasonality: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the categories of ``price_seasonality`` by their twelve seasonal factors."""
    # Round so that profiles differing only by floating-point error compare equal.
    factor = F.round("seasonal_factor", 12).alias("factor")
    monthly_factors = F.sort_array(F.collect_list(F.struct("month_of_year", factor)))
    profiles = seasonality.groupBy("category_code").agg(
        monthly_factors.factor.alias("profile")
    )
    return kmeans(stage(profiles), "profile", dimensions=12, k=num_clusters).drop(
        "profile"
    )
