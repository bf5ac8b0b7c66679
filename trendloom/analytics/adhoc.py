"""Ad-hoc SQL over the serving tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TOP_ENGAGEMENT_SQL = """
    SELECT * FROM engagement_metrics
    WHERE country = :country
    ORDER BY round(engagement_rate, 10) DESC NULLS LAST,
             title NULLS LAST, category NULLS LAST, trending_year NULLS LAST, upload_year NULLS LAST
    LIMIT 10
"""

TOP_CATEGORIES_SQL = """
    SELECT * FROM category_count
    WHERE country = :country
    ORDER BY num_categories DESC, category NULLS LAST
"""

TOP_TAGS_SQL = """
    SELECT * FROM tag_count
    WHERE country = :country
    ORDER BY num_tags DESC, tag NULLS LAST, upload_year NULLS LAST
    LIMIT 20
"""


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    /,
    **parameters: object,
) -> DataFrame:
    """Register the tables as temporary views and run the statement, binding `parameters` to its `:name` markers."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=parameters)
