"""Which catalogue row was in force at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def response_catalogue_version(responses: DataFrame, versions: DataFrame) -> DataFrame:
    """For every logged response, the row of its film that had been published last when it came in.

    A row published at that very moment counts already; of rows published
    together, the one with the highest record_id does.  Where nothing had
    been published, the version columns are null.

    A film's publishes become one sorted list, which its responses look their moment up in.
    So a film with very many responses is an ordinary skewed join, whose
    large side adaptive execution splits, and no row is compared with a range of others.
    """
    asked = responses.select("response_id", "movie_id", "fetched_at").dropDuplicates(["response_id"])
    history = versions.groupBy(F.col("id").alias("movie_id")).agg(F.array_sort(F.collect_list(F.struct("published_at", "record_id", "version"))).alias("history"))
    in_force = F.try_element_at(F.filter("history", lambda h: h.published_at <= F.col("fetched_at")), F.lit(-1))
    found = asked.join(history, "movie_id", "left").select("response_id", "movie_id", "fetched_at", in_force.alias("row"))
    return found.select("response_id", "movie_id", "fetched_at", "row.record_id", "row.version", "row.published_at")


# DuckDB reference query of response_catalogue_version().
RESPONSE_CATALOGUE_VERSION_SQL = """
WITH r AS (SELECT DISTINCT response_id, movie_id, fetched_at FROM api_responses),
     m AS (SELECT r.response_id, max({'published_at': v.published_at, 'record_id': v.record_id, 'version': v.version}) AS row
           FROM r JOIN catalogue_versions v ON v.id = r.movie_id AND v.published_at <= r.fetched_at GROUP BY r.response_id)
SELECT r.*, m.row.record_id AS record_id, m.row.version AS version, m.row.published_at AS published_at
FROM r LEFT JOIN m USING (response_id)
"""
