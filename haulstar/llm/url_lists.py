"""URL filtering against block lists as they stood when each page was fetched.

Block lists change: an entry is added on one day and withdrawn on another. The dated entries of each
pattern become validity intervals, and every capture is judged by an as-of join: by the entries that
were active at its fetch time, not by today's list.

A pattern is a host, which covers its subdomains, or a host with a path prefix ending at a slash.
Several changes of one pattern at one instant: listing wins over withdrawal. Entries without pattern
or date are ignored; captures without URL or fetch time match nothing. Repeated captures are judged
alike. Empty tables give an empty result or no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.shared import spread

SALTS = 16
ADDRESS = r"^(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/@?#]*@)?([^/:?#]+)(?::\d+)?(/[^?#]*)?"


def _host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(F.trim(url), ADDRESS, 1)), F.lit("."))


def _path(url: Column) -> Column:
    return F.regexp_extract(F.trim(url), ADDRESS, 2)


def patterns_of(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, and the host with each path prefix."""
    labels = F.split(_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folders = F.split(F.regexp_replace(_path(url), r"^/|[^/]*$", ""), "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(folders)),
                           lambda k: F.concat(_host(url), F.lit("/"), F.array_join(F.slice(folders, 1, k), "/")))
    return F.array_distinct(F.concat(domains, F.transform(prefixes, lambda p: F.rtrim(p, F.lit("/")))))


def validity(entries: DataFrame, pattern_col: str = "pattern", time_col: str = "changed_at", listed_col: str = "listed",
             category_col: str = "category") -> DataFrame:
    """``(pattern, category, valid_from, valid_to)``: when each pattern was listed; open ends are null."""
    key = F.rtrim(F.concat(_host(F.col(pattern_col)), _path(F.col(pattern_col))), F.lit("/"))
    changes = (entries.select(key.alias("pattern"), F.col(category_col).alias("category"), F.col(time_col).alias("valid_from"),
                              F.coalesce(F.col(listed_col), F.lit(False)).alias("listed"))
               .where("pattern <> '' and valid_from is not null")
               .groupBy("pattern", "category", "valid_from").agg(F.max("listed").alias("listed")))
    following = "lead(valid_from) over (partition by pattern, category order by valid_from) as valid_to"
    return changes.selectExpr("*", following).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at", **entry_columns: str) -> DataFrame:
    """``(id, url, fetched_at, categories, kept)`` for every capture.

    ``categories`` names the lists that held an entry for the URL at fetch time; a capture is kept if
    there is none.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    # captures of one URL pattern and instant share a verdict, so each is looked up once
    asked = rows.where("url is not null and at is not null").select("url", "at").distinct()
    periods = validity(entries, **entry_columns).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = (asked.withColumn("pattern", F.explode(patterns_of(F.col("url")))).withColumn("salt", spread(F.col("url"), SALTS))
             .join(periods, ["pattern", "salt"]).where("valid_from <= at and (valid_to is null or at < valid_to)")
             .groupBy("url", "at").agg(F.array_sort(F.collect_set(F.coalesce("category", F.lit("")))).alias("categories")))
    return (rows.join(found, ["url", "at"], "left")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), F.col("categories").isNull().alias("kept")))
