"""Extract archive download links from fetched index pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.markup import (
    anchor_text,
    extract_attribute,
    decode_attributes,
    decode_texts,
    extract_last_query_value,
    extract_text_only_anchors,
)
from wavetally.operators.combine import repartition_small_scan

PAGES_TABLE = "survey_index_pages"
PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

# The exact anchor text of an archive download link.
LINK_TEXT = "Download Full Data Set (CSV)"


def _decode_anchors(pages: DataFrame, link_text: str) -> DataFrame:
    """Decode each page's anchors into three parallel arrays. Only possible ``link_text`` matches leave the JVM."""
    candidates = F.filter(
        extract_text_only_anchors("html"),
        lambda anchor: anchor_text(anchor).rlike(rf"\A\Q{link_text}\E\z|&"),
    )
    anchors = repartition_small_scan(pages, "page_id").select(
        "page_id", "fetched_at", candidates.alias("anchors")
    )
    return anchors.select(
        "page_id",
        "fetched_at",
        decode_texts(F.transform("anchors", anchor_text)).alias("text"),
        decode_attributes(
            F.transform("anchors", lambda anchor: extract_attribute(anchor, "href"))
        ).alias("href"),
        decode_attributes(
            F.transform(
                "anchors", lambda anchor: extract_attribute(anchor, "data-year")
            )
        ).alias("data_year"),
    )


def _links(link_text: str) -> Column:
    """Return a page's download links in document order, as structs of ``survey_id`` and ``year``."""

    def parse_anchor(anchor: Column) -> Column:
        year = F.regexp_extract(
            anchor["data_year"], r"(?U)\A\s*+([0-9]{1,9})\s*+\z", 1
        ).try_cast("int")
        return F.struct(
            extract_last_query_value(anchor["href"], "id").alias("survey_id"),
            year.alias("year"),
        )

    anchors = F.arrays_zip("text", "href", "data_year")
    return F.transform(
        F.filter(anchors, lambda anchor: anchor["text"] == link_text), parse_anchor
    )


def extract_download_links(pages: DataFrame, link_text: str = LINK_TEXT) -> DataFrame:
    """Return one row per download link, numbered from 1 within its page, with a validation ``status``."""
    status = (
        F.when(F.isnull("link.survey_id"), "no_id")
        .when(F.isnull("link.year"), "no_year")
        .otherwise("ok")
    )
    return (
        _decode_anchors(pages, link_text)
        .select("page_id", F.posexplode(_links(link_text)).alias("place", "link"))
        .select(
            "page_id",
            (F.col("place") + 1).alias("link_no"),
            "link.*",
            status.alias("status"),
        )
    )


def summarise_listed_surveys(
    pages: DataFrame, min_year: int, link_text: str = LINK_TEXT
) -> DataFrame:
    """Return first seen, last seen and page count per valid ``survey_id`` and ``year``, from ``min_year`` onwards."""
    return (
        _decode_anchors(pages, link_text)
        .select("fetched_at", F.inline(F.array_distinct(_links(link_text))))
        .filter(F.col("survey_id").isNotNull() & (F.col("year") >= min_year))
        .groupBy("survey_id", "year")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("pages"),
        )
    )
