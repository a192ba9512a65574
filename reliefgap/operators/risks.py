"""Stored model replies about funding risks, parsed into a risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgap.functions import columns as C
from reliefgap.operators.summary import centroid_lookup

RISK_SCHEMA = ("array<struct<iso3:string, country_name:string, risk_level:string, "
               "risk_title:string, risk_description:string, confidence_score:double, "
               "factors:array<string>>>")
RISK_COLUMNS = ["reply_id", "item_index", "iso3", "country_name", "risk_level", "risk_title",
                "risk_description", "confidence_score", "factors", "lat", "lng", "most_confident"]


def strip_fence(c) -> "F.Column":
    """Trim, then drop a leading fence line ('```' plus an optional word)
    and a trailing '```'."""
    t = C.strip_ws(c)
    t = F.regexp_replace(t, r"^```[A-Za-z0-9_+-]*[ \t]*(\r?\n|$)", "")
    t = F.regexp_replace(t, r"\s*```$", "")
    return C.strip_ws(t)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Reply rows with the parsed array (``items``) and a ``reason`` that is
    NULL for readable replies."""
    body = strip_fence("reply_text")
    # inside an object, text after the array makes the whole unparseable
    inside = F.from_json(F.concat(F.lit('{"items":'), body, F.lit("}")), f"items {RISK_SCHEMA}", {"allowSingleQuotes": "false"})
    items = F.when(body.startswith("[") & body.endswith("]"), inside["items"])
    all_objects = F.forall(items, lambda x: x.isNotNull())
    reason = (F.when(body.isNull() | (body == ""), F.lit("empty reply"))
              .when(~body.startswith("["), F.lit("not a JSON array"))
              .when(items.isNull(), F.lit("unparseable JSON"))
              .when(~all_objects, F.lit("array element is not an object")))
    return replies.select("reply_id", items.alias("items"), reason.alias("reason"))


def unreadable_replies(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("reply_id", "reason")


def risk_table(parsed: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per risk of a readable reply, with its country centroid;
    risks without a known centroid are dropped."""
    ok = parsed.filter(F.col("reason").isNull())
    rows = ok.select("reply_id", F.posexplode("items").alias("pos", "r"))
    rows = rows.select(
        "reply_id", (F.col("pos") + 1).cast("int").alias("item_index"),
        C.country_code("r.iso3").alias("iso3"), "r.country_name", "r.risk_level", "r.risk_title",
        "r.risk_description", "r.confidence_score", "r.factors")
    cent = centroid_lookup(geo.filter(F.col("iso3") != "-99"))
    j = rows.join(cent, "iso3", "inner")
    best = F.max("confidence_score").over(Window.partitionBy("reply_id"))
    j = j.withColumn("most_confident", F.coalesce(F.col("confidence_score") == best, F.lit(False)))
    return j.select(*RISK_COLUMNS)
