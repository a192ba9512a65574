"""Queries without a SQL statement, checked against plain Python over the
same tables."""

import json
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import regex

from reliefgap.functions.columns import WORD
from reliefgap.plans import projects, quality, serving
from reliefgap.plans.crisis import crisis_summary


def _pdf(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).toPandas()


def _words(t):
    return regex.findall(WORD, (t or "").lower())


def _centroids(geo):
    g = geo.dropna(subset=["centroid_lat", "centroid_lng"]).sort_values(["iso3", "name", "centroid_lat", "centroid_lng"])
    return {r.iso3: (r.centroid_lat, r.centroid_lng) for r in g.drop_duplicates("iso3").itertuples()}


def test_risk_table_matches_python_parsing(spark, sf01):
    replies = _pdf(spark, sf01, "risk_replies")
    cents = _centroids(_pdf(spark, sf01, "country_geo"))
    cents.pop("-99", None)
    want = []
    for r in replies.itertuples():
        body = r.reply_text.strip()
        body = re.sub(r"^```[A-Za-z0-9_+-]*[ \t]*(\r?\n|$)", "", body)
        body = re.sub(r"\s*```$", "", body).strip()
        try:
            items = json.loads(body)
        except ValueError:
            continue
        if not isinstance(items, list) or not all(isinstance(x, dict) for x in items):
            continue
        kept = []
        for i, it in enumerate(items, 1):
            code = (it.get("iso3") or "").strip().upper() if it.get("iso3") is not None else None
            if code in cents:
                conf = it.get("confidence_score")
                kept.append((r.reply_id, i, code, conf if isinstance(conf, (int, float)) else None))
        best = max([k[3] for k in kept if k[3] is not None], default=None)
        want += [(a, b, c, d, best is not None and d == best) for a, b, c, d in kept]
    got = [(r.reply_id, r.item_index, r.iso3, r.confidence_score, r.most_confident)
           for r in quality.risk_table(spark, sf01).collect()]
    assert sorted(got) == sorted(want)


def test_nearest_country_matches_numpy(spark, sf001):
    points = quality.risk_table(spark, sf001).select("reply_id", "item_index", "lat", "lng").toPandas()
    cands = serving.nest_crises(spark, sf001).select("iso3", "lat", "lng").toPandas().sort_values("iso3")
    got = {(r.reply_id, r.item_index): (r.nearest_iso3, r.distance_sq)
           for r in quality.nearest_country(spark, sf001).collect()}
    C = cands[["lat", "lng"]].to_numpy(float)
    for p in points.itertuples():
        d = (C[:, 0] - p.lat) ** 2 + (C[:, 1] - p.lng) ** 2
        i = int(np.argmin(d))
        assert got[(p.reply_id, p.item_index)][0] == cands.iloc[i].iso3
        assert math.isclose(got[(p.reply_id, p.item_index)][1], d[i], abs_tol=1e-9)


def _cosine_hits(questions, docs, k):
    dtf = {d: Counter(_words(t)) for d, t in docs.items()}
    out = {}
    for q, text in questions.items():
        qc = Counter(_words(text))
        qn = math.sqrt(sum(v * v for v in qc.values()))
        scores = []
        for d, dc in dtf.items():
            dot = sum(qc[w] * dc[w] for w in qc)
            s = dot / (qn * math.sqrt(sum(v * v for v in dc.values()))) if dot else 0.0
            scores.append((-s, d))
        out[q] = [d for _, d in sorted(scores)[:k]]
    return out


def test_summary_profile_matches_numpy(spark, sf001):
    s = crisis_summary(spark, sf001).toPandas()
    prof = {(r.column, r.stat): r.value for r in quality.summary_profile(spark, sf001).collect()}
    for c in ("acaps_severity", "oversight_score", "coverage_ratio", "funding_usd"):
        v = s[c].dropna().astype(float).to_numpy()
        assert prof[(c, "count")] == len(v) and prof[(c, "distinct")] == len(np.unique(v))
        assert math.isclose(prof[(c, "mean")], v.mean(), rel_tol=1e-9)
        assert math.isclose(prof[(c, "stddev")], v.std(ddof=1), rel_tol=1e-9)
        for stat, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert math.isclose(prof[(c, stat)], np.quantile(v, q), rel_tol=1e-9, abs_tol=1e-12)
    counts = s["funding_state"].fillna("NULL").value_counts()
    for k, v in counts.items():
        assert prof[("funding_state", f"freq:{k}")] == v
    assert prof[("*", "rows")] == len(s)


def test_drilldown_and_b2b_summary_match_pandas(spark, sf001):
    emb = projects.project_embeddings(spark, sf001).toPandas()
    got = {(r.iso3, r.year, r.project_id): r for r in projects.drilldown(
        spark.createDataFrame(emb)).collect()}
    for (iso3, year), g in emb.groupby(["iso3", "year"], dropna=False):
        rest = g[~g.is_outlier].sort_values(["b2b_ratio", "project_id"], ascending=[False, True],
                                            na_position="last")
        listed = rest.head(10)
        for pos, pid in enumerate(listed.project_id, 1):
            r = got[(iso3, year, pid)]
            assert (r.section, r.position, r.hidden_count) == ("other", pos, len(rest) - len(listed))
        for pid in g[g.is_outlier].project_id:
            assert got[(iso3, year, pid)].section == "outlier"
    summ = {(r.iso3, r.year): r for r in projects.b2b_summary(spark.createDataFrame(emb)).collect()}
    for (iso3, year), g in emb.groupby(["iso3", "year"], dropna=False):
        r = summ[(iso3, year)]
        assert math.isclose(r.median_b2b, float(np.median(g.b2b_ratio)), rel_tol=1e-12)
        assert r.total_projects == len(g) and r.outlier_count == int(g.is_outlier.sum())
        ok = g[g.requested_funds > 0]
        assert math.isclose(r.weighted_b2b, ok.target_beneficiaries.sum() / ok.requested_funds.sum(), rel_tol=1e-12)
    assert isinstance(emb, pd.DataFrame)


def _json_first(t):
    if t is None:
        return None
    s = t.strip()
    if s.startswith("["):
        try:
            arr = json.loads(s)
        except ValueError:
            return s
        if isinstance(arr, list):
            return arr[0] if arr else None
    return s


def _sev_class(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "Unknown"
    for bound, name in ((1, "Very Low"), (2, "Low"), (3, "Medium"), (4, "High")):
        if v < bound:
            return name
    return "Very High"


def test_value_audit_matches_pandas(spark, sf01):
    feed = _pdf(spark, sf01, "severity_feed").drop_duplicates()
    classes = {"Very Low", "Low", "Medium", "High", "Very High"}

    def nn(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))

    counts = Counter()
    for r in feed.itertuples():
        iso = _json_first(r.iso3)
        iso = iso.strip().upper() if iso is not None else None
        country = _json_first(r.country)
        scope = r.regional_or_country.strip().lower() if r.regional_or_country is not None else None
        sev = r.inform_severity_index if nn(r.inform_severity_index) else None
        cat = r.inform_severity_category
        counts["id_missing"] += r.crisis_id is None or r.crisis_id.strip() == ""
        counts["iso3_format"] += iso is not None and not re.fullmatch(r"[A-Z]{3}", iso)
        counts["stray_brackets"] += bool((iso and re.search(r"[\[\]]", iso)) or (country and re.search(r"[\[\]]", country)))
        counts["scope_invalid"] += scope is not None and scope not in ("country", "regional")
        if scope == "country" and r.iso3 is not None and r.iso3.strip().startswith("["):
            try:
                arr = json.loads(r.iso3.strip())
                counts["scope_count"] += isinstance(arr, list) and len(arr) != 1
            except ValueError:
                pass
        counts["severity_range"] += sev is not None and not (0.5 <= sev <= 5)
        counts["severity_null"] += sev is None
        counts["class_invalid"] += cat is not None and cat not in classes
        counts["class_mismatch"] += cat is not None and sev is not None and cat != _sev_class(sev)
        counts["class_without_score"] += cat is not None and sev is None
        links = r.connected_crises
        if links is not None:
            s = links.strip()
            ok = False
            if s.startswith("["):
                try:
                    ok = isinstance(json.loads(s), list)
                except ValueError:
                    ok = False
            counts["links_invalid"] += not ok
    got = {r.check: (r.failing, r.total) for r in quality.audit_crisis_values(spark, sf01).collect()}
    for check, (failing, total) in got.items():
        assert total == len(feed)
        assert failing == counts[check], check


def test_nearest_country_takes_any_number_of_candidates(spark):
    from reliefgap.operators.geo import nearest_country
    points = spark.createDataFrame([(i % 40, i % 7 * 1.5, i % 11 * 2.0) for i in range(60)] + [(90, None, 1.0)], "id int, lat double, lng double")
    countries = spark.createDataFrame([(f"C{i:02}", i % 9 * 1.0, i % 13 * 1.0) for i in range(50)] + [(None, 0.0, 0.0)], "iso3 string, lat double, lng double")
    at_once, in_blocks = (sorted(map(str, nearest_country(points, countries, ["id"], n).collect())) for n in (50, 8))
    assert at_once == in_blocks and len(at_once) == 61
    none = nearest_country(points, countries.limit(0), ["id"]).collect()
    assert len(none) == 61 and {r.nearest_iso3 for r in none} == {None}
