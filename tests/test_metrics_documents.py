import datetime as dt
import json

from footfall.plans import modeling as jobs
from tests.conftest import sf_dir

MODELS = ("baseline", "random_forest", "sarimax")


def expected(rows):
    """Latest metrics by workspace, with the JSON reader of Python."""
    last, found = {}, set()
    for r in rows:
        last.setdefault(r["workspace"], None)
        try:
            doc = json.loads(r["content"] or "")
        except ValueError:
            continue
        place = (r["kind"] == "evaluation", r["written_at"], r["document_id"])
        if last[r["workspace"]] is None or last[r["workspace"]][0] < place:
            last[r["workspace"]] = (place, doc)
    for workspace, latest in last.items():
        if latest is None:
            found.add((workspace, "unavailable", *[None] * 5))
            continue
        (evaluated, *_), doc = latest
        for model in MODELS if evaluated else ["random_forest"]:
            errors = doc.get(model if evaluated else "quick_test_metrics") or {}
            cutoff = dt.date.fromisoformat(doc["cutoff" if evaluated else "split_cutoff"])
            found.add((workspace, "evaluation" if evaluated else "holdout", cutoff, model, *(errors.get(n) for n in ("mae", "rmse", "mape"))))
    return found


def test_latest_metrics_of_each_workspace(spark):
    for folder in ("sf0.1", "odd"):
        rows = spark.read.parquet(f"{sf_dir(folder)}/metrics_documents.parquet").collect()
        got = [tuple(r) for r in jobs.workspace_metrics(spark, sf_dir(folder)).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows)
        assert {r[1] for r in got} >= {"evaluation"}
