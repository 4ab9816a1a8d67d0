"""Each ready-made query equals the SQL statement kept beside it, at sf0.01 and on the
small copies with NULLs, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.compare import assert_same_rows

MODULES = ["etl", "monitoring", "integrity", "security", "schema", "backup", "streams", "sales", "lookups", "history"]
ORDERED = {"product_sales", "category_revenue", "top_renters_by_count", "top_payers_by_sum", "scan_hotspots",
           "backup_history", "audit_trail", "grant_report", "schema_changes", "column_catalog", "schema_snapshot"}


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidewater.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m}.{n}" for m, n in PAIRS])
def test_matches_sql(spark, data_root, module, name, dataset):
    mod = importlib.import_module(f"tidewater.plans.{module}")
    path = os.path.join(data_root, dataset)
    df = getattr(mod, name)(spark, path)
    assert_same_rows(df, path, getattr(mod, name.upper() + "_SQL"), ordered=name in ORDERED)
