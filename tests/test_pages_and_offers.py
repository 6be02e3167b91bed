"""Lists that are read page by page, and offers ranked inside the row. All rows are made up here."""

from __future__ import annotations

import json

import pytest

from leadspark.operators import leads


def test_pages_go_on_from_the_last_row(spark):
    df = spark.createDataFrame([(f"c{i:02d}", None if i % 7 == 0 else float(i % 4), f"n{i % 3}") for i in range(30)], "customer_id string, score double, name string")
    for by in ("score", "name"):
        whole, last, found = [r.customer_id for r in df.orderBy(*leads.sort_leads(df, by)).collect()], None, []
        while page := leads.leads_after(df, last, by, 7).collect():
            last = page[-1]
            found += [r.customer_id for r in page]
        assert found == whole and found[7:14] == [r.customer_id for r in leads.page_leads(df, by, 2, 7).sort("position").collect()]
    with pytest.raises(ValueError):
        leads.sort_leads(df, "no such column")
