"""Readers: fixed schemas, projections, named views with parameters."""

from __future__ import annotations

import os

from recordsync.sources.readers import (
    read_table,
    scan_delimited,
    scan_documents_projected,
    scan_table,
    sql_over_views,
)
from recordsync.sources.schemas import SALE_DOCUMENT, WORKER_PERSONAL


def test_projected_documents_read_only_their_fields(spark, data_dir, capsys):
    path = os.path.join(data_dir, "sf0.001", "sale_documents.parquet")
    df = scan_documents_projected(spark, path, SALE_DOCUMENT, ["_id", "storeLocation"])
    df.explain()
    assert "ReadSchema: struct<_id:string,storeLocation:string>" in capsys.readouterr().out
    assert df.columns == ["_id", "storeLocation"]


def test_delimited_read_with_a_schema_keeps_blanks(spark, workdir):
    path = os.path.join(workdir, "workers.csv")
    with open(path, "w", encoding="utf-8") as out:
        # Made-up worker rows for the test.
        out.write("Worker_ID;Party_ID;Guid;Legal_First_Name;Preferred_First_Name;Legal_Last_Name;"
                  "Preferred_Last_Name;Email_Address_WorkEmail;PPID\n")
        out.write("1;p-1;g;Ána;;Nøe  ;;a@example.test;007\n")
    row = scan_delimited(spark, path, ";", WORKER_PERSONAL).first()
    assert row.Worker_ID == 1 and row.Legal_Last_Name == "Nøe  " and row.PPID == "007"
    assert row.Preferred_First_Name is None


def test_named_views_take_parameters(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "sale_documents")
    text = "SELECT count(*) AS n FROM docs WHERE storeLocation = :store"
    quoted = sql_over_views(spark, text, args={"store": "it's"}, docs=docs).first().n
    assert quoted == 0
    docs.createOrReplaceTempView("docs_by_name")
    assert scan_table(spark, "docs_by_name").count() == docs.count()
