"""Delivered feed files are read with their schema and stamped per file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from armazem.sources.feeds import read_feed_files


def test_csv_feed_files_are_stamped(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    # Made-up product records, including a quoted comma and a decimal price.
    with open(os.path.join(folder, "produtos_20240301.csv"), "w", encoding="utf-8") as fh:
        fh.write('cod_produto,descricao,categoria,preco\n1,"Cabo, 2m",INFORMATICA,19.90\n'
                 '2,Mouse,informatica,\n')
    with open(os.path.join(folder, "produtos_20240302.csv"), "w", encoding="utf-8") as fh:
        fh.write("cod_produto,descricao,categoria,preco\n3,Teclado,INFORMATICA,150.00\n")
    when = dt.datetime(2024, 3, 1, 2, 0, 0)
    df = read_feed_files(spark, folder, "feed_produto", loaded_at=when)
    rows = sorted(df.collect())
    assert df.columns == ["cod_produto", "descricao", "categoria", "preco", "dt_carga",
                          "source_file"]
    assert rows[0]["descricao"] == "Cabo, 2m" and rows[0]["preco"] == Decimal("19.90")
    assert rows[1]["preco"] is None
    assert {r["source_file"] for r in rows} == {"produtos_20240301.csv", "produtos_20240302.csv"}
    assert {r["dt_carga"] for r in rows} == {when}
