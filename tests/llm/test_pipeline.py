"""Each stage of the corpus pipeline on its own."""

import os
from collections import Counter, defaultdict

import corpus_pipeline as P
from armazem.llm.source_mix import mix_sources
from armazem.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in texts], SCHEMA)


def _ids(frame):
    return sorted((r.doc_id for r in frame.collect()), key=str)


def test_toxic_documents_go_and_others_stay(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"  # smaller ones have too few labels to learn from
    docs = read_table(spark, folder, "documents")
    kept = P.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    toxic = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    stays, left = Counter(toxic.get(i) for i in _ids(kept)), Counter(toxic.get(i) for i in _ids(docs))
    assert stays[0] >= 0.97 * left[0] and stays[1] <= 0.25 * left[1]


def test_one_near_duplicate_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = _docs(spark, [(1, "other words altogether"), (2, text), (3, text + " more"), (4, text), (5, None), (6, None), (None, text)])
    kept = P.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and _ids(kept) == [1, 2, 5, 6, None]


def test_benchmark_passages_go(spark, tmp_path):
    item = " ".join(f"question{i}" for i in "abcdefghijklmn")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [(1, "before " + item.upper() + " after"), (2, "questiona questionb"), (3, None)])
    kept = P.drop_benchmark(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and _ids(kept) == [2, 3]


def test_documents_come_as_often_as_the_mix_takes_them(spark):
    docs = _docs(spark, [(i, "a b c " * (1 + i % 7)) for i in range(60)])
    taken = {r.row.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
    mixed = P.mix(spark, docs, "")
    assert mixed.columns == docs.columns and Counter(_ids(mixed)) == taken


def test_every_document_has_a_place_of_its_own(spark):
    placed = P.shard(spark, _docs(spark, [(i % 50, f"text {i % 50}") for i in range(120)]), "").collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard_no].append(r.shard_slot)
    assert len(placed) == 120 and all(sorted(s) == list(range(len(s))) for s in slots.values())
