"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

import corpus_pipeline
from earnmark.llm.frames import stored
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset, make_df

# A synthetic toxic term and a fake credential.
INSULT, SECRET = "zorkle", "password: madeUp-1234"


def write_corpus(spark, data_dir, rows, labels, items):
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_df(spark, "item_id bigint, text string", items),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    benchmark_item = generate_text(-1, 40)
    long_text = generate_text(-2, 3000)
    rows = [
        (n, f"{generate_text(n, 80)} {INSULT * (n % 4 == 0)}") for n in range(10, 200)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows[:150]]
    rows += [
        (301, long_text),
        (302, f"{long_text} too"),
        (303, f"{generate_text(303, 90)} {benchmark_item}"),
    ]
    rows += [(304, f"use {SECRET} to enter"), *make_edge_case_rows(20_000)]
    docs = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_item)])
    dropped_ids = {
        "toxicity": range(12, 200, 4),
        "simhash_near_dedup": [302, 9002, 9003, None, 9008],
        "benchmark_decontamination": [303],
        "secret_scans": [],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *dropped_ids,
        "best_fit_packing",
    ]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_docs = stored(stage(spark, docs, str(tmp_path)))
        assert output_docs.dtypes == docs.dtypes
        assert to_multiset(docs.select("doc_id")) == to_multiset(
            output_docs.select("doc_id")
        ) + to_multiset(zip(dropped_ids[name]))
        docs = output_docs
    changed_rows = [row for row in docs.collect() if (row.doc_id, row.text) not in rows]
    assert [(row.text, row.n_chars) for row in changed_rows] == [
        ("use password: [SECRET] to enter", 31)
    ]
    plan = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(plan.filter("piece = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )


def test_empty_tables_produce_empty_plan(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
