"""Every corpus query and the pipeline on a given snapshot, against SQL, brute force or labels."""

import hashlib
import os
import subprocess
import sys
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pathcast.llm import queries
from pathcast.session import materialize_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text
from tests.support import frame, run_sql, build_test_session, values

QUERIES = (
    corpus_pipeline.run,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.nearest_neighbours,
    queries.deduplicated_lines,
    queries.deduplicated_substrings,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.simhash_components,
    queries.language_predictions,
    queries.minhash_components,
    queries.embedding_clusters,
    queries.phrase_collocations,
)


@pytest.fixture(scope="module")
def corpus(given_snapshot):
    """The smallest snapshot with enough labels to learn from."""
    return given_snapshot.replace("sf0.001", "sf0.01")


@pytest.fixture(scope="module")
def run(corpus, tmp_path_factory):
    """A query's result, from a fresh process whose executors cannot import this package."""
    folder = tmp_path_factory.mktemp("results")
    script = (
        f"import sys; sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r});"
        f"import {__name__} as tests; tests.write_results({corpus!r})"
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=folder, env=environment, check=True
    )
    return lambda query: pq.read_table(folder / query.__name__)


def write_results(corpus):
    """Run all queries side by side, as they mostly wait for Spark's scheduler."""
    spark = build_test_session(Path.cwd())

    def write(query):
        pq.write_table(query(spark.newSession(), corpus).toArrow(), query.__name__)

    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(write, QUERIES))


def table(corpus, name, *columns):
    return values(run_sql(corpus, f"FROM {name}"), *columns)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def run_pipeline_stages(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    frame(spark, "doc_id long, toxic int", []).write.parquet(f"{folder}/labels.parquet")
    items = frame(spark, "item_id long, text string", [(1, generate_text("exam", 12))])
    items.write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_parquet(stage(spark, docs, str(folder)))
        yield docs


def test_each_stage_removes_its_own_case_and_nothing_else(spark, tmp_path):
    footer = generate_text("footer", 9)
    rows = [(n, f"{generate_text(n, 60)}\n{footer}", "xx", "web", 1) for n in range(5)]
    # The insult is made up for the test.
    rows += [
        (5, "you stupid idiot"),
        (6, generate_text(1, 60).upper()),
        (7, f"so {generate_text('exam', 12)}"),
    ]
    like_outputs = "7 AS score", "8 AS n_words", "-1 AS position"
    docs = documents(spark, rows + EDGE_CASE_ROWS).selectExpr("*", *like_outputs)
    *filtered, mix = run_pipeline_stages(spark, docs, tmp_path)

    assert all(kept.dtypes == docs.dtypes for kept in filtered)
    ids = [outputs(kept) for kept in (docs, *filtered)]
    removed = [{n for (n,) in before - after} for before, after in zip(ids, ids[1:])]
    assert removed == [{5}, set(), {6, 902, 903, 907, None}, {7}]
    texts = outputs(filtered[-1], "text", "n_chars")
    assert (
        texts[0, generate_text(0, 60), len(generate_text(0, 60))]
        == texts[4, rows[4][1], 1]
        == 1
    )
    assert outputs(mix, "score", "n_words")[0, 7, 8] == 3
    assert all(position > 0 for _, position in outputs(mix, "position"))
    assert set(outputs(mix)) < set(ids[-1])


def test_an_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert all(
        kept.isEmpty()
        for kept in run_pipeline_stages(spark, documents(spark, []), tmp_path)
    )
