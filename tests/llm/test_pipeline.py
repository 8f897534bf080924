"""Every stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, quality int"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(9)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]


@pytest.fixture()
def stage(spark, scratch_dir, words):
    """Runs a stage on written documents, with a benchmark item and labels beside them."""
    draw = random.Random(3)
    item = "If Tom buys 12 apples for 3 dollars and sells 5 apples to Mary, how many apples are left in his basket?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(200)], "doc_id long, quality long, toxic long").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{scratch_dir}/none/labels.parquet")

    def run(name, rows, number=[0]):
        number[0] += 1
        path = f"{scratch_dir}/{number[0]}"
        spark.createDataFrame([(i, t, "en", "s", len(t or ""), "input", 7) for i, t in rows], SCHEMA).repartition(3).write.parquet(path)
        result = dict(pipeline.STAGES)[name](spark, spark.read.parquet(path), scratch_dir)
        return result

    run.item, run.text = item, lambda n: " ".join(draw.choices(words, k=n))
    return run


def _kept(result):
    assert all((r.keep, r.quality) == ("input", 7) for r in result.collect())
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "keep", "quality"]
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_quality_stage(stage):
    good, junk = [stage.text(40) for _ in range(150)], [stage.text(40).upper().replace(" ", "!! ") for _ in range(150)]
    rows = [(2 * i, t) for i, t in enumerate(good)] + [(2 * i + 1, t) for i, t in enumerate(junk)]
    rows += [(None, good[3]), (None, junk[3]), (8, good[5])]
    kept = _kept(stage("quality classifier", rows))
    clean = [(i, t) for i, t in rows if t == t.lower()]
    assert len(set(kept) & set(clean)) >= 0.97 * len(set(clean)) and (None, good[3]) in kept
    assert len([t for _, t in kept if t != t.lower()]) <= 5


def test_near_copy_stage(stage):
    one, two, three = stage.text(200), stage.text(200), stage.text(200)
    near = one.rsplit(" ", 1)[0] + " other"
    rows = [(None, one), (None, near), (5, one), (6, two), (6, three), (6, two), (7, None), (7, None), (None, ""), (8, "short")]
    kept = [t for _, t in _kept(stage("n-gram Jaccard join", rows))]
    assert len([t for t in kept if t in (one, near)]) == 1
    assert sorted((t for t in kept if t not in (one, near)), key=str) == sorted([two, three, None, None, "", "short"], key=str)


def test_benchmark_stage(stage):
    clean = stage.text(50)
    rows = [(None, f"{clean} {stage.item}"), (4, stage.item.replace("12", "30").replace("Mary", "Bob")), (4, clean), (None, clean), (5, None), (6, "")]
    assert _kept(stage("benchmark decontamination", rows)) == sorted([(4, clean), (None, clean), (5, None), (6, "")], key=str)


def test_secret_stage(stage):
    rows = [(1, "my password = abcdefGH1234 here"), (None, None), (2, ""), (2, stage.text(9))]  # a made-up password
    got = dict((t, i) for i, t in _kept(stage("secret scans", rows)))
    assert set(got) == {"my [secret] here", None, "", rows[3][1]}


def test_packing_stage(stage):
    rows = [(1, stage.text(30)), (1, stage.text(3000)), (None, None), (2, "")]
    pieces = stage("best-fit packing", rows).collect()
    assert sum(p.piece == 0 for p in pieces) == 4 and max(p.offset + p.length for p in pieces) <= 2048


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_of_no_documents(stage, name):
    assert stage(name, []).count() == 0
