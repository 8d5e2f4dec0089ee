"""Tables kept current by streams are read from their newest snapshot and the
few micro-batches after it."""

from __future__ import annotations

from tideline.streaming.changelog import BATCH, SNAPSHOTS, latest_per_key, table_writer


def test_table_is_read_from_its_newest_snapshot(spark, tmp_path):
    out, write = f"{tmp_path}/out", table_writer(f"{tmp_path}/out", ["k"], ["n"], every=3)
    want = {}
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # two micro-batches are repeated after their snapshot
        rows = [(None, batch_id), (f"k{batch_id % 4}", 10 * batch_id)]
        want |= dict(rows)
        write(spark.createDataFrame(rows, "k string, n int"), batch_id)
        table = latest_per_key(spark, out, ["k"], ["n"])
        assert table.columns == ["k", "n"] and {r.k: r.n for r in table.collect()} == want
    folders = {f.rsplit("/", 2)[-2] for f in table.inputFiles()}
    assert folders == {"5", f"{BATCH}=6"}

    # A snapshot that was not completed is passed over.
    (tmp_path / "out" / SNAPSHOTS / "5" / "_SUCCESS").unlink()
    table = latest_per_key(spark, out, ["k"], ["n"])
    assert {r.k: r.n for r in table.collect()} == want
    assert f"{BATCH}=5" in {f.rsplit("/", 2)[-2] for f in table.inputFiles()}
