"""Streams: exactly-once results across restarts, with files arriving in several steps."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

from tagbrew.plans import stream_jobs
from tagbrew.sources.tables import SHOP_SCHEMAS
from tagbrew.streaming import streams as S


def _land(spark, rows, table, folder, name):
    spark.createDataFrame(rows, SHOP_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_dedupes_across_files_and_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    t = dt.datetime(2019, 11, 1)
    _land(spark, [(1, 5, "click", t), (2, 5, "present", t), (1, 5, "click", t)], "behavior", src, "b1")
    def stream():
        return S.file_stream(spark, src + "/*", SHOP_SCHEMAS["behavior"])

    S.run_until_caught_up(S.ingest_unique(stream(), "event_id", f"{out}/table", f"{out}/cp"), 120)
    # A late copy of event 2 and a new event arrive after a restart.
    _land(spark, [(2, 5, "present", t), (3, None, None, dt.datetime(2019, 1, 1))], "behavior", src, "b2")
    S.run_until_caught_up(S.ingest_unique(stream(), "event_id", f"{out}/table", f"{out}/cp"), 120)
    S.run_until_caught_up(S.ingest_unique(stream(), "event_id", f"{out}/table", f"{out}/cp"), 120)
    rows = sorted(spark.read.parquet(f"{out}/table").collect(), key=lambda r: r.event_id)
    assert [r.event_id for r in rows] == [1, 2, 3]
    assert rows[2].member_id is None


def test_partial_counters_sum_to_batch_totals(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    day = dt.datetime(2019, 11, 1, 10)
    _land(spark, [(1, 1, 2, Decimal("5.00"), None, day), (1, 1, 2, Decimal("5.00"), None, day)], "shop_order", src, "o1")
    def run():
        stream = S.file_stream(spark, src + "/*", SHOP_SCHEMAS["shop_order"], max_files_per_trigger=1)
        query = S.partial_counts_stream(
            stream.dropDuplicates(["order_id"]), S.order_batch_totals, f"{out}/table", f"{out}/cp", stateful=True
        )
        S.run_until_caught_up(query, 120)

    run()
    # A repeated import of order 1 and a late order of an earlier day.
    _land(spark, [(1, 1, 2, Decimal("5.00"), None, day), (2, 1, 2, Decimal("7.50"), None, dt.datetime(2019, 10, 1))],
          "shop_order", src, "o2")
    run()
    run()
    partials = S.read_partials(spark, f"{out}/table", None)
    totals = {r.day: (r.orders, r.gmv) for r in S.order_day_totals(partials).collect()}
    assert totals == {dt.date(2019, 11, 1): (1, Decimal("5.00")), dt.date(2019, 10, 1): (1, Decimal("7.50"))}


def test_stream_jobs_resume_without_counting_twice(spark):
    from tagbrew.plans import stream_jobs
    from tests.conftest import rows_of, tables_dir

    folder = tables_dir("odd")
    for job in (stream_jobs.behavior_funnel_stream, stream_jobs.registration_counts_stream,
                stream_jobs.search_term_counts_stream):
        first = rows_of(job(spark, folder))
        again = rows_of(job(spark, folder))
        assert first == again and first


def test_streams_over_empty_files_give_empty_results(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, [], "behavior", src, "b0")
    stream = S.file_stream(spark, src + "/*", SHOP_SCHEMAS["behavior"])
    S.run_until_caught_up(S.stage_member_stream(stream, f"{out}/pairs", f"{out}/cp1"), 120)
    funnel = {r.stage: r.members for r in S.upper_funnel(S.read_sink(spark, f"{out}/pairs", "stage STRING, member_id BIGINT")).collect()}
    assert funnel == {"present": 0, "click": 0, "add_cart": 0}
    lines = S.file_stream(spark, src + "/*", SHOP_SCHEMAS["behavior"]).selectExpr("CAST(stage AS STRING) AS value")
    S.run_until_caught_up(S.partial_counts_stream(lines, S.term_batch_counts, f"{out}/terms", f"{out}/cp2"), 120)
    partials = S.read_partials(spark, f"{out}/terms", "term STRING, searches BIGINT, batch_id BIGINT")
    assert S.term_totals(partials).count() == 0


def test_jobs_stream_files_and_folders_alike(spark, tmp_path):
    """The same table as one file and as a folder of parts; a part added later is picked up."""
    days = [dt.datetime(2019, 11, d) for d in (1, 1, 2)]
    members = spark.createDataFrame([(i, None, 1, 1, None, None, t) for i, t in enumerate(days)], SHOP_SCHEMAS["shop_member"])
    members.repartition(2).write.parquet(str(tmp_path / "folder" / "shop_member.parquet"))
    members.coalesce(1).write.parquet(str(tmp_path / "one"))
    (tmp_path / "file").mkdir()
    part = next((tmp_path / "one").glob("part-*.parquet"))
    shutil.copy(part, tmp_path / "file" / "shop_member.parquet")
    expected = [(days[0].date(), 2), (days[2].date(), 1)]
    for kind in ("file", "folder"):
        assert sorted(map(tuple, stream_jobs.registration_counts_stream(spark, str(tmp_path / kind)).collect())) == expected
    members.limit(1).write.mode("append").parquet(str(tmp_path / "folder" / "shop_member.parquet"))
    counts = stream_jobs.registration_counts_stream(spark, str(tmp_path / "folder")).agg({"reg_count": "sum"}).first()
    assert counts[0] == 4
