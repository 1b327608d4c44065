"""Operational jobs: resumable ingest, upserts, JDBC export, partitioned rollups."""

import os

import pytest
from pyspark.sql import functions as F

from editwars.plans import maintenance, scores, tables, timeseries
from editwars.sources.sinks import read_time_partition, write_time_partitioned
from tests.builders import CURRENT, OLDER, page_xml, stub, write_source


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def sharded_source(spark, tmp_path):
    # Made-up history over two shards and a listing with non-shard files.
    h1, h2 = "enwiki-20190901-stub-meta-history1.xml.gz", "enwiki-20190901-stub-meta-history2.xml.gz"
    history = [stub(1, 1, "2010-01-01T00:00:00", "A", "revert", file_name=h1),
               stub(1, 1, "2010-01-01T00:00:00", "A", "revert", file_name=h1),
               stub(2, 1, "2011-01-01T00:00:00", "Bot", "x", file_name=h2, title="Renamed"),
               stub(3, 2, "2012-01-01T00:00:00", None, "rv", file_name=h2),
               stub(4, 3, "2012-01-01T00:00:00", "C", "y", file_name="enwiki-20190901-stub-meta-history1.xml.gz.tmp")]
    listing = [(h1, "20190901", 10, None), (h2, "20190901", 10, None),
               ("enwiki-20190901-stub-meta-history1.xml.gz.tmp", "20190901", 1, None),
               ("enwiki-20190901-md5sums-part0.txt", "20190901", 1, None)]
    listing = [(n, d, s, __import__("datetime").datetime(2019, 9, 2)) for n, d, s, _ in listing]
    return write_source(spark, str(tmp_path / "src"), history=history, dump_files=listing)


def test_resumable_ingest_stops_and_resumes(spark, sharded_source, tmp_path):
    state = str(tmp_path / "state")
    first = maintenance.resumable_history_ingest(spark, sharded_source, state, max_shards=1)
    assert rows_of(first) == [(1, "Page 1", 1, 0, 1)]
    final = maintenance.resumable_history_ingest(spark, sharded_source, state)
    assert rows_of(final) == [(1, "Renamed", 1, 1, 2), (2, "Page 2", 0, 0, 1)]
    # A crash after a shard's partial was written but before it was recorded: redone, not doubled.
    ledger = spark.read.parquet(os.path.join(state, "shards"))
    assert ledger.count() == 2
    again = maintenance.resumable_history_ingest(spark, sharded_source, state)
    assert rows_of(again) == rows_of(final)


def test_shard_exported_again_is_counted_anew(spark, tmp_path):
    import datetime as dt
    # One made-up shard that gains an edit when it is exported again.
    name, state = "enwiki-20190901-stub-meta-history1.xml.gz", str(tmp_path / "state")
    edits = [stub(1, 1, "2010-01-01", "A", file_name=name), stub(2, 1, "2011-01-01", "A", file_name=name)]
    for n in (1, 2):
        source = write_source(spark, str(tmp_path / "src"), history=edits[:n], dump_files=[(name, "20190901", n, dt.datetime(2019, 9, n))])
        assert [r.nofedits for r in maintenance.resumable_history_ingest(spark, source, state).collect()] == [n]


def test_upsert_in_steps_equals_one_pass(spark, tmp_path):
    a = [(OLDER, 0, page_xml(1, "Old", "aaa", rev_id=1, when="2019-07-01T00:00:00Z")),
         (OLDER, 1, page_xml(2, "Same", "bb", rev_id=5, when="2019-07-01T00:00:00Z")),
         (CURRENT, 0, page_xml(1, "New", "aaaa", rev_id=2, when="2019-08-20T00:00:00Z")),
         (CURRENT, 1, page_xml(2, "Same", "bb", rev_id=5, when="2019-07-01T00:00:00Z")),
         (CURRENT, 2, page_xml(3, "Gone", "", deleted_text=True)),
         (CURRENT, 3, page_xml(4, "Talk:T", "", ns=1)),
         ("enwiki-20190901-pages-articles-multistream-index1.txt-p1p9.bz2", 0, page_xml(9, "Index", "z"))]
    src = write_source(spark, str(tmp_path / "src"), articles=a)
    one = maintenance.article_latest_upsert(spark, src, str(tmp_path / "t1"))
    got = {r.entity_id: (r.entity_title, r.rev_id, r.len_text, r.dump_date) for r in one.collect()}
    assert got == {1: ("New", 2, 4, "20190901"), 2: ("Same", 5, 2, "20190901"), 3: ("Gone", 30, None, "20190901"),
                   4: ("Talk:T", 40, 0, "20190901")}
    older = write_source(spark, str(tmp_path / "older"), articles=[r for r in a if r[0] == OLDER])
    newer = write_source(spark, str(tmp_path / "newer"), articles=[r for r in a if r[0] != OLDER])
    maintenance.article_latest_upsert(spark, older, str(tmp_path / "t2"))
    stepped = maintenance.article_latest_upsert(spark, newer, str(tmp_path / "t2"))
    assert rows_of(stepped) == rows_of(one)
    repeated = maintenance.article_latest_upsert(spark, newer, str(tmp_path / "t2"))
    assert rows_of(repeated) == rows_of(one)


def test_jdbc_export_replaces_contents(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    url = "jdbc:derby:memory:editwars_test;create=true"
    maintenance.database_export(spark, source, url=url, table="scores_test")
    back = maintenance.database_export(spark, source, url=url, table="scores_test")
    assert back.rdd.getNumPartitions() == 4  # read back in ranges of entity_id
    expected = tables.scores(tables.warehouse(spark, source))
    assert back.columns == expected.columns
    assert rows_of(back) == rows_of(expected)


def test_month_partitions_prune_and_agree(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    monthly = timeseries.monthly_activity(spark, source)
    path = str(tmp_path / "monthly")
    write_time_partitioned(monthly, path, "month")
    import datetime as dt
    month = dt.datetime(2019, 8, 1, tzinfo=dt.timezone.utc)
    one = read_time_partition(spark, path, month)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert rows_of(one.select("entity_id", "month", "edits", "reverts")) == \
        rows_of(monthly.where(F.col("month") == F.lit(month)))
    # Rewriting one month leaves the others in place.
    write_time_partitioned(monthly.where(F.col("month") == F.lit(month)), path, "month")
    assert spark.read.parquet(path).count() == monthly.count()


def test_scored_citations_rerun_overwrites(spark, data_dir):
    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.001")
    first = citations.scored_citations(spark, source).count()
    assert citations.scored_citations(spark, source).count() == first


def test_zscore_order_matches_ratio_order(spark, data_dir):
    z = scores.zscore_conflict_scores(spark, os.path.join(data_dir, "sf0.01")).where(F.col("ratio").isNotNull())
    rows = z.orderBy("ratio").collect()
    assert all(a.ratio_z <= b.ratio_z for a, b in zip(rows, rows[1:]))


def test_dashboard_tables_are_all_built(spark, data_dir):
    from editwars.plans import dashboard
    manifest = dashboard.dashboard_tables_build(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert [r.table for r in manifest] == dashboard.DASHBOARD_TABLES
    assert all(spark.read.parquet(r.path).count() == r.rows for r in manifest)
    assert {r.table for r in manifest if r.rows > 0} >= {"source_score_ratio", "rate_month_chunks", "timescale_ts22"}


def test_only_changed_months_are_rewritten(spark, tmp_path):
    import datetime as dt

    from editwars.sources.period_table import PeriodTable
    m = [dt.datetime(2019, k, 1, tzinfo=dt.timezone.utc) for k in (6, 7, 8)]
    schema = "entity_id long, month timestamp, edits long, reverts long"

    def frame(rows):
        return spark.createDataFrame(rows, schema)

    table = PeriodTable(spark, str(tmp_path / "monthly"), frame([]).schema)
    assert table.read().count() == 0

    def update(rows):
        changed = [d.month for d in table.update(frame(rows), ["entity_id", "month"])]
        assert rows_of(table.read()) == rows_of(frame(rows))
        assert all(rows_of(table.read(k)) == rows_of(frame([r for r in rows if r[1] == k])) for k in m)
        return changed

    rows = [(1, m[0], 3, 1), (2, m[0], 1, 0), (1, m[1], 2, 2), (1, m[2], None, None)]
    assert update(rows) == [6, 7, 8]
    first = table.folders()
    reader = table.read()
    assert update([(1, m[0], 3, 1), (2, m[0], 1, 0), (1, m[1], 4, 2), (3, m[2], 1, 1)]) == [7, 8]
    assert table.folders()[m[0].date()] == first[m[0].date()] and table.folders()[m[1].date()] != first[m[1].date()]
    assert rows_of(reader) == rows_of(frame(rows))  # files of an earlier state stay readable
    assert update([(2, m[0], 1, 0)]) == [6, 7, 8]
    assert update([]) == [6] and update([]) == []
    assert update(rows) == [6, 7, 8]


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        rows = spark.range(300_000, numPartitions=8).select(F.col("id").alias("entity_id"), F.lit("2019-08-01").cast("timestamp").alias("month"), F.rand(1).alias("x"))
        write_time_partitioned(rows, str(tmp_path / "m"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list((tmp_path / "m" / "month_start=2019-08-01").glob("*.parquet"))) > 3


def test_a_month_whose_edits_are_gone_has_no_rows(spark, tmp_path):
    import datetime as dt
    # Made-up edits; the source folder is exported again without those of August.
    july, august = stub(1, 1, "2019-07-03", "Ann", "revert"), stub(2, 1, "2019-08-03", "Ann", "x")
    source = write_source(spark, str(tmp_path / "s"), history=[july, august])
    assert [r.edits for r in timeseries.one_month_activity(spark, source).collect()] == [1]
    write_source(spark, source, history=[july])
    assert timeseries.one_month_activity(spark, source).count() == 0
    assert timeseries.one_month_activity(spark, source, dt.datetime(2019, 7, 1)).count() == 1
    write_source(spark, source, history=[])
    assert timeseries.one_month_activity(spark, source, dt.datetime(2019, 7, 1)).count() == 0


def test_running_totals_same_with_and_without_hot_page_splitting(spark, data_dir):
    from editwars.operators import timeseries as ts
    events = timeseries.edit_events(spark, os.path.join(data_dir, "sf0.01"))
    split = ts.cumulative_activity(events, partitions=64)   # the most edited page counts as hot
    whole = ts.cumulative_activity(events, partitions=1)    # no page is hot
    assert rows_of(split) == rows_of(whole)


def test_resume_overwrites_an_unrecorded_partial(spark, sharded_source, tmp_path):
    state = str(tmp_path / "state")
    maintenance.resumable_history_ingest(spark, sharded_source, state, max_shards=1)
    # A crash mid-shard: the second shard's output exists (wrong) but was never recorded.
    junk = spark.createDataFrame([(1, (None, None, "x"), 100, 100, 100)],
                                 "entity_id long, latest struct<time_stamp:timestamp,rev_id:long,entity_title:string>, "
                                 "reverts long, bots long, nofedits long")
    junk.write.mode("overwrite").parquet(os.path.join(state, "partials",
                                                      "shard=enwiki-20190901-stub-meta-history2.xml.gz"))
    final = maintenance.resumable_history_ingest(spark, sharded_source, state)
    assert rows_of(final) == [(1, "Renamed", 1, 1, 2), (2, "Page 2", 0, 0, 1)]


def test_salted_edit_facts_equal_a_plain_join_on_real_data(spark, data_dir):
    from editwars.operators.skew import join_key_totals
    wh = tables.warehouse(spark, os.path.join(data_dir, "sf0.01"))
    edits, totals = tables.revisions(wh), tables.page_totals(wh).select("entity_id", "reverts", "bots", "nofedits")
    salted = join_key_totals(edits, totals, "entity_id", "nofedits", partitions=64)  # the busiest page is hot
    plain = edits.join(totals, "entity_id").select(*salted.columns)
    assert rows_of(salted) == rows_of(plain)


def test_host_lookup_is_exact(spark, data_dir):
    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.01")
    host = citations.host_ratings(spark, source).orderBy("host").first().host
    assert citations.host_lookup(spark, source, host).count() == 1
    assert citations.host_lookup(spark, source, f" {host} ").count() == 0
    assert citations.host_lookup(spark, source, host.upper()).count() == (1 if host == host.upper() else 0)


def test_metric_range_on_reverts_is_inclusive(spark, data_dir):
    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.01")
    scored = citations.scored_citations(spark, source).collect()
    lo, hi = sorted({r.reverts for r in scored})[1], sorted({r.reverts for r in scored})[-2]
    got = citations.metric_range_citations(spark, source, col="reverts", lo=lo, hi=hi)
    expected = sorted((r.entity_id, r.pos) for r in scored if r.reverts is not None and lo <= r.reverts <= hi)
    assert sorted((r.entity_id, r.pos) for r in got.collect()) == expected


def test_relevant_citations_with_one_deviation(spark, data_dir):
    import statistics

    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.01")
    scored = citations.scored_citations(spark, source).collect()
    vals = [r.reverts for r in scored if r.reverts is not None]
    cut = statistics.mean(vals) + statistics.stdev(vals)
    got = citations.relevant_citations(spark, source, k=1.0)
    assert sorted((r.entity_id, r.pos) for r in got.collect()) == \
        sorted((r.entity_id, r.pos) for r in scored if r.reverts is not None and r.reverts > cut)


def test_top_articles_of_one_month_by_edits(spark, data_dir):
    import datetime as dt

    source = os.path.join(data_dir, "sf0.01")
    month = dt.datetime(2019, 8, 1, tzinfo=dt.timezone.utc)
    titled = timeseries.titled_monthly_activity(spark, source).where(F.col("month") == F.lit(month)).collect()
    expected = sorted(titled, key=lambda r: (-r.edits, r.entity_id))[:3]
    got = timeseries.top_articles_by_month(spark, source, by="edits", n=3, month=month).orderBy("rank").collect()
    assert [(r["rank"], r.entity_id, r.edits) for r in got] == [(i + 1, r.entity_id, r.edits) for i, r in enumerate(expected)]


@pytest.mark.parametrize("grain", ["day", "year"])
def test_activity_change_other_grains(spark, data_dir, grain):
    import datetime as dt

    source = os.path.join(data_dir, "sf0.001")
    rollup = {"day": timeseries.daily_activity, "year": timeseries.yearly_activity}[grain](spark, source).collect()
    by_page = {}
    for r in rollup:
        by_page.setdefault(r.entity_id, {})[r[grain]] = r.edits

    def previous(b):
        return b - dt.timedelta(days=1) if grain == "day" else b.replace(year=b.year - 1)

    expected = set()
    for page, buckets in by_page.items():
        first = min(buckets)
        for b, e in buckets.items():
            expected.add((page, b, None if b == first else e - buckets.get(previous(b), 0)))
    got = {(r.entity_id, r.bucket, r.edits_change) for r in timeseries.activity_change(spark, source, grain).collect()}
    assert got == expected


def test_entity_history_year_bounds(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    events = timeseries.edit_events(spark, source).collect()
    ids = sorted({r.entity_id for r in events})[:3]
    got = timeseries.entity_history(spark, source, ids=ids, after_year=2005, before_year=2012).collect()
    expected = sorted((r.entity_id, r.rev_id) for r in events
                      if r.entity_id in ids and 2005 < r.date_holder.year < 2012)
    assert sorted((r.entity_id, r.rev_id) for r in got) == expected
    assert timeseries.entity_history(spark, source, ids=[-1]).count() == 0


@pytest.mark.parametrize("by", ["host_count", "reverts_av"])
def test_top_hosts_other_orders(spark, data_dir, by):
    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.01")
    stats = citations.host_stats(spark, source).collect()
    expected = [r.host for r in sorted(stats, key=lambda r: (-r[by], r.host))[:10]]
    got = citations.top_hosts(spark, source, by=by, n=10).orderBy("rank").collect()
    assert [r.host for r in got] == expected and [r["rank"] for r in got] == list(range(1, 11))


def test_sample_other_fraction_and_seed(spark, data_dir):
    import hashlib

    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.01")
    scored = citations.scored_citations(spark, source).collect()
    expected = sorted((r.entity_id, r.pos) for r in scored
                      if int(hashlib.md5(f"7:{r.entity_id}:{r.pos}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.35)
    got = citations.sample_citations(spark, source, fraction=0.35, seed=7).collect()
    assert sorted((r.entity_id, r.pos) for r in got) == expected


def test_histogram_five_bins_on_real_data(spark, data_dir):
    import statistics

    from editwars.plans import citations
    source = os.path.join(data_dir, "sf0.01")
    scored = citations.scored_citations(spark, source).collect()
    mean = statistics.mean(r.reverts for r in scored)
    vals = [r.ratio for r in scored if r.reverts > mean and r.title is not None and r.ratio is not None]
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 5
    counts = [sum(1 for v in vals if lo + (b - 1) * w <= v and (v < lo + b * w or (b == 5 and v <= hi)))
              for b in range(1, 6)]
    got = citations.ratio_histogram(spark, source, bins=5).orderBy("bin").collect()
    assert [r["count"] for r in got] == counts and sum(counts) == len(vals)
